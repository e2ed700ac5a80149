"""Tests for parsing listing cards and price markers from an HTML page. The malformed markup is synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.sources import markup
from tests import brute_force

CARD_START_TAG = '<div class="filter-item" id="filter-item-1">'

FRAGMENTS = [
    CARD_START_TAG,
    "<DIV ID=filter-item-2 CLASS='wide  filter-item'>",
    '<div class="filter-item-ad" id="filter-item-ad">',
    '<div class="Filter-Item" id="filter-item-3">',
    '<div class="filter&#45;item" id="filter-item-4"/>',
    '<a id="link-result-item-1" href="/one?a=1&amp;b=2">',
    "<A title='1 > 0' HREF=/two/ ID=link-result-item-2>",
    "<a id=link-result-item-5 href=/five/>",
    '<a id="link-result-item-3">',
    '<a id="share" href=" /share ">',
    '<strong class="big title">',
    '<strong class="subtitle">',
    '<img alt="a > b" src=x>',
    f"<!-- {CARD_START_TAG} -->",
    f"<script>let x = '{CARD_START_TAG}</div>';</script>",
    "<STYLE>a>b{}</STYLE>",
    *"<div> </div> </div> </a> </strong> <p> </p> <br> <br/> <sup> </sup> </span>".split(),
    *["CHF&nbsp;900", " two  words ", "&nbsp;", "m&sup2;", "&lt;b&gt;", "\n"],
]


def parse_cards(html):
    return [
        record[1:]
        for record in markup.find_cards(
            html, "filter-item", "filter-item-", "link-result-item-"
        )
    ]


def parse_markers(html):
    return [record[1:] for record in markup.find_markers(html, "strong", "title")]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_records_match_standard_html_parser(html):
    assert parse_cards(html) == list(brute_force.cards_in(html))
    assert parse_markers(html) == list(brute_force.markers_in(html))


def test_text_nodes_are_trimmed_and_joined():
    assert parse_cards(
        f"{CARD_START_TAG} 59 m<sup>2</sup>&nbsp;<p>a  < b</div>after"
    ) == [("59 m 2 a  < b", None)]


def test_uses_only_first_result_anchor():
    assert parse_cards(
        f'{CARD_START_TAG}<a id="link-result-item-1">x</a><a id="link-result-item-2" href="/b">'
    ) == [("x", "")]


def test_handles_truncated_html():
    for suffix in (
        '<a id="link-result-item-1" href="/cut',
        "<!-- never closed",
        "<script>var x",
        "</di",
    ):
        assert parse_cards(f"{CARD_START_TAG}CHF 900{suffix}") == [("CHF 900", None)]


def test_preserves_query_parameters_resembling_html_entities():
    assert parse_cards(
        f'{CARD_START_TAG}<a id="link-result-item-1" href="/a?b=1&region=2">'
    ) == [("", "/a?b=1&region=2")]


def test_handles_deeply_nested_html():
    assert parse_markers("<div>" * 20_000 + '<strong class="title">CHF 1') == [
        ("CHF 1", None)
    ]
