"""Extract records from a table of stored search result pages."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from rentlens.runtime import ensure_min_partitions
from rentlens.sources import markup
from rentlens.sources.documents import expand_documents

# Pickle the HTML parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

PAGE_KEY = ["run_id", "canton", "page"]


@dataclass(frozen=True)
class PageLayout:
    """HTML selectors for a site's search results."""

    card_class: str = "filter-item"
    card_id_prefix: str = "filter-item-"
    link_id_prefix: str = "link-result-item-"
    price_tag: str = "strong"
    price_class: str = "title"


def extract_page_cards(
    pages_df: DataFrame, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Return one row per listing card, with the page key, ``card_pos``, ``card_text`` and ``href``.

    Duplicate pages produce duplicate cards. Deduplicating the cards is far cheaper than shuffling the pages first.
    """
    parse_fn = partial(
        markup.find_cards,
        card_class=layout.card_class,
        card_id=layout.card_id_prefix,
        link_id=layout.link_id_prefix,
    )
    return expand_documents(
        _select_page_html(pages_df),
        "html",
        parse_fn,
        "card_pos int, card_text string, href string",
    )


def extract_page_price_markers(
    pages_df: DataFrame, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Return one row per price element, including ads: the page key, ``marker_pos``, ``marker_text`` and ``href``."""
    parse_fn = partial(
        markup.find_markers, tag=layout.price_tag, marker_class=layout.price_class
    )
    return expand_documents(
        _select_page_html(pages_df),
        "html",
        parse_fn,
        "marker_pos int, marker_text string, href string",
    )


def _select_page_html(pages_df: DataFrame) -> DataFrame:
    return ensure_min_partitions(pages_df.select(*PAGE_KEY, "html"))
