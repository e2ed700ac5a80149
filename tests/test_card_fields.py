"""Tests for the rules that parse fields from listing card text. The texts are synthetic."""

import random

import pytest

from rentlens.functions import card_fields
from rentlens.plans import fields
from rentlens.sources.tables import literal_table
from tests import awkward, brute_force
from tests.support import assert_rows, read_rows, write_tables

EXAMPLES = {
    card_fields.price: {
        "CHF 2'340.-/month": 2340,
        "CHF\xa02,050.-": 2050,
        "CHF 1'250.50": 125050,
        "CHF 1'800 3.5 rooms": 180035,
        "CHF 1’800": 1,
        "CHF/month: CHF 900": 900,
        "CHF 9223372036854775807": 2**63 - 1,
        "CHF 9223372036854775808": None,
        "CHF on request, CHF 90": None,
        "chf 900": None,
        "": None,
    },
    card_fields.area: {
        "72 m 2": 72.0,
        "72m2": 72.0,
        "72 m²": 72.0,
        "72 SQ M": 72.0,
        "72,5 m2": 72.5,
        "1,200 m2": 1.2,
        "1'200 m2": 200.0,
        "250 m 20": None,
        "filler " * 20_000 + "64 sqm": 64.0,
    },
    card_fields.rooms: {
        "Flat 3,5 Rooms": 3.5,
        "28 m 2 1 floor 4": 1.0,
        "28 m² 3.5x": 3.0,
        "Heim 25": 5.0,
        "90 sqm 3": None,
        "2 roommates": None,
        "𝐀2 rooms": None,
    },
    card_fields.location: {
        "3 rooms 2000 Nyssâtel, Rue Basse 4": "2000 Nyssâtel",
        "3 rooms 9000 St. Ysold, Gasse 1": "9000 St",
        "3 rooms St.  Ysold, Gasse 1": "St. Ysold",
        "CHF 1850 Loft 2": "1850 Loft",
        "2 rooms " + "x" * 39 + " yz": "x" * 39,
        "2 rooms  , Gasse": "",
        "2 rooms, Gasse": None,
    },
}


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_parses_known_examples(spark, rule):
    texts_df = literal_table(spark, [(text,) for text in EXAMPLES[rule]], "text string")
    assert dict(texts_df.select("text", rule("text")).collect()) == EXAMPLES[rule]


def _check_all_rules(spark, data_dir):
    texts = {
        card.card_id: card.card_text for card in read_rows(data_dir, "listing_cards")
    }
    expected_current = [brute_force.current_fields(text) for text in texts.values()]
    expected_basic = [brute_force.basic_fields(text) for text in texts.values()]

    assert_rows(
        fields.parse_card_prices(spark, data_dir),
        zip(texts, map(brute_force.price, texts.values())),
    )
    assert_rows(
        fields.parse_cards_basic(spark, data_dir),
        [(card, *row) for card, row in zip(texts, expected_basic)],
    )
    expected_coverage = []
    for i, query in enumerate(
        (fields.parse_card_areas, fields.parse_card_rooms, fields.parse_card_locations)
    ):
        parsed_df = query(spark, data_dir)
        assert_rows(
            parsed_df, [(card, row[i]) for card, row in zip(texts, expected_current)]
        )
        comparisons = [
            (old[i] is None, new[i] is None, old[i] != new[i])
            for old, new in zip(expected_basic, expected_current)
        ]
        null_counts = [
            sum(flags[parser_index] for flags in comparisons) for parser_index in (0, 1)
        ]
        change_counts = [
            comparisons.count((*null_flags, True))
            for null_flags in [(True, False), (False, True), (False, False)]
        ]
        expected_coverage.append(
            (parsed_df.columns[1], len(comparisons), *null_counts, *change_counts)
        )
    assert_rows(fields.compare_parser_coverage(spark, data_dir), expected_coverage)


def test_rules_match_brute_force(spark, data_dir):
    _check_all_rules(spark, data_dir)


def test_rules_match_brute_force_on_random_text(spark, tmp_path):
    rng = random.Random(1)
    cards = [(n, 1, "AA", 1, n, awkward.card_text(rng), None) for n in range(40_000)]
    _check_all_rules(spark, write_tables(tmp_path, listing_cards=cards))
