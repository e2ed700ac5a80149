"""Boundary tests for each rule, using small synthetic inputs and hand-calculated expected results."""

import math
from datetime import date, datetime

from rentlens.plans import evaluation, market, model_data, preparation, profiles
from tests.support import assert_rows, write_tables

NOON = datetime(2026, 1, 1, 12)
CANTONS = [
    (code, code, code.lower(), "Capital", n)
    for n, code in enumerate(["DD", "AA", "CC", "BB"], 1)
]
GDP = [("AA", 80000.0), ("BB", 80000.01), ("CC", 110000.0), ("DD", 110000.01)]


def _make_listing(
    price=1000.0,
    area=50.0,
    rooms=2.0,
    canton="AA",
    day=date(2026, 1, 1),
    url=None,
    place="Town",
):
    return canton, day, price, area, rooms, place, url, "site", NOON


def _write_archive(data_dir, listings):
    rows = [(row_id, *listing) for row_id, listing in enumerate(listings)]
    return write_tables(data_dir, listings=rows, cantons=CANTONS, gdp_figures=GDP)


def _write_holdout_scores(data_dir, scores):
    rows = [
        (n, NOON, model, "AA", "Town", 50.0, 2.0, *prices)
        for n, (model, *prices) in enumerate(scores)
    ]
    return write_tables(data_dir, holdout_scores=rows)


def test_quotes_round_half_to_even_and_are_never_negative(spark, tmp_path):
    cases = [
        (1500.5, 1500, "CHF 1,500"),
        (1501.5, 1502, "CHF 1,502"),
        (999.5, 1000, "CHF 1,000"),
    ]
    cases += [
        (-0.4, 0, "CHF 0"),
        (-80.0, 0, "CHF 0"),
        (1234567.0, 1234567, "CHF 1,234,567"),
        (math.nan, None, None),
    ]
    quotes_df = evaluation.format_rent_quotes(
        spark, _write_holdout_scores(tmp_path, [("m", 1.0, case[0]) for case in cases])
    )
    assert_rows(quotes_df, [(n, *case[1:]) for n, case in enumerate(cases)])


def test_residuals_use_rounded_predictions_and_normalize_negative_zero(spark, tmp_path):
    scores = [
        ("m", 1400.0, 1500.5),
        ("m", 1600.0, 1501.5),
        ("m", 0.25, -0.4),
        ("m", 10.0, -7.0),
        ("m", 1.0, None),
    ]
    rows = (
        evaluation.prediction_residuals(spark, _write_holdout_scores(tmp_path, scores))
        .orderBy("score_id")
        .collect()
    )
    formatted = [f"{row.rounded_price} {row.error_chf}" for row in rows]
    assert formatted == [
        "1500.0 100.0",
        "1502.0 -98.0",
        "0.0 0.0",
        "-7.0 -17.0",
        "None None",
    ]


def test_model_metrics_for_good_fit_poor_fit_and_constant_target(spark, tmp_path):
    scores = [("good", 100.0, 101.0), ("good", 200.0, 196.0), ("good", 900.0, math.nan)]
    scores += [
        ("poor", 100.0, 200.0),
        ("poor", 200.0, 100.0),
        ("flat", 100.0, 103.0),
        ("flat", 100.0, 104.0),
    ]
    expected = [
        ("good", 2, 2.0, 3.0, 0.9966),
        ("poor", 2, 100.0, 100.0, -3.0),
        ("flat", 2, 4.0, 4.0, None),
    ]
    assert_rows(
        evaluation.compare_model_metrics(
            spark, _write_holdout_scores(tmp_path, scores)
        ),
        expected,
    )


def test_url_missing_from_one_snapshot_counts_as_removed_then_new(spark, tmp_path):
    first, second, third = (date(2026, 1, day) for day in (1, 8, 15))
    listings = [
        (first, "/skips", 1.0),
        (first, "/stays", 2.0),
        (second, "/stays", 3.0),
        (second, "/stays", 2.0),
    ]
    listings += [(second, None, 4.0), (third, "/skips", 5.0), (third, "/stays", 3.0)]
    data_dir = _write_archive(
        tmp_path,
        [_make_listing(price, day=day, url=url) for day, url, price in listings],
    )
    expected = [
        (first, None, 2, 0, 0, 0),
        (second, first, 0, 1, 1, 1),
        (third, second, 1, 0, 1, 0),
    ]
    assert_rows(profiles.snapshot_changes(spark, data_dir).drop("source"), expected)


def test_monthly_rents_deduplicate_listings_keeping_first_row(spark, tmp_path):
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    listings = [
        (january, "/a", 1000.0),
        (date(2026, 1, 31), "/a", 50.0),
        (january, "/b", 2000.0),
        (february, "/a", 50.0),
    ]
    data_dir = _write_archive(
        tmp_path,
        [_make_listing(price, day=day, url=url) for day, url, price in listings],
    )
    expected = [(january, "AA", 80000.0, 2, 30.0), (february, "AA", 80000.0, 1, 1.0)]
    assert_rows(market.monthly_canton_rents(spark, data_dir), expected)


def test_city_choices_require_twenty_listings_within_price_cap(spark, tmp_path):
    listings = [
        _make_listing(5000.0, place=place)
        for place in ["1000 Ätz"] * 20 + ["Big"] * 20 + ["Almost"] * 19
    ]
    choices_df = model_data.request_choices(
        spark,
        _write_archive(tmp_path, [*listings, _make_listing(5000.01, place="Almost")]),
    )
    cantons = [
        ("canton", position, code)
        for position, code in enumerate(["AA", "BB", "CC", "DD"])
    ]
    assert_rows(
        choices_df,
        [("city", 0, "Other"), ("city", 1, "Big"), ("city", 2, "Ätz"), *cantons],
    )


def test_tier_upper_bounds_are_inclusive(spark, tmp_path):
    cases = [
        ("AA", 50.0, 2.0),
        ("BB", 50.1, 2.5),
        ("CC", 120.0, 5.0),
        ("DD", 120.1, 5.5),
        ("??", 0.0, 0.0),
    ]
    data_dir = _write_archive(
        tmp_path,
        [
            _make_listing(area=area, rooms=rooms, canton=canton)
            for canton, area, rooms in cases
        ],
    )
    expected = [
        ("low", "<=50", "<=2"),
        ("medium", "50-80", "3"),
        ("medium", "80-120", "5"),
        ("high", ">120", "6+"),
    ]
    tiers_df = preparation.enrich_listings(spark, data_dir).select(
        "gdp_tier", "area_tier", "rooms_tier"
    )
    assert_rows(tiers_df, [*expected, (None, None, None)])


def test_scatter_bin_lower_bounds_are_inclusive(spark, tmp_path):
    listings = [
        _make_listing(1000.0, 50.0),
        _make_listing(1130.0, 54.0),
        _make_listing(1099.0, 55.0),
        _make_listing(area=0.0),
    ]
    bins_df = market.area_price_scatter(
        spark, _write_archive(tmp_path, [*listings, _make_listing(canton="??")])
    )
    assert_rows(bins_df, [("low", 50.0, 20.0, 2), ("low", 55.0, 19.0, 1)])


def test_gdp_scatter_bins_round_down(spark, tmp_path):
    listings = [_make_listing(math.exp(y), 1.0) for y in (3.146, 3.142, -0.004)] + [
        _make_listing(0.0),
        _make_listing(canton="??"),
    ]
    bins_df = market.gdp_price_scatter(spark, _write_archive(tmp_path, listings))
    assert_rows(bins_df, [("AA", 314, 80.0, 2, 3.144), ("AA", -1, 80.0, 1, -0.004)])


def test_train_test_split_stores_row_counts_in_column_metadata(spark, tmp_path):
    split_df = model_data.split_train_test(
        spark,
        _write_archive(tmp_path, [_make_listing(url=f"/{n}") for n in range(100)]),
    )
    n_test = split_df.filter("split = 'test'").count()
    assert split_df.schema["split"].metadata == {
        "n_rows": 100,
        "n_train": 100 - n_test,
        "n_test": n_test,
    }
