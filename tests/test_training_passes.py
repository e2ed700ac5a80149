"""Test that training data preparation avoids expensive recomputation. All listings are synthetic."""

from unittest import mock

from pyspark.sql import functions as F

from rentlens.models import training_data
from rentlens.models.rent_model import BoostingConfig
from rentlens.operators import imputation, listings
from rentlens.plans import training
from rentlens.sources.tables import literal_table
from tests.support import assert_rows


def test_frequent_cities_parses_only_distinct_locations(spark, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)

    def parse_city(location):
        parse_count.add(1)
        return location and location.lstrip("0123456789 ")

    monkeypatch.setattr(
        listings, "city_of", F.udf(parse_city, "string", useArrow=False)
    )
    locations = [
        ("1000 Town", "BB", 300),
        ("1001 Town", "BB", 300),
        ("Town", "AA", 500),
        ("Rare", "AA", 19),
    ]
    locations += [
        ("2000 Edge", "BB", 10),
        ("Edge", "AA", 10),
        ("Other", "AA", 50),
        (None, "AA", 50),
    ]
    rows = [
        (location, canton, 1000.0)
        for location, canton, n in locations
        for _ in range(n)
    ] + [("Rare", "AA", 9000.0)]
    listings_df = literal_table(
        spark, rows, "location_text string, canton string, price_chf double"
    )
    assert_rows(
        training_data.frequent_cities(listings_df),
        [("Town", 1100, "BB"), ("Edge", 20, "AA")],
    )
    assert parse_count.value <= 3 * len(locations)


def test_imputation_medians_are_computed_once_for_both_price_segments(
    spark, awkward_dir
):
    with mock.patch.object(
        imputation, "medians_of_counts", wraps=imputation.medians_of_counts
    ) as medians_spy:
        segments = training.price_cap_ablation(
            spark, awkward_dir, BoostingConfig(rounds=1)
        ).collect()
    assert sorted(row.segment for row in segments) == ["capped", "uncapped"]
    assert medians_spy.call_count == 1
