"""Tests for boosted trees that store categorical split sets in tables. All listings are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel

from rentlens import runtime
from rentlens.models import wide_trees
from rentlens.models.rent_model import BoostingConfig, RentModel, fit_category_splits
from rentlens.models.training_data import FEATURES
from rentlens.sources.tables import literal_table

SCHEMA = "canton string, city_grouped string, living_area_m2 double, rooms double, price_chf double"
LISTED_BOOSTING = BoostingConfig(rounds=2)
WIDE_BOOSTING = replace(LISTED_BOOSTING, max_listed_categories=0)


def collect_predictions(model, df):
    return {row[:4]: row.predicted_price for row in model.predict(df).collect()}


def test_the_trees_equal_those_of_mllib_on_the_training_rows(spark, monkeypatch):
    monkeypatch.setattr(wide_trees, "_LISTS_PER_PLAN", 2)
    rng = random.Random(0)
    city_prices_per_m2 = [rng.uniform(15, 40) for _ in range(60)]
    listings = [
        (
            rng.choice("ABCD"),
            rng.randrange(60),
            rng.randrange(30, 130),
            rng.randrange(1, 6),
        )
        for _ in range(4000)
    ]
    rows = [
        (
            canton,
            f"city {city}",
            area,
            rooms,
            city_prices_per_m2[city] * area
            + 150 * (ord(canton) + rooms)
            + rng.gauss(0, 90),
        )
        for canton, city, area, rooms in listings
    ]
    train_df = literal_table(spark, rows, SCHEMA)
    mllib_model = fit_category_splits(train_df, LISTED_BOOSTING)
    wide_model = fit_category_splits(train_df, WIDE_BOOSTING)
    assert collect_predictions(wide_model, train_df) == pytest.approx(
        collect_predictions(mllib_model, train_df), rel=1e-9
    )
    assert wide_model.importance == pytest.approx(mllib_model.importance)


@pytest.mark.parametrize("rare_rent", [500.0, 3000.0])
def test_reloaded_model_routes_unseen_cities_to_majority_branch_without_broadcast(
    spark, tmp_path, monkeypatch, rare_rent
):
    rows = [("AA", "common", 50.0, 2.0, 1000.0)] * 90 + [
        ("AA", "rare", 50.0, 2.0, rare_rent)
    ] * 30
    fit_category_splits(
        literal_table(spark, rows, SCHEMA), WIDE_BOOSTING
    ).pipeline.save(str(tmp_path / "model"))
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    loaded_model = RentModel(PipelineModel.load(str(tmp_path / "model")), {})
    test_rows = [
        ("ZZ", city, None, 2.0, None) for city in ("common", "rare", "unknown", None)
    ]
    predictions = collect_predictions(
        loaded_model, literal_table(spark, test_rows, SCHEMA)
    )
    assert [predictions[row[:4]] for row in test_rows] == [1000, rare_rent, 1000, 1000]


def test_rows_too_few_to_split_get_their_mean(spark):
    train_df = literal_table(
        spark, [("AA", "x", 50.0, 2.0, 1000.0), ("BB", "y", 80.0, 3.0, 2000.0)], SCHEMA
    )
    model = fit_category_splits(train_df, WIDE_BOOSTING)
    assert set(collect_predictions(model, train_df).values()) == {1500}
    assert model.importance == dict.fromkeys(FEATURES, 0)


def test_trees_are_unchanged_when_aggregates_exceed_driver_collect_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(wide_trees, "_MAX_COLLECTED_VALUES", 0)
    monkeypatch.delattr(wide_trees, "boost")
    test_the_trees_equal_those_of_mllib_on_the_training_rows(spark, monkeypatch)
    test_rows_too_few_to_split_get_their_mean(spark)
