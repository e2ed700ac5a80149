"""Tests for scoring and explaining trees directly from their saved nodes. All listings and requests are synthetic."""

import math
import random
import threading
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel

from rentlens.models.estimates import RentEstimator, save_city_lookups
from rentlens.models.rent_model import MODEL_KINDS, BoostingConfig, RentModel
from rentlens.models.training_data import FEATURES
from rentlens.models.tree_nodes import TreeNodes
from rentlens.plans import training
from rentlens.sources.outputs import publish, published
from rentlens.sources.tables import SCHEMAS, literal_table
from rentlens.streaming import quotes
from rentlens.streaming.inbox import read_inbox
from tests.support import assert_rows, write_rows

HOME_SCHEMA = "canton string, city_grouped string, living_area_m2 double, rooms double"
REQUEST = (1, datetime(2026, 1, 1), "A", "city 1", 50.0, 2.0)


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(2)
    prices_per_m2 = [rng.uniform(15, 40) for _ in range(30)]
    homes = [
        (
            rng.choice("ABC"),
            rng.randrange(30),
            rng.randrange(30, 90),
            rng.randrange(1, 6),
        )
        for _ in range(3000)
    ]
    rows = [
        (
            canton,
            f"city {city}",
            area,
            rooms,
            prices_per_m2[city] * area + 200 * (ord(canton) % 4 + rooms),
            i % 5,
        )
        for i, (canton, city, area, rooms) in enumerate(homes)
    ]
    train_df = literal_table(spark, rows, f"{HOME_SCHEMA}, price_chf double, fold int")
    return {
        kind: fit(train_df, BoostingConfig(rounds=5, min_leaf_rows=30))
        for kind, fit in MODEL_KINDS.items()
    }


@pytest.fixture(scope="module")
def model_dir(spark, models, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    cities = [(f"city {n}", 100, "A") for n in range(30)]
    with publish(spark, folder) as output:
        models["target_statistics"].save(output)
        save_city_lookups(
            output,
            literal_table(
                spark, cities, "city string, n_listings bigint, canton string"
            ),
        )
        output.save("fill_medians", literal_table(spark, [("A",)], "canton string"))
    return folder


@pytest.mark.parametrize("kind", [*MODEL_KINDS, "reloaded"])
def test_leaf_lookup_predictions_match_tree_traversal(
    spark, models, model_dir, monkeypatch, kind
):
    model = models.get(kind) or RentModel.load(published(spark, model_dir))
    locations = [
        *(("ABC"[n % 3], f"city {n}") for n in range(30)),
        ("Z", "unseen"),
        (None, None),
    ]
    areas = [*np.arange(29, 91, 0.5).tolist(), None, math.nan, math.inf, -math.inf]
    homes = [
        (*location, area, rooms)
        for location in locations
        for area in areas
        for rooms in (1.0, 2.5, 4.0, None)
    ]
    input_df = literal_table(spark, homes, HOME_SCHEMA)
    expected = {
        repr(row[:4]): row.prediction
        for row in model.pipeline.transform(input_df).drop("features").collect()
    }

    monkeypatch.setattr(GBTRegressionModel, "_transform", None)
    actual = {
        repr(row[:4]): row.predicted_price for row in model.predict(input_df).collect()
    }
    assert len(actual) == len(homes) and actual == pytest.approx(expected, rel=1e-12)


def test_quote_plan_evaluates_prediction_once(spark, model_dir, capsys):
    requests = literal_table(spark, [("A", "city 1", 50.0, 2.0)], HOME_SCHEMA)
    RentEstimator.load(spark, model_dir).answer(
        requests, literal_table(spark, [("A",)], "canton string")
    ).explain()
    assert capsys.readouterr().out.count("predict(") == 1


def test_explaining_saved_model_does_not_rewrite_it(
    spark, models, model_dir, monkeypatch, tmp_path
):
    expected = (
        TreeNodes(spark, models["target_statistics"].trees, FEATURES)
        .outline.drop("error_removed")
        .collect()
    )
    monkeypatch.setattr(GBTRegressionModel, "write", None)
    assert_rows(
        training.run_explanation(spark, model_dir, str(tmp_path))
        .load("nodes")
        .drop("importance"),
        expected,
    )


def test_stream_scoring_avoids_tree_traversal(
    spark, models, model_dir, awkward_dir, monkeypatch, tmp_path
):
    requests = [
        (n, datetime(2026, 1, 1), "A", f"city {n % 30}", 30.0 + n, 1.0 + n % 5)
        for n in range(60)
    ]
    scored = models["target_statistics"].pipeline.transform(
        literal_table(spark, requests, SCHEMAS["rent_requests"])
    )
    rents = {row.request_id: round(row.prediction) for row in scored.collect()}
    request_without_area = (60, datetime(2026, 1, 1), "A", "city 1", None, 2.0)
    for batch, rows in enumerate(
        [requests[:40], [*requests[20:], request_without_area]]
    ):
        write_rows(tmp_path / "inbox" / f"{batch}.parquet", "rent_requests", rows)

    monkeypatch.setattr(GBTRegressionModel, "_transform", None)
    stream = read_inbox(spark, str(tmp_path / "inbox"), "rent_requests", 1)
    responses = quotes.keep_answering(
        stream, str(tmp_path / "out"), awkward_dir, model_dir
    )
    expected_quotes = [
        (request_id, None, "A", rent, f"CHF {rent:,}")
        for request_id, rent in rents.items()
    ]
    assert_rows(responses, [*expected_quotes, (60, "area", "A", None, None)])


def test_requests_are_deduplicated_while_model_loads(
    spark, model_dir, awkward_dir, monkeypatch, tmp_path
):
    original_load = RentEstimator.load
    original_catch_up = quotes.catch_up
    stream_started = threading.Event()

    def load_after_stream_starts(*args):
        assert stream_started.wait(30)
        return original_load(*args)

    def signal_and_catch_up(*args):
        stream_started.set()
        original_catch_up(*args)

    monkeypatch.setattr(RentEstimator, "load", load_after_stream_starts)
    monkeypatch.setattr(quotes, "catch_up", signal_and_catch_up)
    write_rows(tmp_path / "inbox" / "0.parquet", "rent_requests", [REQUEST, REQUEST])
    stream = read_inbox(spark, str(tmp_path / "inbox"), "rent_requests", 1)
    responses = quotes.keep_answering(
        stream, str(tmp_path / "out"), awkward_dir, model_dir
    )
    assert_rows(responses.selectExpr("request_id", "predicted_rent > 0"), [(1, True)])


def test_pending_request_is_scored_once_model_is_available(
    spark, model_dir, awkward_dir, tmp_path
):
    write_rows(tmp_path / "inbox" / "0.parquet", "rent_requests", [REQUEST])
    stream = read_inbox(spark, str(tmp_path / "inbox"), "rent_requests", 1)
    with pytest.raises(FileNotFoundError, match="no finished output"):
        quotes.keep_answering(
            stream, str(tmp_path / "out"), awkward_dir, str(tmp_path / "untrained")
        )
    responses = quotes.keep_answering(
        stream, str(tmp_path / "out"), awkward_dir, model_dir
    )
    assert_rows(responses.selectExpr("request_id", "predicted_rent > 0"), [(1, True)])
