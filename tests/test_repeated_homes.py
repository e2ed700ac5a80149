"""Check that listings with identical features are scored only once. All listings are synthetic."""

from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from rentlens.models.rent_model import RentModel
from rentlens.plans import training
from rentlens.sources.outputs import publish
from rentlens.sources.tables import literal_table

HOMES = [
    ("AA", "x", 50.0, 2.0),
    ("AA", "x", 50.0, 3.0),
    (None, "x", 70.0, 2.0),
    ("AA", None, 80.0, None),
]


def make_formula_model(formula):
    return RentModel(
        PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {formula} AS prediction FROM __THIS__"
                )
            ]
        ),
        {},
    )


@pytest.fixture
def model(spark):
    return make_formula_model("20 * living_area_m2 + zeroifnull(rooms)")


@pytest.fixture
def listings(spark):
    rows = [
        (i // 2, *home, 20 * home[2] + (home[3] or 0), "test")
        for i, home in enumerate(HOMES * 5)
    ]
    feature_schema = (
        "canton string, city_grouped string, living_area_m2 double, rooms double"
    )
    return literal_table(
        spark,
        rows * 2,
        f"row_id bigint, {feature_schema}, price_chf double, split string",
    )


@pytest.fixture
def scored_counts(monkeypatch):
    counts, original_predict = [], RentModel.predict

    def count_and_predict(self, df, *args):
        counts.append(df.count())
        return original_predict(self, df, *args)

    monkeypatch.setattr(RentModel, "predict", count_and_predict)
    return counts


def test_holdout_scoring_deduplicates_feature_rows(model, listings, scored_counts):
    actual = training._predict_holdout(model, listings).select(
        "row_id", "predicted_price"
    )
    assert Counter(actual.collect()) == Counter(
        listings.select("row_id", "price_chf").collect()
    )
    assert scored_counts == [len(HOMES)]


def test_full_dataset_scoring_deduplicates_feature_rows(model, listings, scored_counts):
    actual = training._predict_all_rows(model, listings)
    assert Counter(actual.collect()) == Counter(
        listings.select("row_id", "split", "price_chf", "price_chf").collect()
    )
    assert scored_counts == [len(HOMES)]


def test_reloaded_model_is_verified_on_distinct_feature_rows(
    spark, model, listings, scored_counts, tmp_path
):
    with publish(spark, str(tmp_path)) as output:
        model.save(output)
    predictions = listings.withColumnRenamed("price_chf", "predicted_price")
    training._reload_and_verify_model(output, predictions)
    assert scored_counts == [len(HOMES)]
    with pytest.raises(RuntimeError, match="does not predict as the fitted one"):
        training._reload_and_verify_model(
            output, predictions.replace(1600.0, 1601.0, "predicted_price")
        )
