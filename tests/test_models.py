"""Tests for training, saving and scoring the rent models. Most use a few boosting rounds; one runs all 500."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from rentlens.models.encodings import TargetStatistics, fit_ordinal_encoding
from rentlens.models.estimates import RentEstimator
from rentlens.models.rent_model import MODEL_KINDS, BoostingConfig
from rentlens.models.training_data import FEATURES
from rentlens.models.tree_nodes import TreeNodes
from rentlens.plans import evaluation, model_data, scoring, training
from rentlens.plans.model_data_sql import BUILD_MODEL_INPUT, FREQUENT_CITY_LOOKUP
from rentlens.plans.preparation_sql import IMPUTE_AREA_AND_ROOMS
from rentlens.plans.scoring_sql import VALIDATE_RENT_REQUESTS
from rentlens.sources.outputs import published
from rentlens.sources.tables import literal_table, read_table
from rentlens.streaming import quotes
from rentlens.streaming.inbox import read_inbox
from tests import awkward, brute_force
from tests.support import (
    assert_rows,
    backdate,
    run_sql,
    stop_before_commit,
    read_rows,
    write_rows,
    write_tables,
)

FAST_BOOSTING = BoostingConfig(rounds=8)
MINIMAL_BOOSTING = BoostingConfig(rounds=2)
TRAINING_SCHEMA = "canton string, city_grouped string, living_area_m2 double, rooms double, price_chf double"


def make_training_frame(spark, rows):
    """Build a training DataFrame, assigning rows to five folds round-robin."""
    return literal_table(
        spark,
        [(*row, i % 5) for i, row in enumerate(rows)],
        f"{TRAINING_SCHEMA}, fold int",
    )


@pytest.fixture(scope="module")
def metrics(spark, sample_dir):
    return {
        row.model_name: row
        for row in training.train_rent_models(
            spark, sample_dir, FAST_BOOSTING
        ).collect()
    }


@pytest.fixture(scope="module")
def model_dir(spark, sample_dir, metrics):
    return training.saved_model_folder(spark, sample_dir, FAST_BOOSTING).removeprefix(
        "file:"
    )


@pytest.mark.parametrize("kind", ["category_splits", "target_statistics"])
def test_predictions_are_accurate_and_match_reported_metrics(
    spark, sample_dir, metrics, kind
):
    features = run_sql(sample_dir, BUILD_MODEL_INPUT).df()
    rows = (
        getattr(training, f"predict_with_{kind}")(spark, sample_dir, FAST_BOOSTING)
        .toPandas()
        .merge(features)
    )
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    errors = test.predicted_price - test.price_chf
    r2 = 1 - (errors**2).mean() / test.price_chf.var(ddof=0)

    assert 0.4 < r2 < 0.95
    # Predicted and actual means match on the feature values used for fitting. Out-of-fold encodings only approximate
    # those used at inference, so they need a wider tolerance; the explanation test checks equality on the former.
    tolerance = 0.01 if kind == "target_statistics" else 0.001
    assert train.predicted_price.mean() == pytest.approx(
        train.price_chf.mean(), rel=tolerance
    )
    assert (
        rows.groupby(
            ["canton", "city_grouped", "living_area_m2", "rooms"]
        ).predicted_price.nunique()
        == 1
    ).all()
    test_metrics = (
        round(errors.abs().mean()),
        round((errors**2).mean() ** 0.5),
        round(r2, 4),
    )
    assert metrics[kind] == (
        kind,
        len(features),
        len(train),
        len(test),
        *test_metrics,
        kind == "target_statistics",
    )


def test_feature_importances_are_ranked_and_normalized(spark, sample_dir, metrics):
    by_model = (
        training.rent_feature_importance(spark, sample_dir, FAST_BOOSTING)
        .toPandas()
        .groupby("model_name")
    )
    assert set(by_model.groups) == set(metrics)
    for _, rows in by_model:
        ranked = rows.sort_values("position")
        assert list(ranked.position) == [1, 2, 3, 4]
        assert (
            ranked.importance.is_monotonic_decreasing
            and ranked.importance.sum() == pytest.approx(1)
        )
        assert ranked.feature.iloc[0] == "living_area_m2"
        assert (
            ranked.importance[ranked.feature.isin(["canton", "city_grouped"])].sum()
            > 0.05
        )


def test_price_cap_improves_metrics(spark, sample_dir, metrics):
    capped, uncapped = sorted(
        training.price_cap_ablation(spark, sample_dir, FAST_BOOSTING).collect()
    )
    saved = metrics["target_statistics"]
    assert (capped.n_rows, capped.n_test, round(capped.r2, 4)) == (
        saved.n_rows,
        saved.n_test,
        saved.r2,
    )
    assert uncapped.n_rows == sum(
        np.isfinite(row.price_chf) for row in read_rows(sample_dir, "listings")
    )
    assert capped.r2 > uncapped.r2 and capped.mae < uncapped.mae


def test_holdout_prices_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    before = (
        training.predict_with_target_statistics(spark, awkward_dir, MINIMAL_BOOSTING)
        .drop("price_chf")
        .collect()
    )
    holdout_ids = {row.row_id for row in before if row.split == "test"}
    listings = [
        (*row[:3], 1.0, *row[4:]) if row[0] in holdout_ids else row
        for row in awkward.tables()["listings"]
    ]
    after = training.predict_with_target_statistics(
        spark, write_tables(tmp_path, listings=listings), MINIMAL_BOOSTING
    )
    assert holdout_ids
    assert_rows(after.drop("price_chf"), before)


def test_default_config_trains_accurate_models(spark, sample_dir, tmp_path):
    output = training.run_training(spark, sample_dir, str(tmp_path))
    assert output.read_json("training.json")["rounds"] == 500
    assert all(
        0.55 < row.r2 < 0.95 and row.mae <= row.rmse
        for row in output.load("metrics").collect()
    )
    for _, rows in output.load("held_out_predictions").toPandas().groupby("model_name"):
        assert rows.predicted_price.mean() == pytest.approx(
            rows.actual_price.mean(), rel=0.03
        )
    for _, rows in output.load("feature_importance").toPandas().groupby("model_name"):
        assert (
            0.15
            <= rows.importance[rows.feature.isin(["living_area_m2", "rooms"])].sum()
            <= 0.95
        )


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_single_tree_separates_many_small_cities_with_alternating_rents(spark, kind):
    rows = [
        ("AA", f"city {n:03d}", 50.0, 2.0, 1000.0 + n % 2 * 900)
        for n in range(400)
        for _ in range(20 + n % 80)
    ]
    train_df = make_training_frame(spark, rows)
    predictions = MODEL_KINDS[kind](train_df, BoostingConfig(rounds=1)).predict(
        train_df
    )
    assert_rows(
        predictions.select("price_chf", "predicted_price").distinct(),
        [(1000.0, 1000.0), (1900.0, 1900.0)],
    )


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_adjacent_areas_split_only_when_min_leaf_rows_is_met(spark, kind):
    rows = [
        ("AA", "Town", area, 2.0, rent)
        for area, rent in [(99.0, 900.0), (101.0, 1100.0)] * 20
    ]
    train_df = make_training_frame(
        spark, rows + [("AA", "Town", 100.0, 2.0, 1000.0)] * 9000
    )

    def predict_distinct_rents(min_leaf_rows):
        model = MODEL_KINDS[kind](
            train_df, BoostingConfig(rounds=1, min_leaf_rows=min_leaf_rows)
        )
        return model.predict(train_df).select("predicted_price").distinct()

    assert_rows(predict_distinct_rents(20), [(900.0,), (1000.0,), (1100.0,)])
    assert_rows(predict_distinct_rents(21), [(1000.0,)])


def test_city_unseen_at_node_follows_majority_branch(spark):
    groups = [("Plain", 200.0, 4000.0, 300), ("Posh", 200.0, 4500.0, 30)]
    groups += [
        (city, 20.0, 500.0, n)
        for city, n in [("Plain", 300), ("Posh", 300), ("Studios", 20)]
    ]
    rows = [
        ("AA", city, area, 2.0, rent)
        for city, area, rent, n in groups
        for _ in range(n)
    ]
    model = MODEL_KINDS["category_splits"](
        literal_table(spark, rows, TRAINING_SCHEMA), BoostingConfig(rounds=1)
    )
    unseen = [("AA", city, 200.0, 2.0, 4000.0) for city in ("Studios", "Never seen")]
    input_df = literal_table(spark, [*set(rows), *unseen], TRAINING_SCHEMA)
    assert model.predict(input_df).where("predicted_price != price_chf").collect() == []


def test_feature_importance_is_share_of_total_gain(spark):
    features = [(area, rooms) for area in (0.0, 1.0) for rooms in (0.0, 1.0)] * 20
    train_df = literal_table(
        spark,
        [("AA", "Town", a, r, 300 * a + 100 * r) for a, r in features],
        TRAINING_SCHEMA,
    )
    importance = MODEL_KINDS["category_splits"](train_df, MINIMAL_BOOSTING).importance
    assert importance == pytest.approx(
        {"canton": 0, "city_grouped": 0, "living_area_m2": 0.9, "rooms": 0.1}
    )


def test_split_separates_20000_cities_and_lists_only_minority_side(spark):
    columns = [
        "'AA'",
        "string(id % 20000)",
        "50D",
        "2D",
        "if(id % 20000 % 97 = 0, 3000D, 1000D)",
    ]
    train_df = spark.range(40_000).selectExpr(*columns).toDF(*FEATURES, "price_chf")
    model = MODEL_KINDS["category_splits"](
        train_df, BoostingConfig(rounds=2, max_listed_categories=20_000)
    )
    assert model.predict(train_df).where("predicted_price != price_chf").isEmpty()
    assert TreeNodes(spark, model.trees, FEATURES).n_listed_categories() == len(
        range(0, 20_000, 97)
    )
    mask_model = MODEL_KINDS["category_splits"](train_df, MINIMAL_BOOSTING)
    assert mask_model.predict(train_df).where("predicted_price != price_chf").isEmpty()
    assert mask_model.trees.masks.n_rows == len(range(0, 20_000, 97))


def test_explanation_matches_node_statistics_of_out_of_fold_rows(
    spark, sample_dir, model_dir
):
    *_, assembler, trees = RentEstimator.load(spark, model_dir).model.pipeline.stages
    statistics = model_data.out_of_fold_rent_statistics(spark, sample_dir).where(
        "split = 'train'"
    )
    encoded = statistics.selectExpr(
        "row_id", "canton_stat AS canton_encoded", "city_stat AS city_grouped_encoded"
    )
    train_df = assembler.transform(
        encoded.join(model_data.build_model_input(spark, sample_dir), "row_id")
    )
    scored = (
        trees.setLeafCol("leaves")
        .transform(train_df)
        .select("leaves", "prediction", "price_chf")
        .collect()
    )
    leaf_ids = np.array([row.leaves for row in scored], int)
    predictions = np.zeros(len(scored))

    nodes = training.explain_saved_model(spark, sample_dir, FAST_BOOSTING).collect()
    assert {node.tree_no for node in nodes} == set(range(1, FAST_BOOSTING.rounds + 1))
    gains = dict.fromkeys(FEATURES, 0.0)
    for tree in range(FAST_BOOSTING.rounds):
        tree_nodes = {
            f"{node.node_no:b}": node for node in nodes if node.tree_no == tree + 1
        }
        paths = np.array(
            sorted(path for path, node in tree_nodes.items() if node.feature is None)
        )[leaf_ids[:, tree]]
        values = np.array([tree_nodes[path].node_value for path in paths])
        predictions += values
        for path, node in tree_nodes.items():
            parent, *children = (
                values[np.char.startswith(paths, path + suffix)]
                for suffix in ("", "0", "1")
            )
            gain = sum(
                len(child) * (child.mean() - parent.mean()) ** 2
                for child in children
                if node.feature
            )
            assert node[3:6] == pytest.approx(
                (len(parent), parent.mean(), gain), abs=1e-6
            )
            gains[node.feature] = gains.get(node.feature, 0) + gain
    assert predictions == pytest.approx([row.prediction for row in scored])
    assert predictions.mean() == pytest.approx(
        np.mean([row.price_chf for row in scored])
    )
    expected = {
        feature: 100 * gains[feature] / sum(gains.values()) for feature in FEATURES
    }
    assert {node.feature: node.importance for node in nodes} == pytest.approx(
        {**expected, None: None}
    )


def test_saved_pipeline_scores_raw_requests_standalone(spark, sample_dir, model_dir):
    requests = read_table(spark, sample_dir, "rent_requests")
    expected = (
        RentEstimator.load(spark, model_dir)
        .model.predict(requests)
        .select("request_id", "predicted_price")
    )
    pipeline = PipelineModel.load(published(spark, model_dir).path_of("pipeline"))
    assert_rows(
        pipeline.transform(requests).select("request_id", "prediction"),
        expected.collect(),
    )


def test_evaluation_log_reproduces_training_run_metrics(
    spark, sample_dir, model_dir, metrics, tmp_path
):
    with stop_before_commit():
        training.run_evaluation(
            spark, sample_dir, str(tmp_path), model_dir, FAST_BOOSTING
        )
    report = training.run_evaluation(
        spark, sample_dir, str(tmp_path), model_dir, FAST_BOOSTING
    )
    assert len(list(Path(model_dir).glob("v*"))) == 1
    assert_rows(
        report.load("metrics"),
        [(name, m.n_test, m.mae, m.rmse, m.r2) for name, m in metrics.items()],
    )

    rows = training.evaluate_trained_models(spark, sample_dir, FAST_BOOSTING).toPandas()
    assert rows.score_id.is_unique and (rows.groupby("row_id").size() == 2).all()
    assert list(rows.error_chf) == list(
        (rows.predicted_price.round() - rows.actual_price).round()
    )
    sampled_ids = {
        row.score_id
        for row in evaluation.sample_predictions(spark, report.path).collect()
    }
    assert set(rows.score_id[rows.is_sampled]) == sampled_ids and len(sampled_ids) == 10


def test_ingested_listings_are_appraised_exactly_once(
    spark, sample_dir, model_dir, tmp_path
):
    for _ in range(2):
        rows = scoring.run_appraisal(
            spark, sample_dir, str(tmp_path), model_dir
        ).toPandas()
    accepted = [
        row[:2] for row in brute_force.parse_loaded_lines(sample_dir) if not row[2]
    ]
    assert sorted(zip(rows.file_name, rows.line_no)) == sorted(accepted)
    assert list(rows.predicted_rent.isna()) == list(rows.price_chf > 5000)
    scored = rows.dropna(subset="predicted_rent")
    assert 0.4 < 1 - (scored.error_chf**2).mean() / scored.price_chf.var(ddof=0) < 0.95


def test_appraisal_imputes_from_training_listings_only(
    spark, sample_dir, model_dir, tmp_path
):
    imputed = run_sql(sample_dir, IMPUTE_AREA_AND_ROOMS).df()
    by_canton, overall = (
        imputed[imputed.area_origin == origin].iloc[0]
        for origin in ("canton", "overall")
    )
    lines = [
        f"{canton},2026-02-03,900,{area},,Nowhere,,site"
        for canton, area in [(by_canton.canton, ""), ("??", "")]
    ]
    (tmp_path / "new.csv").write_text(
        "\n".join([awkward.HEADER, *lines, "??,2026-02-03,900,7,,,,site"])
    )
    appraised = scoring.run_appraisal(
        spark, str(tmp_path), f"{tmp_path}/out", model_dir
    ).where("predicted_rent > 0")
    expected = [
        (2, "Other", float(by_canton.living_area_m2)),
        (3, "Other", float(overall.living_area_m2)),
    ]
    assert_rows(
        appraised.select("line_no", "city_grouped", "living_area_m2"),
        [*expected, (4, "Other", 7.0)],
    )


def test_encodings_handle_unseen_values(spark):
    df = literal_table(
        spark,
        [("b", 10.0, 0), ("b", 20.0, 1), ("Z", 60.0, 1)],
        "city string, rent double, fold int",
    )
    input_df = literal_table(
        spark, [("Z",), ("b",), ("unseen",), (None,)], "city string"
    )

    def encode_cities(encoding):
        return dict(encoding.apply(input_df, "encoded_city").collect())

    assert encode_cities(fit_ordinal_encoding(df, "city")) == {
        "Z": 0,
        "b": 1,
        "unseen": 2,
        None: 2,
    }
    target_encoding = TargetStatistics.fit(df, ["city"], "rent").encoding("city")
    assert encode_cities(target_encoding) == {
        "Z": 45.0,
        "b": 20.0,
        "unseen": 30.0,
        None: 30.0,
    }


def test_requests_are_quoted_or_quarantined(spark, sample_dir, model_dir, tmp_path):
    responses = scoring.run_scoring(spark, sample_dir, str(tmp_path), model_dir)
    expected = run_sql(
        sample_dir,
        f"SELECT request_id, reject_reason, canton FROM ({VALIDATE_RENT_REQUESTS})",
    )
    assert_rows(
        responses.select("request_id", "reject_reason", "canton"), expected.fetchall()
    )

    output = published(spark, str(tmp_path))
    quoted, rejected = (
        output.load(f"answers/outcome={outcome}").toPandas()
        for outcome in ("accepted", "quarantined")
    )
    assert list(quoted.quote) == [f"CHF {rent:,}" for rent in quoted.predicted_rent]
    assert quoted.predicted_rent.rank().corr(quoted.living_area_m2.rank()) > 0.6
    q1, q3 = (
        run_sql(sample_dir, BUILD_MODEL_INPUT).df().price_chf.quantile([0.25, 0.75])
    )
    assert q1 < quoted.predicted_rent.median() < q3

    supplied_cantons = {
        row.request_id: row.canton for row in read_rows(sample_dir, "rent_requests")
    }
    assert list(rejected.supplied_canton) == [
        supplied_cantons[request_id] for request_id in rejected.request_id
    ]
    assert rejected.reject_reason.notna().all() and rejected[
        ["predicted_rent", "quote"]
    ].isna().all(axis=None)


def test_stream_scoring_matches_batch_scoring(spark, sample_dir, metrics):
    batch_rows = scoring.score_rent_requests(spark, sample_dir, FAST_BOOSTING).collect()
    assert_rows(
        quotes.stream_score_rent_requests(spark, sample_dir, FAST_BOOSTING), batch_rows
    )


def test_restarted_stream_processes_late_files_and_deduplicates_requests(
    spark, awkward_dir, model_dir, tmp_path
):
    requests = awkward.tables()["rent_requests"]
    for days_old, rows in [(0, requests[:250]), (30, requests[150:])]:
        write_rows(tmp_path / "inbox" / f"{days_old}.parquet", "rent_requests", rows)
        backdate(tmp_path / "inbox" / f"{days_old}.parquet", days_old)
        stream = read_inbox(spark, str(tmp_path / "inbox"), "rent_requests", 1)
        responses = quotes.keep_answering(
            stream, str(tmp_path / "out"), awkward_dir, model_dir
        )
    assert_rows(
        responses,
        scoring.run_scoring(
            spark, awkward_dir, str(tmp_path / "batch"), model_dir
        ).collect(),
    )
    assert (
        responses.where("predicted_rent > 0").count()
        == responses.where("reject_reason IS NULL").count()
        > 0
    )


@pytest.mark.parametrize(
    "part", ["pipeline", "frequent_cities", "city_cantons", "fill_medians"]
)
def test_model_load_error_names_missing_artifact(spark, model_dir, tmp_path, part):
    incomplete_dir = shutil.copytree(
        model_dir, tmp_path / "model", ignore=shutil.ignore_patterns(part)
    )
    with pytest.raises(FileNotFoundError, match=part):
        RentEstimator.load(spark, str(incomplete_dir))


def test_interrupted_training_preserves_previous_model_and_lookups(
    spark, sample_dir, awkward_dir, model_dir, tmp_path
):
    folder = str(shutil.copytree(model_dir, tmp_path / "model"))
    with stop_before_commit():
        training.run_training(spark, awkward_dir, folder, MINIMAL_BOOSTING)
    assert len(list(Path(folder).glob("v*/pipeline"))) == 2
    estimator = RentEstimator.load(spark, folder)
    assert estimator.model.trees.getNumTrees == FAST_BOOSTING.rounds
    assert_rows(estimator.cities, run_sql(sample_dir, FREQUENT_CITY_LOOKUP).fetchall())


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no training rows"):
        training.train_rent_models(spark, empty_dir)
