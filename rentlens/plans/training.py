"""Jobs that train, evaluate and save the rent models."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.models.estimates import save_city_lookups
from rentlens.models.rent_model import (
    MODEL_KINDS,
    BoostingConfig,
    RentModel,
    fit_category_splits,
    fit_target_statistics,
)
from rentlens.models.training_data import (
    FEATURES,
    TARGET,
    frequent_cities,
    prepare_model_input,
    filter_split,
    compute_size_medians,
    split_sizes,
    with_folds,
    with_split,
)
from rentlens.models.tree_nodes import TreeNodes
from rentlens.operators.accuracy import (
    accuracy,
    round_metrics,
    with_axis_limit,
    with_residuals,
)
from rentlens.operators.grids import complete_groups
from rentlens.operators.listings import PRICE_CAP
from rentlens.operators.selection import with_global_row_number
from rentlens.plans import evaluation
from rentlens.runtime import (
    application_folder,
    checkpoint_frame,
    broadcast_if_small,
    run_concurrently,
    create_scratch_folder,
    stage,
)
from rentlens.sources.outputs import OutputFolder, Version, publish, published
from rentlens.sources.tables import (
    validate_table_schemas,
    fingerprint,
    literal_table,
    read_table,
)

# The model type used for scoring requests. It handles unseen cantons and cities gracefully.
SAVED_KIND = "target_statistics"

_EVALUATION_TABLES = {
    "metrics": evaluation.compare_model_metrics,
    "actual_vs_predicted": evaluation.actual_vs_predicted,
    "residuals": evaluation.prediction_residuals,
    "samples": evaluation.sample_predictions,
}


def run_training(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    boosting: BoostingConfig = BoostingConfig(),
) -> Version:
    """Train both rent model types, compare them on the holdout set, and save one with its city lookups.

    The model, lookups, ``metrics``, ``feature_importance`` and ``held_out_predictions`` are published together, so a
    model is never paired with another run's lookups. Nothing is published unless the reloaded model reproduces the
    fitted model's predictions. The lookups include the medians used for imputation.
    """
    validate_table_schemas(spark, data_dir, "listings")
    listings = read_table(spark, data_dir, "listings")
    input_fingerprint = _training_fingerprint(spark, data_dir, boosting)
    lookup_tasks = {
        "cities": lambda: checkpoint_frame(frequent_cities(listings)),
        "medians": lambda: broadcast_if_small(compute_size_medians(listings)),
    }
    cities, medians = run_concurrently(spark, lookup_tasks).values()
    rows = stage(
        with_folds(
            with_split(
                prepare_model_input(listings, cities, medians=medians), boosting.seed
            ),
            boosting.seed,
        )
    )

    def fit_and_predict(model_name: str) -> tuple[RentModel, DataFrame]:
        model = MODEL_KINDS[model_name](filter_split(rows, "train"), boosting)
        return model, _predict_holdout(model, filter_split(rows, "test")).withColumn(
            "model_name", F.lit(model_name)
        )

    fit_results = run_concurrently(
        spark,
        {
            model_name: partial(fit_and_predict, model_name)
            for model_name in MODEL_KINDS
        },
    )
    ranked_features = [
        (model_name, *row)
        for model_name, (model, _) in fit_results.items()
        for row in _rank_features(model.importance)
    ]
    importance = literal_table(
        spark,
        ranked_features,
        "model_name string, feature string, importance double, position int",
    )

    def save_model(output: Version) -> None:
        model, holdout_predictions = fit_results[SAVED_KIND]
        model.save(output)
        _reload_and_verify_model(output, holdout_predictions)

    def save_comparison(output: Version) -> None:
        holdout_predictions = reduce(
            DataFrame.union, [scored for _, scored in fit_results.values()]
        )
        split_counts = split_sizes(rows)
        predictions = output.save(
            "held_out_predictions", with_residuals(holdout_predictions)
        )
        output.report("training", {**asdict(boosting), **split_counts})
        output.save("metrics", _build_model_comparison(predictions, split_counts))
        output.save("feature_importance", importance)

    def save_lookups(output: Version) -> None:
        save_city_lookups(output, cities)
        output.save("fill_medians", medians)

    with publish(spark, model_dir, input_fingerprint) as output:
        writers = {
            "model": save_model,
            "comparison": save_comparison,
            "lookups": save_lookups,
        }
        run_concurrently(
            spark, {name: partial(writer, output) for name, writer in writers.items()}
        )
    return output


def run_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str,
    boosting: BoostingConfig = BoostingConfig(),
) -> Version:
    """Log both models' holdout predictions and derive metrics, actual-vs-predicted pairs, residuals and samples.

    The models are trained into ``model_dir`` unless its latest run used the same listings and config. The log is
    written to ``holdout_scores.parquet``, so the published report can serve as ``data_dir`` for any job that reads it.
    """
    if not OutputFolder(spark, model_dir).is_current(
        _training_fingerprint(spark, data_dir, boosting)
    ):
        run_training(spark, data_dir, model_dir, boosting)
    holdout_predictions = published(spark, model_dir).load("held_out_predictions")
    scores = holdout_predictions.select(
        "model_name", "row_id", *FEATURES, "actual_price", "predicted_price"
    )
    prediction_log = with_global_row_number(
        scores, ["model_name", "row_id"], "score_id", "bigint"
    )
    with publish(spark, output_dir) as report:
        report.save(
            "holdout_scores.parquet",
            prediction_log.withColumn("scored_at", F.localtimestamp()),
        )

        def save_table(table_name: str) -> DataFrame:
            return report.save(
                table_name, _EVALUATION_TABLES[table_name](spark, report.path)
            )

        run_concurrently(
            spark,
            {
                table_name: partial(save_table, table_name)
                for table_name in _EVALUATION_TABLES
            },
        )
    return report


def run_explanation(spark: SparkSession, model_dir: str, output_dir: str) -> Version:
    """Explain the model saved in ``model_dir`` by measuring how much each split changes the predicted rent.

    Publishes ``nodes``, with each node's row count, value and prediction change, and ``feature_importance``, which
    ranks the four features by their percentage of the total prediction change.
    """
    model = RentModel.load(published(spark, model_dir))
    nodes = TreeNodes(spark, model.trees, FEATURES, model.saved_nodes)
    ranked_features = _rank_features(
        {
            feature: 100 * share
            for feature, share in nodes.shares("prediction_change").items()
        }
    )
    importance = literal_table(
        spark, ranked_features, "feature string, importance double, position int"
    )
    columns = [
        "tree_no",
        "node_no",
        "feature",
        "n_rows",
        "node_value",
        "prediction_change",
        "importance",
    ]
    with publish(spark, output_dir) as output:
        output.save(
            "nodes",
            nodes.outline.join(F.broadcast(importance), "feature", "left").select(
                *columns
            ),
        )
        output.save("feature_importance", importance)
    return output


def _rank_features(importance: Mapping[str, float]) -> list[tuple[str, float, int]]:
    ranked = sorted(importance.items(), key=lambda item: (-item[1], item[0]))
    return [
        (feature, share, position)
        for position, (feature, share) in enumerate(ranked, 1)
    ]


def _predict_holdout(model: RentModel, test_rows: DataFrame) -> DataFrame:
    return (
        model.predict_many(test_rows)
        .withColumnRenamed(TARGET, "actual_price")
        .drop("split", "fold")
    )


def _build_model_comparison(
    predictions: DataFrame, split_counts: dict[str, int]
) -> DataFrame:
    metrics = complete_groups(
        round_metrics(accuracy(predictions, ["model_name"])),
        "model_name",
        [*MODEL_KINDS],
    )
    count_cols = [
        F.lit(count).cast("bigint").alias(name) for name, count in split_counts.items()
    ]
    is_saved = (F.col("model_name") == SAVED_KIND).alias("is_saved")
    return metrics.select("model_name", *count_cols, "mae", "rmse", "r2", is_saved)


def _reload_and_verify_model(version: Version, predictions: DataFrame) -> RentModel:
    """Reload the saved model and verify that it reproduces the fitted model's predictions."""
    reloaded = RentModel.load(version)
    if (
        reloaded.predict_many(predictions, "again")
        .filter(F.col("again") != F.col("predicted_price"))
        .count()
    ):
        raise RuntimeError(
            f"the model in {version.path} does not predict as the fitted one did"
        )
    return reloaded


def _prepare_split_data(
    spark: SparkSession,
    data_dir: str,
    seed: int,
    cap: float = PRICE_CAP,
    medians: DataFrame | None = None,
) -> DataFrame:
    listings = read_table(spark, data_dir, "listings")
    rows = with_split(
        prepare_model_input(listings, frequent_cities(listings, cap), cap, medians),
        seed,
    )
    return stage(with_folds(rows, seed).drop("listing_url"))


def _predict_all_rows(model: RentModel, rows: DataFrame) -> DataFrame:
    return model.predict_many(rows).select("row_id", "split", TARGET, "predicted_price")


def _training_fingerprint(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig
) -> str:
    return fingerprint(spark, data_dir, ["listings"], boosting)


def _model_folder(spark: SparkSession, data_dir: str, boosting: BoostingConfig) -> str:
    return application_folder(
        spark, f"model-{_training_fingerprint(spark, data_dir, boosting)}"
    )


def saved_model_folder(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> str:
    """Return this application's :func:`train_rent_models` directory for these listings, training first if needed."""
    model_dir = _model_folder(spark, data_dir, boosting)
    if not OutputFolder(spark, model_dir).committed():
        run_training(spark, data_dir, model_dir, boosting)
    return model_dir


def train_rent_models(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train both model types from scratch and return their holdout metrics; see :func:`run_training`."""
    return run_training(
        spark, data_dir, _model_folder(spark, data_dir, boosting), boosting
    ).load("metrics")


def rent_feature_importance(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return the four features of each :func:`train_rent_models` model, ranked by error reduction or prediction change."""
    return published(spark, saved_model_folder(spark, data_dir, boosting)).load(
        "feature_importance"
    )


def explain_saved_model(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return each tree node saved by :func:`train_rent_models` with its prediction change; see :func:`run_explanation`."""
    model_dir = saved_model_folder(spark, data_dir, boosting)
    return run_explanation(
        spark, model_dir, create_scratch_folder(spark, "explanation")
    ).load("nodes")


def evaluate_trained_models(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return each model's holdout predictions with residuals, axis limit and sample flag; see :func:`run_evaluation`."""
    model_dir = _model_folder(spark, data_dir, boosting)
    report = run_evaluation(
        spark, data_dir, create_scratch_folder(spark, "evaluation"), model_dir, boosting
    )
    sample_flags = F.broadcast(
        report.load("samples").select("score_id", F.lit(True).alias("is_sampled"))
    )
    scores = with_axis_limit(
        with_residuals(report.load("holdout_scores.parquet")), ["model_name"]
    )
    price_cols = ["actual_price", "predicted_price", "error_chf", "axis_limit"]
    flagged_scores = scores.join(sample_flags, "score_id", "left").fillna(
        False, "is_sampled"
    )
    return flagged_scores.select(
        "model_name", "row_id", "score_id", *FEATURES, *price_cols, "is_sampled"
    )


def predict_with_category_splits(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Predict each listing's rent using trees with categorical splits on canton and city."""
    rows = _prepare_split_data(spark, data_dir, boosting.seed)
    return _predict_all_rows(
        fit_category_splits(filter_split(rows, "train"), boosting), rows
    )


def predict_with_target_statistics(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train trees on target-encoded canton and city, then save and reload the model and predict each listing's rent."""
    rows = _prepare_split_data(spark, data_dir, boosting.seed)
    model = fit_target_statistics(filter_split(rows, "train"), boosting)
    with publish(spark, create_scratch_folder(spark, "model")) as output:
        model.save(output)
        reloaded = _reload_and_verify_model(
            output, _predict_holdout(model, filter_split(rows, "test"))
        )
    return _predict_all_rows(reloaded, rows)


def price_cap_ablation(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Compare holdout metrics for the same model trained with and without the price cap that excludes luxury listings."""
    medians = compute_size_medians(read_table(spark, data_dir, "listings"))

    def evaluate_segment(segment: str, cap: float) -> DataFrame:
        rows = _prepare_split_data(spark, data_dir, boosting.seed, cap, medians)
        metrics = accuracy(
            _predict_holdout(
                fit_target_statistics(filter_split(rows, "train"), boosting),
                filter_split(rows, "test"),
            ),
            [],
        )
        n_rows = F.lit(rows.count()).cast("bigint").alias("n_rows")
        return metrics.select(
            F.lit(segment).alias("segment"),
            n_rows,
            F.col("n").alias("n_test"),
            "mae",
            "rmse",
            "r2",
        )

    cap_by_segment = {"capped": PRICE_CAP, "uncapped": math.inf}
    results = run_concurrently(
        spark,
        {
            segment: partial(evaluate_segment, segment, cap)
            for segment, cap in cap_by_segment.items()
        },
    )
    return reduce(DataFrame.union, results.values())
