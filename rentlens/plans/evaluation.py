"""Evaluate models using their logged predictions on holdout listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.numbers import to_integer_amount
from rentlens.models.estimates import format_rent_quote
from rentlens.models.training_data import FEATURES, SEED
from rentlens.operators.accuracy import (
    accuracy,
    round_metrics,
    with_axis_limit,
    with_residuals,
)
from rentlens.operators.listings import is_normal_price
from rentlens.operators.selection import sample_per_group
from rentlens.sources.tables import read_clean_table, read_table

SAMPLE_SIZE = 5


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_table(spark, data_dir, "holdout_scores")


def compare_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error, root mean squared error and R-squared of each logged model."""
    return round_metrics(accuracy(_read_scores(spark, data_dir), ["model_name"]))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's actual vs. predicted plot, with the axis limit for its identity line."""
    points = with_axis_limit(_read_scores(spark, data_dir), ["model_name"])
    return points.select(
        "score_id", "model_name", "actual_price", "predicted_price", "axis_limit"
    )


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout listing with its features, rounded prediction and error in CHF."""
    residuals = with_residuals(_read_scores(spark, data_dir))
    return residuals.select(
        "score_id",
        "model_name",
        *FEATURES,
        "actual_price",
        "rounded_price",
        "error_chf",
    )


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five holdout predictions per model for manual inspection."""
    residuals = prediction_residuals(spark, data_dir).dropna(subset="error_chf")
    return sample_per_group(residuals, ["model_name"], "score_id", SAMPLE_SIZE, SEED)


def canton_error_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's error by canton with the count of listings available for training, to reveal low coverage."""
    errors = accuracy(_read_scores(spark, data_dir), ["model_name", "canton"])
    coverage = (
        read_table(spark, data_dir, "listings")
        .filter(is_normal_price())
        .groupBy("canton")
        .count()
    )
    return errors.join(coverage, "canton", "left").select(
        "model_name",
        "canton",
        F.col("n").alias("n_scored"),
        "mae",
        "rmse",
        F.zeroifnull("count").alias("n_listings"),
    )


def format_rent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format raw predictions as non-negative quotes in whole francs, with thousands separators."""
    scores = read_table(spark, data_dir, "holdout_scores")
    rents = scores.select(
        "score_id", to_integer_amount("predicted_price").alias("rent_chf")
    )
    return rents.withColumn("quote", format_rent_quote("rent_chf"))
