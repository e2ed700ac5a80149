"""Regression metrics for rent predictions. Inputs must have ``actual_price`` and ``predicted_price`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.numbers import round_half_even
from rentlens.runtime import broadcast_if_small

_PRICE_COLUMNS = ["actual_price", "predicted_price"]


def filter_scored_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have both an actual and a predicted price."""
    return df.dropna(subset=_PRICE_COLUMNS)


def error_metric_aggs() -> list[Column]:
    """Return aggregate expressions for ``mae`` and ``rmse``. Rows where either price is null are ignored."""
    return [
        F.avg(F.abs(_error())).alias("mae"),
        F.sqrt(_mean_squared_error()).alias("rmse"),
    ]


def accuracy(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse`` and ``r2`` per group.

    R-squared compares the model with a baseline that predicts the group mean, so it can be negative for a poor model.
    It is null if the actual price is constant.
    """
    has_variance = F.min("actual_price") < F.max("actual_price")
    r2 = F.when(
        has_variance, 1 - F.try_divide(_mean_squared_error(), F.var_pop("actual_price"))
    )
    return (
        filter_scored_rows(df)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), *error_metric_aggs(), r2.alias("r2"))
    )


def round_metrics(metrics: DataFrame) -> DataFrame:
    """Round errors to whole francs and R-squared to four decimal places."""
    decimals = {"mae": 0, "rmse": 0, "r2": 4}
    return metrics.withColumns(
        {name: round_half_even(name, scale) for name, scale in decimals.items()}
    )


def with_residuals(df: DataFrame) -> DataFrame:
    """Add ``rounded_price`` and ``error_chf`` in whole francs. A positive error means the model overpredicts."""
    rounded = round_half_even("predicted_price")
    return df.withColumns(
        {
            "rounded_price": rounded,
            "error_chf": round_half_even(rounded - F.col("actual_price")),
        }
    )


def with_axis_limit(
    df: DataFrame, group_cols: Sequence[str], padding_factor: float = 1.05
) -> DataFrame:
    """Keep rows with both prices and add an ``axis_limit`` that fits all of a group's points in a square plot."""
    scored_df = filter_scored_rows(df)
    limits = scored_df.groupBy(*group_cols).agg(
        (F.max(F.greatest(*_PRICE_COLUMNS)) * padding_factor).alias("axis_limit")
    )
    return scored_df.join(broadcast_if_small(limits), list(group_cols))


def _error() -> Column:
    return F.col("predicted_price") - F.col("actual_price")


def _mean_squared_error() -> Column:
    error = _error()
    return F.avg(error * error)
