"""Frequency counts for high-cardinality categorical columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.selection import first_per_key


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values with ``position`` and ``count``. Ties go to the smaller value."""
    order_by = [F.desc("count"), column]
    top_k = df.dropna(subset=column).groupBy(column).count().orderBy(*order_by).limit(k)
    return top_k.select(
        column,
        F.row_number().over(Window.orderBy(*order_by)).alias("position"),
        "count",
    )


def frequent_values(
    df: DataFrame,
    column: str,
    min_count: int,
    mode_of: str,
    weight: Column | str | None = None,
) -> DataFrame:
    """Return the non-null values with at least ``min_count`` rows, with their ``count`` and the mode of ``mode_of``.

    Ties for the mode go to the smaller value. If given, ``weight`` is used as each row's frequency weight.
    """
    count_expr = (F.count("*") if weight is None else F.sum(weight)).alias("count")
    pair_counts = (
        df.dropna(subset=column)
        .groupBy(column, mode_of)
        .agg(count_expr)
        .withColumn("rarity", -F.col("count"))
    )
    value_counts = first_per_key(
        pair_counts, [column], ["rarity", mode_of], count=F.sum("count")
    )
    return value_counts.filter(F.col("count") >= min_count).select(
        column, "count", mode_of
    )


def collapse_rare(
    df: DataFrame,
    column: str,
    frequent_df: DataFrame,
    output_col: str,
    other_label: str,
) -> DataFrame:
    """Add ``output_col`` with the row's value if it is in ``frequent_df``, or ``other_label`` if it is rare or null."""
    joined = df.join(
        frequent_df.select(F.col(column).alias(output_col)),
        F.col(column) == F.col(output_col),
        "left",
    )
    return joined.withColumn(output_col, F.coalesce(output_col, F.lit(other_label)))
