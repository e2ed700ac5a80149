"""Data profiling: row counts, null counts and distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_name(
    df: DataFrame, label_col: str, aggs_by_name: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per name in ``aggs_by_name``."""
    records = [
        F.struct(
            F.lit(name).alias(label_col),
            *(agg.alias(column) for column, agg in aggs.items()),
        )
        for name, aggs in aggs_by_name.items()
    ]
    return df.agg(F.array(*records).alias("records")).select(F.inline("records"))


def count_missing(column: Column | str) -> Column:
    """Count the nulls in a column."""
    return F.count_if(F.isnull(column))


def compute_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and per-column null counts for the whole table and for each value of each given column.

    Uses a single pass. Each column is its own grouping set, so the other columns are null in its result rows.
    """
    null_counts = F.struct(*(count_missing(name).alias(name) for name in df.columns))
    grouped = df.groupingSets([[], *([name] for name in columns)], *columns)
    return grouped.agg(
        F.count("*").alias("tally_rows"), null_counts.alias("tally_missing")
    )


def missing_counts(
    df: DataFrame, distinct: Sequence[str] = (), tallies: DataFrame | None = None
) -> dict:
    """Collect the row count, per-column null counts and distinct counts of the ``distinct`` columns for job logging.

    Pass ``tallies`` to reuse a :func:`compute_value_counts` result for ``df`` that covers at least those columns.
    """

    def get_table_total(count_col: Column | str) -> Column:
        return F.zeroifnull(F.max(count_col))

    tallies = compute_value_counts(df, distinct) if tallies is None else tallies
    null_counts = F.struct(
        *(
            get_table_total(F.col("tally_missing")[name]).alias(name)
            for name in df.columns
        )
    )
    distinct_counts = [F.count(name).alias(f"distinct_{name}") for name in distinct]
    totals = tallies.agg(
        get_table_total("tally_rows").alias("rows"),
        null_counts.alias("missing"),
        *distinct_counts,
    )
    return totals.collect()[0].asDict(True)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, null count and exact distinct count.

    Each column is scanned and aggregated separately. A columnar file is still read only once, and this avoids the row
    expansion caused by multiple distinct counts in one aggregation.
    """

    def profile_column(name: str, dtype: str) -> DataFrame:
        return (
            df.groupBy(F.col(name).alias("value"))
            .count()
            .agg(
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.sum("count").alias("n_rows"),
                F.sum(F.when(F.isnull("value"), F.col("count"))).alias("n_missing"),
                F.count("value").alias("n_distinct"),
            )
        )

    return reduce(
        DataFrame.union, (profile_column(name, dtype) for name, dtype in df.dtypes)
    ).fillna(0)
