"""Deterministic row selection, numbering and splitting, independent of input order and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.runtime import checkpoint_frame

_DRAW_STEPS = 2**52


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the first row per key in sort order, with any additional group aggregates. Null keys compare equal.

    Uses an aggregation rather than a window, so each task shuffles at most one row for a hot key.
    """
    return _extreme_per_key(df, keys, order_by, F.min, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the last row per key in sort order. See :func:`first_per_key`."""
    return _extreme_per_key(df, keys, order_by, F.max, aggs)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable,
    aggs: dict[str, Column],
) -> DataFrame:
    passthrough_cols = [name for name in df.columns if name not in aggs]
    row_struct = F.struct(
        *order_by,
        *(name for name in passthrough_cols if name not in (*keys, *order_by)),
    )
    aggregated = df.groupBy(*keys).agg(
        agg_fn(row_struct).alias("picked"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return aggregated.select(
        *(name if name in keys else f"picked.{name}" for name in passthrough_cols),
        *aggs,
    )


def head_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows per group without replacement. The sample is deterministic for the same keys and seed."""
    return head_per_group(df, by, [random_fraction(key, seed), key], n).drop("position")


def random_fraction(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a deterministic pseudo-random number in [0, 1)."""
    return (
        F.pmod(F.xxhash64(F.xxhash64(F.lit(seed), key)), F.lit(_DRAW_STEPS))
        / _DRAW_STEPS
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, dtype: str = "int"
) -> DataFrame:
    """Add a 0-based global row number following a total order, without moving all rows into a single partition.

    Rows are sorted across partitions and numbered within each. Only the partition sizes go to a single task, where
    their cumulative sum gives each partition's starting offset.
    """
    id_cols = {
        "partition": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint_frame(df.orderBy(*order_by).withColumns(id_cols))
    partition_sizes = sorted_df.groupBy("partition").agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    partition_start = F.sum("size").over(Window.orderBy("partition")) - F.col("size")
    offsets = partition_sizes.select(
        "partition", (partition_start - F.col("first_serial")).alias("shift")
    )
    joined = sorted_df.join(F.broadcast(offsets), "partition")
    return joined.select(
        *df.columns, (F.col("serial") + F.col("shift")).cast(dtype).alias(output_col)
    )
