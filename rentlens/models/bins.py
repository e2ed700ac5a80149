"""Feature binning for tree training. Splits only distinguish bins, so training rows are aggregated by bin."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.models.residual_blocks import ResidualBlock, build_residual_block
from rentlens.runtime import ship_package

# Each tree level runs a Spark job, so tasks should be large enough to amortise overhead but still fit in worker memory.
_CELLS_PER_TASK = (100_000, 1_000_000)


class Bins(NamedTuple):
    """The bin ``edges`` of a column, in ascending order. A value equal to an edge falls in the lower bin.

    ``is_code`` marks a categorical feature, where each bin is one unordered category.
    """

    column: str
    edges: np.ndarray
    is_code: bool = False

    @classmethod
    def of_values(cls, column: str, values: np.ndarray, is_code: bool) -> Bins:
        """Create one bin per value. ``values`` must be in ascending order."""
        return cls(column, (values[:-1] + values[1:]) / 2, is_code)


def bin_offsets(features: Sequence[Bins]) -> np.ndarray:
    """Return each feature's start offset in the global bin index, followed by the total number of bins."""
    return np.cumsum([0, *(len(feature.edges) + 1 for feature in features)])


def sum_weights_by_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``weight`` by ``feature`` and ``value``, where ``feature`` is the column's index in ``columns``."""
    values = F.posexplode(F.array(*columns).cast("array<double>")).alias(
        "feature", "value"
    )
    return (
        df.select(values, "weight")
        .dropna()
        .groupBy("feature", "value")
        .agg(F.sum("weight").alias("weight"))
    )


def fit_quantile_bins(df: DataFrame, columns: Sequence[str], n_bins: int) -> list[Bins]:
    """Fit up to ``n_bins`` bins per column: one per distinct value if possible, else bins of about equal ``weight``.

    This follows MLlib's algorithm but uses all rows instead of a sample. Each quantile places an edge in the nearest
    gap between adjacent values, or in the next unused gap if that one already has an edge.
    """
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("value")
    weighted_midrank = F.sum("weight").over(ordered_window) - F.col("weight") / 2
    candidates = sum_weights_by_value(df, columns).withColumns(
        {
            "edge": (F.lag("value").over(ordered_window) + F.col("value")) / 2,
            "gap": F.row_number().over(ordered_window) - 1,
            "n_due": F.ceil(
                weighted_midrank * n_bins / F.sum("weight").over(feature_window)
            )
            - 1,
            "n_values": F.count("*").over(feature_window),
        }
    )
    n_placed = F.col("gap") + F.least(
        F.min(F.col("n_due") - F.col("gap")).over(ordered_window), F.lit(0)
    )
    is_edge = (F.col("n_values") <= n_bins) | (
        F.col("n_placed") > F.lag("n_placed", 1, 0).over(ordered_window)
    )
    flagged = (
        candidates.filter("gap > 0")
        .withColumn("n_placed", n_placed)
        .withColumn("is_edge", is_edge)
    )
    edges = dict(
        flagged.filter("is_edge")
        .groupBy("feature")
        .agg(F.collect_list("edge"))
        .collect()
    )
    return [
        Bins(column, np.sort(edges.get(feature, [])))
        for feature, column in enumerate(columns)
    ]


def build_binned_blocks(
    df: DataFrame, n_rows: int, features: Sequence[Bins]
) -> RDD[ResidualBlock]:
    """Aggregate rows with a ``label`` and a ``weight`` by bin combination and build one block per partition.

    Partitioning and row order are deterministic, which makes training reproducible.
    """
    ship_package(df.sparkSession)
    names = [feature.column for feature in features]
    edges = [feature.edges for feature in features]
    offsets = bin_offsets(features)

    def assign_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name].to_numpy(zero_copy_only=False) for name in names)
            bins = [
                offset + np.searchsorted(bin_edges, values)
                for offset, bin_edges, values in zip(offsets, edges, columns)
            ]
            yield pa.record_batch(
                [*bins, batch["weight"], batch["total"]], batch.schema.names
            )

    def serialise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"rows": [np.column_stack(batch.columns).astype(float).tobytes()]}
            )

    def deserialise_block(partition: Iterable[tuple[bytes]]) -> Iterator[ResidualBlock]:
        if buffer := b"".join(chunk for (chunk,) in partition):
            yield build_residual_block(
                np.frombuffer(buffer).reshape(-1, len(names) + 2), offsets
            )

    max_tasks, min_tasks = (math.ceil(n_rows / size) for size in _CELLS_PER_TASK)
    n_tasks = max(
        min_tasks, min(max_tasks, df.sparkSession.sparkContext.defaultParallelism)
    )
    weighted = df.select(
        *names,
        F.col("weight").cast("bigint"),
        (F.col("label") * F.col("weight")).alias("total"),
    )
    binned = weighted.mapInArrow(
        assign_bins,
        "".join(f"`{name}` bigint, " for name in [*names, "weight"]) + "total double",
    )
    aggregated = binned.groupBy(*names).agg(
        *(F.sum(name).alias(name) for name in ("weight", "total"))
    )
    # Partition by high-cardinality categoricals: a category confined to one task sends its sums to the driver only once.
    partition_keys = [
        feature.column
        for feature in features
        if feature.is_code and len(feature.edges) > 64 * n_tasks
    ]
    partitioned = aggregated.repartition(
        n_tasks, *(partition_keys or names)
    ).sortWithinPartitions(*names)
    return partitioned.mapInArrow(serialise_batches, "rows binary").rdd.mapPartitions(
        deserialise_block
    )
