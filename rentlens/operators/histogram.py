"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module pre-aggregates rows into counts per
group and value, which spreads a skewed group over all tasks and, since rents and areas repeat, shuffles far less data.
While there are still too many counts, they are bucketed, and buckets that contain no target rank are merged. Values at
the target ranks are never changed, so the result stays exact.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.numbers import as_column, finite_or_null
from rentlens.operators.joins import join_groups
from rentlens.runtime import checkpoint_frame, broadcast_if_small, measure

# Maximum number of value counts passed to ``percentile``.
MAX_VALUES = 500_000

# Buckets per unit of log(|value|) in each pass. All doubles span 3 million buckets in the first pass, each later pass
# splits a bucket into 2^17, and a bucket in the last holds about 2,000 doubles. This bounds every step for any input.
_RESOLUTIONS = (2.0**10, 2.0**27, 2.0**44)
_LOG_OFFSET = 750.0


@dataclass(frozen=True)
class Histogram:
    """Value counts per group. ``counts`` has the keys, a nullable ``value`` and its row count ``weight``.

    ``has_few_values`` means the counts are known to fit in ``percentile``, and ``is_small`` that they can be broadcast.
    """

    counts: DataFrame
    keys: Sequence[str]
    has_few_values: bool
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, by: Sequence[str], column: str) -> Histogram:
        """Count a column's values per group. Requires at least one grouping key, and eagerly scans the input once."""
        return cls.of_counts(
            rows.select(
                *by,
                finite_or_null(column).cast("double").alias("value"),
                F.expr("1 AS weight"),
            ),
            by,
        )

    @classmethod
    def of_measures(
        cls, rows: DataFrame, by: Sequence[str], measures: Sequence[str]
    ) -> Histogram:
        """Count the values of several columns in one pass, with the column name as the additional key ``measure``."""
        return cls.of(
            rows.unpivot(list(by), list(measures), "measure", "value"),
            [*by, "measure"],
            "value",
        )

    @classmethod
    def of_counts(cls, weighted_values: DataFrame, keys: Sequence[str]) -> Histogram:
        """Build a histogram by summing ``weight`` per group and ``value``."""
        counts = measure(
            weighted_values.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
        )
        return cls(counts.frame, keys, counts.n_rows <= MAX_VALUES, counts.is_small)

    def rolled_up(self, keys: Sequence[str], where: Column) -> Histogram:
        """Filter the counts and roll them up to a subset of the keys, without rescanning the source rows."""
        return self.of_counts(self.counts.filter(where), keys)

    def join_side(self, summary: DataFrame) -> DataFrame:
        """Broadcast a per-group summary if it is small. The size check is skipped if the histogram itself is small."""
        return F.broadcast(summary) if self.is_small else broadcast_if_small(summary)

    def beside(self, summary: DataFrame) -> DataFrame:
        """Inner-join the counts to the per-group ``summary``."""
        return join_groups(self.counts, self.join_side(summary), self.keys, "inner")

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Compute linearly interpolated quantiles per group, with non-null count ``n`` and null count ``n_missing``."""
        histogram = self
        for resolution in _RESOLUTIONS:
            if not histogram.has_few_values:
                histogram = histogram._merge_far_values(
                    probabilities.values(), resolution
                )

        percentiles = F.percentile(
            "value", list(probabilities.values()), F.col("weight")
        )
        return histogram.counts.groupBy(*self.keys).agg(
            F.expr("sum(if(value IS NULL, 0, weight)) AS n"),
            F.expr("sum(if(value IS NULL, weight, 0)) AS n_missing"),
            *(percentiles[i].alias(name) for i, name in enumerate(probabilities)),
        )

    def _merge_far_values(
        self, probabilities: Collection[float], resolution: float
    ) -> Histogram:
        """Keep the values in buckets that contain a target rank, and merge each run of other buckets into one count."""
        value, weight = F.col("value"), F.col("weight")
        log_bucket = F.signum(value) * F.floor(
            (F.log(F.abs(value)) + _LOG_OFFSET) * resolution
        )
        bucketed = self.counts.withColumn(
            "range", F.when(value == 0, 0).otherwise(log_bucket.cast("bigint"))
        )
        merge_aggs = (F.min(value).alias("value"), F.sum(weight).alias("weight"))

        window = Window.partitionBy(*self.keys)
        non_null_weight = F.when(value.isNotNull(), weight)
        window_cols = {
            "reached": F.sum(non_null_weight).over(window.orderBy("range")),
            "last_rank": F.sum(non_null_weight).over(window) - 1,
        }
        target_ranks = F.array(
            *(
                round_fn(F.col("last_rank") * p)
                for p in probabilities
                for round_fn in (F.floor, F.ceil)
            )
        )
        rank_counts = {
            "ranks_before": F.size(
                F.filter(target_ranks, lambda rank: rank < F.col("reached") - weight)
            ),
            "ranks_reached": F.size(
                F.filter(target_ranks, lambda rank: rank < F.col("reached"))
            ),
        }
        bucket_totals = bucketed.groupBy(*self.keys, "range").agg(*merge_aggs)
        buckets = checkpoint_frame(
            bucket_totals.withColumns(window_cols).withColumns(rank_counts)
        )
        has_target_rank = F.col("ranks_reached") > F.col("ranks_before")

        target_buckets = broadcast_if_small(
            buckets.filter(has_target_rank).select(*self.keys, "range")
        )
        exact_counts = join_groups(
            bucketed, target_buckets, [*self.keys, "range"], "left_semi"
        )
        merged_counts = (
            buckets.filter(~has_target_rank)
            .groupBy(*self.keys, "ranks_before", value.isNull())
            .agg(*merge_aggs)
        )
        columns = self.counts.columns
        return self.of_counts(
            exact_counts.select(*columns).union(merged_counts.select(*columns)),
            self.keys,
        )


def pivot_measures(
    summary: DataFrame, by: Sequence[str], **columns: tuple[str, Column | str]
) -> DataFrame:
    """Pivot a summary by measure into one row per group. Each output column is given as ``(measure, statistic)``."""
    is_measure = {name: F.col("measure") == name for name in dict(columns.values())}
    pivot_aggs = [
        F.max(F.when(is_measure[measure_name], as_column(statistic))).alias(name)
        for name, (measure_name, statistic) in columns.items()
    ]
    return summary.groupBy(*by).agg(*pivot_aggs)


def group_medians(rows: DataFrame, by: Sequence[str], **columns: str) -> DataFrame:
    """Compute ``n_rows`` and exact medians per group. ``columns`` maps output names to input columns."""
    return median_columns(
        Histogram.of_measures(rows, by, list(columns.values())), **columns
    )


def median_columns(histogram: Histogram, **columns: str) -> DataFrame:
    """Compute :func:`group_medians` from the value counts per group and ``measure``."""
    by = [key for key in histogram.keys if key != "measure"]
    medians = histogram.quantiles(median=0.5)
    n_rows = (next(iter(columns.values())), F.expr("n + n_missing"))
    return pivot_measures(
        medians,
        by,
        n_rows=n_rows,
        **{name: (measure_name, "median") for name, measure_name in columns.items()},
    )
