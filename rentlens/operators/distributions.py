"""Statistics for summary tables, box plots and violin plots, computed from value counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.grids import explode_grid
from rentlens.operators.histogram import Histogram
from rentlens.operators.joins import join_groups

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_WHISKER_IQR_MULTIPLIER = 1.5
_MIN_DENSITY = 1e-12


def mean_stats(histogram: Histogram) -> DataFrame:
    """Compute ``mean``, ``min_value`` and ``max_value`` per group."""
    return histogram.counts.groupBy(*histogram.keys).agg(
        F.try_divide(
            F.sum(F.col("value") * F.col("weight")), _count_non_null_values()
        ).alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def stddev_stats(histogram: Histogram) -> DataFrame:
    """Compute :func:`mean_stats` plus the non-null count ``n`` and the sample standard deviation ``stddev``."""
    group_means = mean_stats(histogram)
    deviation = F.col("value") - F.col("mean")
    variance = F.try_divide(
        F.sum(deviation * deviation * F.col("weight")), _count_non_null_values() - 1
    )
    grouped = histogram.beside(group_means).groupBy(*group_means.columns)
    return grouped.agg(
        _count_non_null_values().alias("n"), F.sqrt(variance).alias("stddev")
    )


def describe(histogram: Histogram) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum, maximum and exact quartiles per group."""
    summary = join_groups(
        stddev_stats(histogram),
        histogram.quantiles(**QUARTILES).drop("n"),
        histogram.keys,
    )
    return summary.select(
        *histogram.keys, "n", "mean", "stddev", "min_value", *QUARTILES, "max_value"
    )


def box_stats(
    histogram: Histogram, iqr_multiplier: float = _WHISKER_IQR_MULTIPLIER
) -> DataFrame:
    """Compute box-plot statistics per group: counts, quartiles, whisker ends and the number of outliers.

    A whisker ends at the furthest value within ``iqr_multiplier`` interquartile ranges of the box.
    """
    value = F.col("value")
    within_fences = value.between(F.col("fence_low"), F.col("fence_high"))
    grouped = histogram.beside(_fences(histogram, iqr_multiplier)).groupBy(
        *histogram.keys, "n_missing", "n", *QUARTILES
    )
    return grouped.agg(
        F.min(F.when(within_fences, value)).alias("whisker_low"),
        F.max(F.when(within_fences, value)).alias("whisker_high"),
        F.sum(F.when(~within_fences, F.col("weight")).otherwise(0)).alias("n_outliers"),
    )


def flag_outliers(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    iqr_multiplier: float = _WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Add the box-plot fences of each row's group, and ``is_outlier`` for values strictly outside them."""
    histogram = Histogram.of(df, by, column)
    fences = histogram.join_side(
        _fences(histogram, iqr_multiplier).select(*by, "fence_low", "fence_high")
    )
    within_fences = F.col(column).between(F.col("fence_low"), F.col("fence_high"))
    return join_groups(df, fences, by).withColumn("is_outlier", ~within_fences)


def kernel_density(
    histogram: Histogram, n_points: int = 100, margin: float = 2.0
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` at ``x`` per group and grid ``point``, with Scott's bandwidth.

    The grid extends ``margin`` bandwidths beyond the data. Groups whose values are all equal are omitted.
    """
    low = F.col("min_value")
    high = F.col("max_value")
    bandwidth = F.col("bandwidth")
    group_stats = (
        stddev_stats(histogram)
        .filter(low < high)
        .withColumn("bandwidth", F.col("stddev") * F.pow("n", -0.2))
    )
    value_counts = histogram.beside(group_stats).dropna(subset="value")
    grid = explode_grid(
        value_counts, low - margin * bandwidth, high + margin * bandwidth, n_points
    )

    scaled_distance = (F.col("x") - F.col("value")) / bandwidth
    kernel = F.exp(scaled_distance * scaled_distance / -2) / (
        bandwidth * math.sqrt(math.tau)
    )
    density = F.sum(kernel * F.col("weight") / F.col("n"))
    thresholded_density = F.when(density < _MIN_DENSITY, 0.0).otherwise(density)
    return grid.groupBy(*histogram.keys, "point").agg(
        F.min("x").alias("x"), thresholded_density.alias("density")
    )


def _count_non_null_values() -> Column:
    return F.expr("sum(if(value IS NULL, 0, weight))")


def _fences(histogram: Histogram, iqr_multiplier: float) -> DataFrame:
    q1, q3 = F.col("q1"), F.col("q3")
    fences = {
        "fence_low": q1 - iqr_multiplier * (q3 - q1),
        "fence_high": q3 + iqr_multiplier * (q3 - q1),
    }
    return histogram.quantiles(**QUARTILES).withColumns(fences)
