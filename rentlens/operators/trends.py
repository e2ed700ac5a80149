"""Per-group least-squares regression lines and their bootstrap confidence bands."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rentlens.operators import resampling
from rentlens.operators.grids import explode_grid
from rentlens.runtime import checkpoint_frame

# Pickle the resampling module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(resampling)

# Points are hashed into blocks of roughly this size. Each block has its own random number stream.
POINTS_PER_BLOCK = 10_000

_BLOCKS_PER_TASK = 200
_SUMS = ("sum_w", "sum_x", "sum_y", "sum_xx", "sum_xy")
_ORIGINAL = 0


def trend_lines(rows: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit a line per group, returning ``n``, ``slope``, ``intercept``, ``correlation``, ``x_low`` and ``x_high``.

    Rows missing x or y are ignored. The slope and intercept are null if x is constant, and the correlation is null if
    either column is constant.
    """
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = F.covar_pop(x, y)
    slope = F.when(x_varies, F.try_divide(covariance, F.var_pop(x)))
    correlation = F.try_divide(covariance, F.sqrt(F.var_pop(x) * F.var_pop(y)))
    groups = rows.dropna(subset=[x, y]).groupBy(*by)
    return groups.agg(
        F.count("*").alias("n"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.when(x_varies & y_varies, correlation).alias("correlation"),
        F.min(x).alias("x_low"),
        F.max(x).alias("x_high"),
    )


def line_points(lines: DataFrame, points: int) -> DataFrame:
    """Compute ``fitted`` for each non-null line from :func:`trend_lines` at evenly spaced ``x`` over its data range."""
    grid_points = explode_grid(lines.dropna(subset="slope"), "x_low", "x_high", points)
    return grid_points.withColumn(
        "fitted", F.col("intercept") + F.col("slope") * F.col("x")
    )


def trend_bands(
    rows: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    points: int = 100,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = 42,
    weight: str | None = None,
) -> DataFrame:
    """Compute a bootstrap percentile confidence band for each group that has a trend line.

    Returns ``x``, ``fitted``, ``band_low`` and ``band_high`` per group and ``point``. Uses the Poisson bootstrap: each
    resample gives every row an independent Poisson(1) weight, so each task only needs its own rows. The draws depend
    on the values and the seed, not on row order or partitioning. ``weight`` names a column of frequency weights.
    """
    weighted = rows.withColumn("count", F.col(weight) if weight else F.lit(1))
    fitted = line_points(_resampled_lines(weighted, by, x, y, resamples, seed), points)
    is_original = F.col("resample") == _ORIGINAL
    tail = (1 - level) / 2
    bands = fitted.groupBy(*by, "point").agg(
        F.min("x").alias("x"),
        F.max(F.when(is_original, F.col("fitted"))).alias("fitted"),
        F.percentile(F.when(~is_original, F.col("fitted")), [tail, 1 - tail]).alias(
            "band"
        ),
    )
    return bands.withColumns(
        {"band_low": F.col("band")[0], "band_high": F.col("band")[1]}
    ).drop("band")


def _resampled_lines(
    rows: DataFrame, by: Sequence[str], x: str, y: str, resamples: int, seed: int
) -> DataFrame:
    """Fit one line per group and ``resample``. Resample 0 is the original data.

    Duplicate points are aggregated first and sampled once, since the sum of k Poisson(1) draws is Poisson(k).
    """
    coordinates = F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    point_counts = checkpoint_frame(
        rows.dropna(subset=[x, y])
        .groupBy(*by, *coordinates)
        .agg(F.sum("count").alias("count"))
    )
    n_points, x_origin, y_origin = point_counts.agg(
        F.count("*"), F.min("x"), F.min("y")
    ).collect()[0]
    origin = (x_origin or 0.0, y_origin or 0.0)

    n_blocks = max(1, math.ceil(n_points / POINTS_PER_BLOCK))
    n_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism, n_blocks // _BLOCKS_PER_TASK
    )
    block_id = F.xxhash64(
        F.lit(seed), *by, F.pmod(F.xxhash64("x", "y"), F.lit(n_blocks))
    )
    blocks = point_counts.withColumn("block", block_id).repartition(n_tasks, "block")

    totals = (
        _block_sums(blocks, by, origin, resamples)
        .groupBy(*by, "resample")
        .agg(
            F.min("x_low").alias("x_low"),
            F.max("x_high").alias("x_high"),
            *(F.sum(name).alias(name) for name in _SUMS),
        )
    )
    mean_x, mean_y, mean_xx, mean_xy = (
        F.try_divide(name, "sum_w") for name in _SUMS[1:]
    )
    variance = mean_xx - mean_x * mean_x
    x_varies = (F.col("x_low") < F.col("x_high")) & (variance > 1e-13 * mean_xx)
    with_slope = totals.withColumn(
        "slope", F.when(x_varies, F.try_divide(mean_xy - mean_x * mean_y, variance))
    )
    return with_slope.withColumn(
        "intercept", mean_y + origin[1] - F.col("slope") * (mean_x + origin[0])
    )


def _block_sums(
    blocks: DataFrame, by: Sequence[str], origin: tuple[float, float], resamples: int
) -> DataFrame:
    """Compute weighted regression sums per block and resample, relative to ``origin`` for numerical stability."""
    double_fields = [
        StructField(name, DoubleType()) for name in ("x_low", "x_high", *_SUMS)
    ]
    schema = StructType(
        [
            *blocks.select(*by).schema,
            StructField("resample", LongType()),
            *double_fields,
        ]
    )
    column_names = schema.names

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("x", "ascending"), ("y", "ascending")])
        xs, ys, counts = (block[name].to_numpy() for name in ("x", "y", "count"))
        dx, dy = xs - origin[0], ys - origin[1]
        terms = np.column_stack([np.ones_like(dx), dx, dy, dx * dx, dx * dy])
        bootstrap_sums = resampling.resampled_sums(
            terms, counts, resamples, seed=block["block"][0].as_py()
        )
        sums = np.insert(bootstrap_sums, _ORIGINAL, counts @ terms, axis=0)

        constants = [*(block[key][0] for key in by), xs[0], xs[-1]]
        *keys, x_low, x_high = (
            pa.repeat(constant, len(sums)) for constant in constants
        )
        return pa.table(
            [*keys, np.arange(len(sums)), x_low, x_high, *sums.T], names=column_names
        )

    return blocks.groupBy(*by, "block").applyInArrow(resample_block, schema)
