"""Split stored rows into batches by arrival time, to backfill an incremental table or a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_BATCHES = 3


def build_arrival_filters(
    df: DataFrame, arrival_col: str, n_batches: int = DEFAULT_NUM_BATCHES
) -> list[Column]:
    """Build filters that split the time range into equal intervals, oldest first. Each row matches exactly one.

    The filters are simple comparisons, so predicate pushdown can skip Parquet row groups outside the interval.
    """
    start, end = df.agg(F.min(arrival_col), F.max(arrival_col)).collect()[0]
    if start == end or n_batches == 1:
        return [F.lit(True)]
    arrival_time = F.col(arrival_col)
    dtype = df.schema[arrival_col].dataType
    boundaries = [
        F.lit((start + (end - start) * i / n_batches).isoformat()).cast(dtype)
        for i in range(1, n_batches)
    ]
    range_filters = [
        (arrival_time >= low) & (arrival_time < high)
        for low, high in zip(boundaries, boundaries[1:])
    ]
    return [
        arrival_time.isNull() | (arrival_time < boundaries[0]),
        *range_filters,
        arrival_time >= boundaries[-1],
    ]
