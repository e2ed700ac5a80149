"""Running sums and maxima over sequences that are too long for one task.

A window over a whole sequence would move it into a single partition. Instead, the input comes in blocks of bounded
size. Each block is scanned independently, and only the block aggregates are combined to compute each block's offset.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.runtime import broadcast_if_small


class PrefixScan(NamedTuple):
    """A prefix scan partitioned by ``sequence`` and sorted by ``block``, then by ``order`` within each block.

    All three columns must be non-null. The input is read twice, so it should be staged.
    """

    sequence: str
    block: str
    order: str

    def sums(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add the inclusive running sum of each named expression. The expressions must be non-null."""
        return self._scanned(
            rows,
            exprs,
            F.sum,
            lambda offset, local_sum: F.zeroifnull(offset) + local_sum,
        )

    def maxima(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add the inclusive running maximum of each named expression. It is null until the first non-null value."""
        return self._scanned(rows, exprs, F.max, F.greatest)

    def _scanned(
        self,
        rows: DataFrame,
        exprs: Mapping[str, Column],
        agg_fn: Callable,
        combine_fn: Callable,
    ) -> DataFrame:
        keys = [self.sequence, self.block]
        offset_cols = {name: f"{name}_before" for name in exprs}
        preceding_blocks = (
            Window.partitionBy(self.sequence)
            .orderBy(self.block)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_window = (
            Window.partitionBy(*keys)
            .orderBy(self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        block_aggs = rows.groupBy(*keys).agg(
            *(agg_fn(expr).alias(name) for name, expr in exprs.items())
        )
        offsets = block_aggs.select(
            *keys,
            *(
                agg_fn(name).over(preceding_blocks).alias(offset_cols[name])
                for name in exprs
            ),
        )
        running_cols = {
            name: combine_fn(F.col(offset_cols[name]), agg_fn(expr).over(block_window))
            for name, expr in exprs.items()
        }
        return (
            rows.join(broadcast_if_small(offsets), keys)
            .withColumns(running_cols)
            .drop(*offset_cols.values())
        )
