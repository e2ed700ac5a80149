"""Helpers for array expressions that remain efficient on very long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def index_range(n: Column) -> Column:
    """Return an array of the integers in ``[0, n)``, which is empty if ``n`` is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 running aggregates of an array of n ints, starting with the initial value 0.

    Appending to an array copies it, so the scan runs in blocks. ``combine`` must be associative.
    """

    def scan(values: Column, initial: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(values, F.array(initial).cast("array<int>"), append_next)

    def split_into_blocks(values: Column) -> Column:
        n_blocks = F.ceil(F.size(values) / _SCAN_BLOCK)
        return F.transform(
            index_range(n_blocks),
            lambda i: F.slice(values, i * _SCAN_BLOCK + 1, _SCAN_BLOCK),
        )

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_prefixes(prefixes: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 2, _SCAN_BLOCK),
            )

        block_prefixes = scan(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
        )
        return F.array_prepend(F.flatten(let(block_prefixes, scan_from_prefixes)), 0)

    return let(let(numbers, split_into_blocks), scan_blocks)
