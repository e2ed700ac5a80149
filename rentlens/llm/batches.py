"""Feeding Arrow batches to NumPy code in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.llm.arrays import find_run_bounds
from rentlens.runtime import ship_package

Columns = Sequence[pa.Array | np.ndarray | list]

# The arrays derived from this much text stay in the processor's cache.
CHUNK_BYTES = 256 * 1024


def chunk_bounds(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``max_bytes`` of text each. No text is split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    bounds = find_run_bounds(ends // max_bytes).tolist()
    return zip(bounds, bounds[1:])


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns. Unsigned hashes become signed ones, bit for bit."""
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        ),
        struct,
    )


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """The rows that ``compute`` yields for each chunk of ``rows``. Chunks are cut by the bytes in ``column``."""

    def over_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in chunk_bounds(batch[column]):
                yield from compute(batch[start:end])

    return map_batches(rows, over_chunks, schema)


def apply_text_udf(
    compute: Callable[..., Columns], schema: str, text: Column, *others: Column
) -> Column:
    """A struct column that ``compute`` makes, chunk by chunk, from a never-null text and further columns."""
    ship_package(SparkSession.active())
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def over_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[start:end] for column in columns]
            for start, end in chunk_bounds(columns[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(compute(*chunk), arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    return F.arrow_udf(over_chunks, struct)(text, *others)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by ``keys`` so that no group is split, and give each with the bounds of its groups.

    A group is held in memory, so the caller must have bounded its size.
    """
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        bounds = find_run_bounds(*(rows[key].to_numpy() for key in keys))
        if len(bounds) > 2:
            yield rows[: bounds[-2]], bounds[:-1]
        if len(bounds) > 1:
            unfinished = rows[bounds[-2] :]
    if unfinished is not None:
        yield unfinished, np.array([0, len(unfinished)])


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def converted(values: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(kind)
        is_hash = isinstance(values, np.ndarray) and values.dtype == np.uint64
        return pa.array(values.view(np.int64) if is_hash else values, kind)

    return pa.record_batch(
        [converted(*pair) for pair in zip(columns, schema.types, strict=True)],
        schema=schema,
    )
