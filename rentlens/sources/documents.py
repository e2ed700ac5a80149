"""Parse a column of documents, such as HTML pages or workbooks, into rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def expand_documents(
    df: DataFrame,
    document_col: str,
    parse_fn: Callable[[str | bytes], Sequence[tuple]],
    record_schema: str,
) -> DataFrame:
    """Return one row per record that ``parse_fn`` extracts from a document, along with the other input columns.

    Documents are sent to Python in Arrow batches and dropped from the output, so only the much smaller records are
    shuffled downstream. Null documents are skipped.
    """
    record_struct = StructType.fromDDL(record_schema)
    arrow_types = to_arrow_schema(record_struct).types
    output_schema = StructType(
        df.drop(document_col).schema.fields + record_struct.fields
    )
    output_cols = output_schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, records = [], []
            for index, document in enumerate(batch.column(document_col)):
                parsed_records = parse_fn(document.as_py())
                records.extend(parsed_records)
                source_indices.extend([index] * len(parsed_records))
            if records:
                arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*records), arrow_types)
                ]
                yield pa.record_batch(
                    batch.drop_columns([document_col]).take(source_indices).columns
                    + arrays,
                    names=output_cols,
                )

    return df.where(df[document_col].isNotNull()).mapInArrow(
        parse_batches, output_schema
    )
