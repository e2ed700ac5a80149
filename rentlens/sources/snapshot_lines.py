"""Strict line-by-line parsing and validation of incoming snapshot CSV files.

Spark's CSV reader is lenient: it closes unterminated quotes and accepts ``1.5d`` as a number. Ingestion must explicitly
accept or reject every line, so lines are validated and split with regular expressions instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlens.functions.text import null_if_empty
from rentlens.sources.csv_records import LINE_KEY, read_records, split_fields
from rentlens.sources.tables import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
ANY_NUMBER_PATTERN = r"\A(?:-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|-?Infinity|NaN)\z"


@dataclass(frozen=True)
class Layout:
    """The expected schema, non-nullable columns and accepted number format of a snapshot file."""

    schema: str = SNAPSHOT_SCHEMA
    required: tuple[str, ...] = ("canton", "date_scraped", "price_chf", "source")
    number: str = _PLAIN_NUMBER_PATTERN


def get_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return the deduplicated, non-empty data lines of ``snapshot_lines``, with the fixed header as ``names``."""
    records_df = (
        lines_df.filter((F.col("line_no") != 1) & (F.col("line") != ""))
        .select(*LINE_KEY, "line")
        .distinct()
    )
    return records_df.withColumn("names", F.lit(SNAPSHOT_COLUMNS))


def read_snapshot_folder(
    spark: SparkSession, input_dir: str, layout: Layout
) -> DataFrame:
    """Read the CSV files in a directory and apply :func:`parse_snapshot_lines`.

    Each file has its own header, and its path is used as ``file_name``. A record with line breaks in quoted string
    fields becomes one row, numbered by its first line. An unterminated quote causes only its own line to be rejected.
    """
    return parse_snapshot_lines(
        read_records(spark, input_dir, layout.schema, pattern="*.csv"), layout
    )


def parse_snapshot_lines(lines_df: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Replace ``names`` with ``reject_reason`` and the layout's typed columns, which are null for rejected lines.

    Columns are resolved by name. The reason is the first failed check: 'header' (the file is missing a column), 'shape'
    (malformed quoting or a field count that differs from the header's), 'missing' (a required field is empty), 'date'
    (not a valid YYYY-MM-DD date) or 'number'.
    """
    schema = StructType.fromDDL(layout.schema)
    parsed_df = lines_df.withColumn("fields", split_fields(F.col("line")))
    indices = {
        name: F.array_position("names", name).cast("int") - 1 for name in schema.names
    }
    parsed_df = parsed_df.withColumns(
        {name: _unquote(F.get("fields", index)) for name, index in indices.items()}
    )

    n_missing_cols = F.array_size(F.array_except(F.lit(schema.names), "names"))
    reason = F.when(~n_missing_cols.eqNullSafe(0), "header").when(
        ~F.array_size("fields").eqNullSafe(F.size("names")), "shape"
    )
    for name in layout.required:
        reason = reason.when(F.col(name).isNull(), "missing")
    for dtypes, pattern, reason_code in (
        (["date"], _DATE_PATTERN, "date"),
        (["double", "bigint"], layout.number, "number"),
    ):
        for field in (
            field for field in schema if field.dataType.simpleString() in dtypes
        ):
            raw_value = F.col(field.name)
            is_valid = raw_value.isNull() | (
                raw_value.rlike(pattern)
                & raw_value.try_cast(field.dataType).isNotNull()
            )
            reason = reason.when(~is_valid, reason_code)

    is_accepted = F.col("reject_reason").isNull()
    typed_cols = [
        F.when(is_accepted, F.col(field.name).try_cast(field.dataType)).alias(
            field.name
        )
        for field in schema
    ]
    return parsed_df.withColumn("reject_reason", reason).select(
        *LINE_KEY, "line", "reject_reason", *typed_cols
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(field.startswith('"'), unquoted).otherwise(field))
