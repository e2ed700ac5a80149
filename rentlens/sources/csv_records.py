"""Splittable reader for CSV files of any size whose quoted fields may span any number of lines.

Spark's multiline reader processes each file in a single task, and one unclosed quote consumes the following records.
This module reads input splits line by line and propagates the quote state across splits with prefix scans:

1. Only a line with an odd quote count (an "odd line") changes the state. In files that have one, each line containing
   a quote is reduced to two counts: the fields it begins if it starts a record, and the fields it adds if it starts
   inside a quoted field. The same pass extracts the headers.
2. A prefix sum numbers each file's odd lines and accumulates the field counts. The span from one odd line to the next
   is a valid record if it is correctly quoted and matches the header's field count. This check shuffles no text.
3. An odd line cannot both end one record and start another. The earlier record takes precedence, so every other span
   in a run of consecutive valid spans is selected. A prefix maximum finds the start of each run.

An unmatched odd line is returned as its own record for the caller to reject, and does not affect the following lines.
Only the lines of valid multiline records are grouped and concatenated.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rentlens.operators.prefix_scan import PrefixScan
from rentlens.runtime import interim_stages, broadcast_if_small, stage
from rentlens.sources.csv_files import read_csv_header, parse_csv
from rentlens.sources.files import Folder

LINE_KEY = ["file_name", "line_no"]

# A field is either quoted, with embedded quotes doubled, or has no leading quote and extends to the next comma.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD = f'{_QUOTED}|(?!")[^,]*+'

# In multiline records, unquoted fields must not contain quotes, per RFC 4180.
_STRICT_FIELD = f'{_QUOTED}|[^",]*+'

_TOO_MANY_FIELDS = 2**31
_HEADER_BYTES = 64 * 1024
_THROUGH_FILES = PrefixScan("file_name", "split", "line_no")


def read_records(
    spark: SparkSession, path: str, schema: str, line_end: str = "\n", pattern: str = ""
) -> DataFrame:
    """Read raw CSV records, skipping headers and empty lines. ``pattern`` is an optional file name glob.

    Each row has the file path as ``file_name``, that path's rank as ``file_no``, the starting ``line_no``, the record
    text as ``line``, and the file's header as ``names``. Non-string columns in ``schema`` cannot contain line breaks,
    so an unclosed quote in one of them is treated as malformed input.
    """
    # Given the whole directory, Spark's partition discovery would read a nested partitioned table instead.
    input_path = (
        f"{path}/{pattern}"
        if pattern and Folder(spark, path).has_match(pattern)
        else path
    )
    lines_df = _with_line_numbers(
        spark.read.text(input_path, lineSep=line_end, pathGlobFilter=pattern or None)
    )
    names = F.transform(
        split_fields(_strip_carriage_return()), lambda name: F.replace(name, F.lit('"'))
    ).alias("names")
    file_no = (
        F.row_number().over(Window.orderBy("file_name")).cast("bigint").alias("file_no")
    )
    records_df = lines_df.filter(F.col("line_no") > 1).select(*LINE_KEY, "line")
    with interim_stages():
        summary_df = stage(_summarize_quotes(lines_df))
        headers_df = broadcast_if_small(
            summary_df.filter(F.col("line_no") == 1).select("file_name", file_no, names)
        )
        quoted_df = summary_df.filter(F.col("line_no") > 1).drop("line")
        non_string_cols = [
            field.name
            for field in StructType.fromDDL(schema)
            if field.dataType != StringType()
        ]
        line_map_df = (
            None
            if quoted_df.filter("is_odd").isEmpty()
            else _find_multiline_record_lines(quoted_df, headers_df, non_string_cols)
        )
    if line_map_df is not None:
        tagged_df = records_df.join(line_map_df, LINE_KEY, "left")
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
        multiline_df = (
            tagged_df.filter(F.isnotnull("first"))
            .groupBy("file_name", "first")
            .agg(F.array_join(sorted_lines, line_end))
        )
        records_df = (
            tagged_df.filter(F.isnull("first")).drop("first").union(multiline_df)
        )
    return (
        records_df.withColumn("line", _strip_carriage_return())
        .filter(F.col("line") != "")
        .join(headers_df, "file_name")
    )


def read_csv_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` by name from CSV files that may have extra columns or other line endings.

    Prepends a non-consecutive ``record_no`` that increases by file and line. Fails on a missing column, a malformed
    record, or a file whose requested columns are in different positions than in the first file.
    """
    target_schema = StructType.fromDDL(schema)
    header = read_csv_header(spark, path)
    if missing_cols := [name for name in target_schema.names if name not in header]:
        raise ValueError(f"{path} lacks the columns: {', '.join(missing_cols)}")
    fields = [
        (
            target_schema[name]
            if name in target_schema.names
            else StructField(name, StringType())
        )
        for name in header
    ]
    header_matches = F.array(
        *(F.get("names", header.index(name)) for name in target_schema.names)
    ) == F.lit(target_schema.names)
    line = F.when(header_matches, F.col("line")).otherwise(
        F.raise_error(F.concat("file_name", F.lit(" has another header")))
    )
    records_df = read_records(spark, path, schema, _detect_line_separator(spark, path))
    record_no = (F.shiftleft("file_no", 31) + F.col("line_no")).alias("record_no")
    parsed_df = records_df.select(
        record_no,
        F.explode(F.array(parse_csv(line, StructType(fields)))).alias("record"),
    )
    return parsed_df.select(
        "record_no",
        *(F.col("record")[name].alias(name) for name in target_schema.names),
    )


def split_fields(line: Column, field_pattern: str = _FIELD) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({field_pattern}),")
    )
    return F.when(
        line.rlike(rf"\A(?:(?:{field_pattern}),)*+(?:{field_pattern})\z"), fields
    )


def _with_line_numbers(text: DataFrame) -> DataFrame:
    """Add ``line_no``: the line's position in its split plus the line count of the file's preceding splits.

    Also adds ``is_odd`` (the line has an odd quote count) and ``file_has_odd`` (any line in the file does).
    """
    metadata_cols = F.col("_metadata.file_path").alias("file_name"), F.col(
        "_metadata.file_block_start"
    ).alias("split")
    indexed_df = text.select(
        *metadata_cols,
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    lines_df = stage(indexed_df.withColumn("is_odd", _has_odd_quote_count()))
    file_window = Window.partitionBy("file_name")
    agg_exprs = (
        F.count("*").alias("size"),
        F.max("serial").alias("last"),
        F.bool_or("is_odd").alias("has_odd"),
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(*agg_exprs)
        .select(
            "file_name",
            "split",
            (F.sum("size").over(file_window.orderBy("split")) - F.col("last")).alias(
                "shift"
            ),
            F.bool_or("has_odd").over(file_window).alias("file_has_odd"),
        )
    )
    joined_df = lines_df.join(broadcast_if_small(offsets_df), ["file_name", "split"])
    return joined_df.withColumn(
        "line_no", (F.col("serial") + F.col("shift")).cast("int")
    ).drop("serial", "shift")


def _find_multiline_record_lines(
    quoted_df: DataFrame, headers_df: DataFrame, non_string_cols: Sequence[str]
) -> DataFrame:
    """Map each line (``file_name``, ``line_no``) of a valid multiline record to the record's ``first`` line number."""
    with interim_stages():
        count_exprs = {
            "ordinal": F.col("is_odd").cast("bigint"),
            "n_fields": F.col("n_added"),
        }
        odd_lines_df = stage(
            _THROUGH_FILES.sums(quoted_df, **count_exprs).filter("is_odd")
        )
        span_ends_df = odd_lines_df.selectExpr(
            "file_name",
            "ordinal - 1 AS ordinal",
            "line_no AS last",
            "n_fields AS n_at_last",
        )
        is_complete = F.col("n_begun") + F.col("n_at_last") - F.col(
            "n_fields"
        ) == F.array_size("names")
        is_valid = is_complete & ~F.get("names", F.col("n_begun") - 1).isin(
            *non_string_cols
        )
        paired_df = odd_lines_df.join(span_ends_df, ["file_name", "ordinal"]).join(
            headers_df, "file_name"
        )
        spans_df = paired_df.select(
            *LINE_KEY,
            "split",
            "ordinal",
            "last",
            is_valid.eqNullSafe(True).alias("is_sound"),
        )

        runs_df = _THROUGH_FILES.maxima(
            stage(spans_df), before_chain=F.when(~F.col("is_sound"), F.col("ordinal"))
        )
        selected_df = runs_df.filter(
            (F.col("ordinal") - F.zeroifnull("before_chain")) % 2 == 1
        )
        line_numbers = F.explode(F.sequence("line_no", "last")).alias("line_no")
        return broadcast_if_small(
            selected_df.select(
                "file_name", F.col("line_no").alias("first"), line_numbers
            )
        )


def _summarize_quotes(lines_df: DataFrame) -> DataFrame:
    """Compute field counts for headers and, in files with an odd line, for every line that contains a quote.

    Each row has ``is_odd``, ``n_begun`` (fields begun, if the line can start a multiline record) and ``n_added``
    (fields added as a continuation line). Only headers retain their ``line`` text.
    """
    line = F.col("line")
    quote = F.lit('"')
    is_odd = F.col("is_odd")
    is_header = F.col("line_no") == 1

    def count_fields(*parts: Column) -> Column:
        return F.array_size(split_fields(F.concat(*parts), _STRICT_FIELD))

    n_continuation_fields = F.when(
        is_odd, count_fields(quote, _strip_carriage_return())
    ).otherwise(count_fields(quote, line, quote))
    count_exprs = {
        "n_begun": F.when(is_odd, count_fields(line, quote)),
        "n_added": F.coalesce(n_continuation_fields - 1, F.lit(_TOO_MANY_FIELDS)),
    }
    filtered_df = lines_df.filter(
        is_header | (F.col("file_has_odd") & line.contains(quote))
    ).drop("file_has_odd")
    return filtered_df.withColumns(count_exprs).withColumn(
        "line", F.when(is_header, line)
    )


def _has_odd_quote_count() -> Column:
    return (
        F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    ) % 2 == 1


def _strip_carriage_return() -> Column:
    line = F.col("line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if the first file's header ends in a bare carriage return, otherwise LF."""
    folder, _, file_name = unquote(min(spark.read.text(path).inputFiles())).rpartition(
        "/"
    )
    return (
        "\r"
        if re.match(
            rb"[^\r\n]*\r[^\n]",
            Folder(spark, folder).read_bytes(file_name, _HEADER_BYTES),
        )
        else "\n"
    )
