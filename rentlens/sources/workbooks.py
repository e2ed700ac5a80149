"""Read xlsx workbooks and parse them in parallel on the executors."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.runtime import ensure_min_partitions
from rentlens.sources import sheets
from rentlens.sources.documents import expand_documents

# Pickle the sheet reader by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sheets)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the xlsx files under a folder into the ``gdp_workbooks`` schema.

    The workbook ID is a hash of the file path, and the modification date is used as the publication date.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.xlsx", recursiveFileLookup=True)
        .load(folder)
    )
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no xlsx files in {folder}")
    return files.select(
        F.xxhash64("path").alias("workbook_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.to_date("modificationTime").alias("published_on"),
        F.col("content").alias("file_bytes"),
    )


def extract_workbook_columns(
    workbooks: DataFrame, label_header: str, number_headers: str
) -> DataFrame:
    """Explode ``file_bytes`` into the ``sheet_row``, ``label`` and ``number`` of each row per matching ``header``.

    ``number_headers`` is a regular expression. A workbook that is unreadable or missing a header yields a single row
    in which ``problem`` is the only non-null parsed field.
    """
    parse_workbook = partial(
        sheets.read_columns, label_header=label_header, number_headers=number_headers
    )
    record_schema = (
        "problem string, header string, sheet_row int, label string, number double"
    )
    return expand_documents(
        ensure_min_partitions(workbooks), "file_bytes", parse_workbook, record_schema
    )
