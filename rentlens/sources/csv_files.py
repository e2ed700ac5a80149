"""Lossless CSV reading and writing in a dialect compatible with spreadsheets and pandas.

The dialect is RFC 4180 in UTF-8 with a header: embedded quotes are doubled, backslashes are literal, and whitespace is
preserved. Null is written as an empty field and the empty string as ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_END = "\n"

# Cap the file size: fields may contain line breaks, so most readers cannot split a file across tasks.
_ROWS_PER_FILE = 1_000_000

# Spark also reads "" as null unless nullValue is set to something else. The sentinel uses Unicode noncharacters.
_NULL_SENTINEL = "\ufdd0\ufdd1"
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "multiLine": True,
    "nullValue": _NULL_SENTINEL,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, lineSep=_LINE_END
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output with an explicit schema, failing on a header mismatch or malformed record."""
    return spark.read.options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS).csv(
        path, schema, lineSep=_LINE_END
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def parse_csv(record: Column, schema: StructType) -> Column:
    """Parse a CSV record into a struct, failing if it is malformed."""
    return F.from_csv(record, schema.toDDL(), {**_CSV_OPTIONS, **_STRICT_READ_OPTIONS})
