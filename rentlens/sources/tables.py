"""Schemas and readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``: a file, a directory of files or a versioned table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.operators.cleaning import nullify_non_finite
from rentlens.sources.outputs import ACROSS_VERSIONS, OutputFolder

# Schema of a single crawled listing.
SNAPSHOT_SCHEMA = (
    "canton string, date_scraped date, price_chf double, living_area_m2 double, rooms double, "
    "location_text string, listing_url string, source string"
)

# Default GDP reference year for the study.
GDP_YEAR = 2022

SCHEMAS = {
    "cantons": "canton string, canton_name string, slug string, capital string, region_order int",
    "gdp_figures": f"canton_name string, gdp_{GDP_YEAR} double",
    "gdp_workbooks": "workbook_id bigint, file_name string, published_on date, file_bytes binary",
    "crawl_runs": "run_id bigint, run_date date, source string, origin string, url_template string",
    "search_pages": "run_id bigint, canton string, page int, url string, fetched_at timestamp_ntz, html string",
    "listing_cards": (
        "card_id bigint, run_id bigint, canton string, page int, card_pos int, card_text string, href string"
    ),
    "listings": f"row_id bigint, {SNAPSHOT_SCHEMA}, loaded_at timestamp_ntz",
    "snapshot_lines": "file_name string, line_no int, line string",
    "rent_requests": (
        "request_id bigint, requested_at timestamp_ntz, canton string, city_grouped string, "
        "living_area_m2 double, rooms double"
    ),
    "holdout_scores": (
        "score_id bigint, scored_at timestamp_ntz, model_name string, canton string, city_grouped string, "
        "living_area_m2 double, rooms double, actual_price double, predicted_price double"
    ),
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema like those above."""
    return [field.split()[0] for field in schema.split(",")]


SNAPSHOT_COLUMNS = column_names(SNAPSHOT_SCHEMA)


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path, or a glob of the committed versions since its base if it is versioned."""
    folder = OutputFolder(spark, f"{data_dir}/{name}.parquet")
    return (
        folder.rows_pattern(folder.since_base())
        if folder.has_versions()
        else folder.path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]).options(**ACROSS_VERSIONS)
    return reader.parquet(table_location(spark, data_dir, name)).select(
        *column_names(SCHEMAS[name])
    )


def read_clean_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, replacing NaN and infinite values with null."""
    return nullify_non_finite(read_table(spark, data_dir, name))


def read_gdp_figures(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Read ``canton_name`` and ``gdp_<year>`` from ``gdp_figures``, which may have columns for multiple years."""
    gdp = spark.read.parquet(table_location(spark, data_dir, "gdp_figures"))
    if missing := [
        column for column in ("canton_name", f"gdp_{year}") if column not in gdp.columns
    ]:
        raise ValueError(
            f"table gdp_figures in {data_dir} lacks the columns: {', '.join(missing)}"
        )
    return gdp.select("canton_name", f"gdp_{year}")


def validate_table_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise if an input table is missing a declared column, which Spark would silently read as all nulls."""
    for name in names:
        try:
            columns = (
                spark.read.options(**ACROSS_VERSIONS)
                .parquet(table_location(spark, data_dir, name))
                .columns
            )
        except AnalysisException as error:
            is_partitioned = OutputFolder(
                spark, f"{data_dir}/{name}.parquet"
            ).partition_column()
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not is_partitioned:
                raise
            # An empty partitioned table has no files to infer a schema from.
            continue
        missing = [
            column for column in column_names(SCHEMAS[name]) if column not in columns
        ]
        if missing:
            raise ValueError(
                f"table {name} in {data_dir} lacks the columns: {', '.join(missing)}"
            )


def fingerprint(
    spark: SparkSession, data_dir: str, names: Iterable[str], settings: object = None
) -> str:
    """Return a short hash of ``settings`` and the path, size and modification time of each file in the given tables."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_location(spark, data_dir, name) for name in names])
    state = (
        *files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first(),
        settings,
    )
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows of Python values, such as dictionary items.

    Converting through Arrow embeds the rows directly in the query plan and avoids starting a Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
