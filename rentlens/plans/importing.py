"""Initialise a data directory from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.plans import gdp
from rentlens.sources.csv_files import read_csv_header
from rentlens.sources.csv_records import read_csv_columns
from rentlens.sources.outputs import Version, publish
from rentlens.sources.swiss_cantons import swiss_cantons
from rentlens.sources.tables import SCHEMAS, SNAPSHOT_SCHEMA


def run_import(
    spark: SparkSession,
    listings_csv: str,
    gdp_csv: str,
    output_dir: str,
    cantons_csv: str | None = None,
) -> Version:
    """Convert listings and GDP CSV files into the input tables for the analysis and the models.

    The published version can be used as a data directory. Accepts the output of the collection and GDP jobs, or any
    listings file with the eight snapshot columns and any GDP file with ``Canton`` and one column per year. Defaults to
    the Swiss cantons if ``cantons_csv`` is omitted.
    """
    records = read_csv_columns(spark, listings_csv, SNAPSHOT_SCHEMA)
    listings = records.withColumnRenamed("record_no", "row_id").withColumn(
        "loaded_at", F.localtimestamp()
    )
    cantons = (
        read_csv_columns(spark, cantons_csv, SCHEMAS["cantons"])
        if cantons_csv
        else swiss_cantons(spark)
    )
    with publish(spark, output_dir) as output:
        output.save("cantons.parquet", cantons.drop("record_no"))
        output.save("gdp_figures.parquet", _load_gdp_figures(spark, gdp_csv))
        output.save("listings.parquet", listings)
    return output


def _load_gdp_figures(spark: SparkSession, path: str) -> DataFrame:
    *leading_cols, gdp_col = read_csv_header(spark, path)
    if "workbook_id" not in leading_cols:
        return gdp.pivot_gdp_by_year(gdp.read_gdp_files(spark, [path]))
    editions = read_csv_columns(
        spark, path, gdp.cleaned_schema(int(gdp_col.removeprefix("gdp_")))
    )
    return gdp.get_latest_edition(editions).select("canton_name", gdp_col)
