"""Extract, clean and publish GDP per capita by canton from the source workbook editions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions.numbers import round_half_even
from rentlens.functions.text import clean_label, null_if_empty
from rentlens.operators.selection import first_per_key, last_per_key
from rentlens.runtime import (
    broadcast_if_small,
    run_concurrently,
    create_scratch_folder,
    stage,
)
from rentlens.sources.csv_files import read_csv_header, read_csv, write_csv
from rentlens.sources.csv_records import read_csv_columns
from rentlens.sources.files import Folder
from rentlens.sources.outputs import Version, publish, published
from rentlens.sources.stored_tables import AppendTable
from rentlens.sources.tables import (
    GDP_YEAR,
    validate_table_schemas,
    literal_table,
    read_table,
)
from rentlens.sources.workbooks import read_workbook_folder, extract_workbook_columns

NAME_HEADER = "Canton"
ANY_YEAR = "[0-9]{4}"

_YEAR_RECORDS = "year int, serial bigint, canton_name string, canton_gdp double"


def run_gdp_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    year: int = GDP_YEAR,
    *,
    label: str | None = None,
) -> Version:
    """Extract canton names and one year's GDP from every workbook, normalise the names and round the values.

    ``data_dir`` contains either the ``gdp_workbooks`` table or xlsx files. Publishes ``gdp`` as CSV. Workbooks that are
    unreadable or missing a column do not fail the job; they are listed in ``problems`` and counted in ``audit.json``.
    """
    cells = stage(
        extract_workbook_columns(
            _read_workbooks(spark, data_dir), NAME_HEADER, str(year)
        )
    )
    cleaned_gdp = cells.filter(F.isnull("problem")).select(
        "workbook_id",
        "published_on",
        "sheet_row",
        clean_label("label").alias("canton_name"),
        round_half_even("number", 2).alias(f"gdp_{year}"),
    )
    with publish(spark, output_dir, label) as output:
        output.save_csv("gdp", cleaned_gdp)
        _report_unusable_workbooks(cells, output)
    return output


def run_gdp_publishing(
    spark: SparkSession, data_dir: str, output_dir: str, only_year: int | None = None
) -> Version:
    """Publish the latest valid edition for each year as a CSV file with two columns: ``Canton`` and the year.

    ``data_dir`` contains either the ``gdp_workbooks`` table or xlsx files. Output is written to ``years/<year>`` in
    sheet row order. Missing values are never backfilled from older editions. ``editions`` records the source workbook
    for each year, and ``problems`` lists the unusable workbooks.
    """
    header_pattern = ANY_YEAR if only_year is None else str(only_year)
    cells = stage(
        extract_workbook_columns(
            _read_workbooks(spark, data_dir), NAME_HEADER, header_pattern
        )
    )
    valid_cells = cells.filter(F.isnull("problem"))
    order_cols = ["published_on", "workbook_id"]
    with publish(spark, output_dir) as output:
        latest_editions = last_per_key(
            valid_cells.select("header", *order_cols), ["header"], order_cols
        )
        editions = output.save(
            "editions", latest_editions.withColumn("year", F.col("header").cast("int"))
        )
        latest_cells = stage(
            valid_cells.join(
                broadcast_if_small(editions), ["header", "workbook_id"], "left_semi"
            )
        )

        def write_year(year: str) -> None:
            year_cells = (
                latest_cells.filter(F.col("header") == year)
                .coalesce(1)
                .sortWithinPartitions("sheet_row")
            )
            columns = null_if_empty(clean_label("label")).alias(
                NAME_HEADER
            ), round_half_even("number", 2).alias(year)
            write_csv(year_cells.select(*columns), output.path_of(f"years/{year}"))

        run_concurrently(
            spark,
            {
                year: partial(write_year, year)
                for (year,) in editions.select("header").collect()
            },
        )
        _report_unusable_workbooks(cells, output)
    return output


def list_year_files(output: Version) -> list[str]:
    """Return the paths of the yearly files published by :func:`run_gdp_publishing`."""
    return [output.path_of(f"years/{year}") for year in output.names("years")]


def read_gdp_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read GDP files as ``year`` (from the header), ``position`` (1-based), ``canton_name`` and ``canton_gdp``."""

    def read_file(path: str) -> dict[str, DataFrame]:
        years = [
            name
            for name in read_csv_header(spark, path)
            if re.fullmatch(ANY_YEAR, name)
        ]
        if not years:
            raise ValueError(f"{path} has no column that is headed by a year")
        df = read_csv_columns(
            spark,
            path,
            ", ".join([f"{NAME_HEADER} string", *(f"`{y}` double" for y in years)]),
        )
        return {
            year: df.select(F.lit(int(year)), "record_no", NAME_HEADER, year)
            for year in years
        }

    file_results = run_concurrently(
        spark, {path: partial(read_file, path) for path in paths}
    ).values()
    dfs_by_year = {year: df for result in file_results for year, df in result.items()}
    if len(dfs_by_year) < sum(map(len, file_results)):
        raise ValueError("two of the files have figures for the same year")
    all_records = reduce(
        DataFrame.union, dfs_by_year.values(), literal_table(spark, [], _YEAR_RECORDS)
    )
    position = F.row_number().over(Window.partitionBy("year").orderBy("serial"))
    return all_records.select(
        "year", position.alias("position"), "canton_name", "canton_gdp"
    )


def pivot_gdp_by_year(records: DataFrame) -> DataFrame:
    """Pivot :func:`read_gdp_files` output by year into ``gdp_figures``, keeping the first row per canton and year."""
    deduplicated = first_per_key(
        records.dropna(subset="canton_name"), ["year", "canton_name"], ["position"]
    )
    with_pivot_key = deduplicated.withColumn("figure", F.concat(F.lit("gdp_"), "year"))
    return (
        with_pivot_key.groupBy("canton_name").pivot("figure").agg(F.min("canton_gdp"))
    )


def run_gdp_import(spark: SparkSession, gdp_dir: str, data_dir: str) -> None:
    """Overwrite ``gdp_figures`` in ``data_dir`` (e.g. an archive) with the yearly files published in ``gdp_dir``."""
    gdp_figures = pivot_gdp_by_year(
        read_gdp_files(spark, list_year_files(published(spark, gdp_dir)))
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in gdp_figures.dtypes)
    AppendTable(spark, f"{data_dir}/gdp_figures.parquet", schema).overwrite(gdp_figures)


def _read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    if not Folder(spark, data_dir).has("gdp_workbooks.parquet"):
        return read_workbook_folder(spark, data_dir)
    validate_table_schemas(spark, data_dir, "gdp_workbooks")
    return read_table(spark, data_dir, "gdp_workbooks")


def _report_unusable_workbooks(cells: DataFrame, output: Version) -> None:
    problems = output.save(
        "problems",
        cells.dropna(subset="problem").select("workbook_id", "file_name", "problem"),
    )
    output.report("audit", {"unusable_workbooks": problems.count()})


def cleaned_schema(year: int = GDP_YEAR) -> str:
    """Return the DDL schema of the cleaned GDP CSV."""
    return f"workbook_id bigint, published_on date, sheet_row int, canton_name string, gdp_{year} double"


def read_cleaned_gdp(output: Version, year: int = GDP_YEAR) -> DataFrame:
    """Read the GDP figures published by :func:`run_gdp_cleaning`."""
    return read_csv(output.spark, output.require("gdp"), cleaned_schema(year))


def get_latest_edition(cleaned_gdp: DataFrame) -> DataFrame:
    """Return the most recently published workbook's rows, keeping the first sheet row for each canton name."""
    edition_key = F.struct("published_on", "workbook_id")
    latest_edition = cleaned_gdp.filter(
        edition_key == cleaned_gdp.agg(F.max(edition_key)).scalar()
    )
    return first_per_key(
        latest_edition.dropna(subset="canton_name"), ["canton_name"], ["sheet_row"]
    )


def clean_gdp_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned 2022 GDP figures from every valid workbook, as written by :func:`run_gdp_cleaning`."""
    return read_cleaned_gdp(
        run_gdp_cleaning(spark, data_dir, create_scratch_folder(spark, "gdp"))
    ).drop("published_on")


def publish_gdp_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_gdp_publishing` and read the yearly files back, joined to source workbook IDs and canton codes."""
    output = run_gdp_publishing(
        spark, data_dir, create_scratch_folder(spark, "gdp-files")
    )
    canton_codes = (
        read_table(spark, data_dir, "cantons")
        .groupBy("canton_name")
        .agg(F.min("canton").alias("canton"))
    )
    records = read_gdp_files(spark, list_year_files(output)).join(
        output.load("editions"), "year"
    )
    with_codes = records.join(canton_codes, "canton_name", "left")
    return with_codes.select(
        "year", "position", "workbook_id", "canton_name", "canton", "canton_gdp"
    )


def audit_gdp_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's error, or its counts of rows, unmatched rows and cantons with a GDP value.

    The join on canton name needs an exact match, so this reveals missing canton GDP before an edition is used.
    """
    workbooks = read_table(spark, data_dir, "gdp_workbooks")
    cells = extract_workbook_columns(
        workbooks.select("workbook_id", "file_bytes"), NAME_HEADER, str(GDP_YEAR)
    )
    canton_codes = read_table(spark, data_dir, "cantons").select(
        "canton_name", "canton"
    )
    with_codes = cells.withColumn("canton_name", clean_label("label")).join(
        canton_codes, "canton_name", "left"
    )
    audit_counts = with_codes.groupBy("workbook_id", "problem").agg(
        F.count_distinct("sheet_row").alias("n_rows"),
        F.count(F.when(F.isnull("canton"), F.col("sheet_row"))).alias("n_unmatched"),
        F.count_distinct(F.when(F.isnotnull("number"), F.col("canton"))).alias(
            "n_cantons_with_gdp"
        ),
    )
    return (
        workbooks.drop("file_bytes").join(audit_counts, "workbook_id", "left").fillna(0)
    )
