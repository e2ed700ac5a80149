"""Prepare the archived listings for analysis, with data quality checks for each step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.imputation import fill_with_medians
from rentlens.operators.listings import (
    SIZE_COLUMNS,
    attach_cantons,
    attach_gdp,
    enrich,
    with_capital_flag,
)
from rentlens.plans import reports
from rentlens.runtime import run_concurrently, create_scratch_folder
from rentlens.sources.outputs import Version, publish
from rentlens.sources.tables import (
    GDP_YEAR,
    validate_table_schemas,
    read_clean_table,
    read_gdp_figures,
    read_table,
)

ENRICHED_COLUMNS = (
    "row_id canton date_scraped listing_url canton_name canton_gdp price_chf living_area_m2 rooms price_per_m2 "
    "log_price log_price_per_m2 gdp_tier rooms_tier area_tier city is_center"
).split()


def read_enriched(
    spark: SparkSession, data_dir: str, fill: Sequence[str] = SIZE_COLUMNS
) -> DataFrame:
    """Read the listings and add all derived columns. Omit unused size columns from ``fill`` to skip imputing them."""
    cantons = read_table(spark, data_dir, "cantons")
    gdp = read_table(spark, data_dir, "gdp_figures")
    return enrich(read_clean_table(spark, data_dir, "listings"), cantons, gdp, fill)


def save_enriched(
    spark: SparkSession, data_dir: str, output: Version, year: int = GDP_YEAR
) -> DataFrame:
    """Write ``enriched`` and ``missing_values`` to ``output``, then return ``enriched`` reloaded from storage."""
    validate_table_schemas(spark, data_dir, "listings", "cantons")
    listings = read_clean_table(spark, data_dir, "listings")
    cantons = read_table(spark, data_dir, "cantons")
    enriched = enrich(listings, cantons, read_gdp_figures(spark, data_dir, year))
    write_tasks = {
        "enriched": lambda: output.save("enriched", enriched.select(*ENRICHED_COLUMNS)),
        "missing_values": lambda: output.save(
            "missing_values", reports.missing_values(enriched)
        ),
    }
    return run_concurrently(spark, write_tasks)["enriched"]


def run_preparation(
    spark: SparkSession, data_dir: str, output_dir: str, year: int = GDP_YEAR
) -> DataFrame:
    """Join the listings to GDP, impute missing area and rooms, and derive unit prices, tiers, city and capital flag.

    Publishes and returns ``enriched``. Also publishes ``missing_values``, the missing value counts per column before
    and after imputation.
    """
    with publish(spark, output_dir) as output:
        return save_enriched(spark, data_dir, output, year)


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched listings, as written by :func:`run_preparation`."""
    return run_preparation(spark, data_dir, create_scratch_folder(spark, "enriched"))


def flag_capital_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's city and flag whether it is the canton's capital, a proxy for a central location."""
    listings = attach_cantons(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "cantons")
    )
    return with_capital_flag(listings).select("row_id", "canton", "city", "is_center")


def impute_area_and_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing area and rooms, recording whether each value is original, the canton median or overall median."""
    imputed = fill_with_medians(
        read_table(spark, data_dir, "listings"), "canton", SIZE_COLUMNS
    )
    area_origin = F.col("living_area_m2_origin").alias("area_origin")
    return imputed.select(
        "row_id", "canton", "living_area_m2", area_origin, "rooms", "rooms_origin"
    )


def gdp_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the GDP for each canton code in the listings, or the step at which the lookup fails."""
    canton_counts = (
        read_table(spark, data_dir, "listings")
        .groupBy("canton")
        .agg(F.count("*").alias("n_listings"))
    )
    gdp = read_table(spark, data_dir, "gdp_figures")
    with_gdp = attach_gdp(
        attach_cantons(canton_counts, read_table(spark, data_dir, "cantons")), gdp
    )
    with_match_flag = with_gdp.join(
        gdp.select("canton_name", F.lit(True).alias("is_listed")), "canton_name", "left"
    )
    status = (
        F.when(F.isnull("canton_name"), "unknown_code")
        .when(F.isnull("is_listed"), "name_not_found")
        .when(F.isnull("canton_gdp"), "no_value")
        .otherwise("ok")
    )
    return with_match_flag.select(
        "canton", "n_listings", "canton_name", "canton_gdp", status.alias("status")
    )


def missing_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the joined listings, before and after imputation."""
    return reports.missing_values(read_enriched(spark, data_dir))
