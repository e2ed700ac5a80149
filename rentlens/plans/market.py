"""Rent and housing distributions by canton, GDP tier and capital flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.distributions import QUARTILES, flag_outliers
from rentlens.operators.histogram import group_medians
from rentlens.operators.listings import (
    AREA,
    SIZE_COLUMNS,
    attach_cantons,
    attach_gdp,
    impute_with_unit_prices,
    with_capital_flag,
)
from rentlens.plans import reports
from rentlens.plans.preparation import read_enriched
from rentlens.plans.reports import LOG_UNIT_PRICE, UNIT_PRICE
from rentlens.sources.tables import read_clean_table, read_table

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def _read_priced_listings(
    spark: SparkSession, data_dir: str, fill: Sequence[str] = (AREA,)
) -> DataFrame:
    return impute_with_unit_prices(read_clean_table(spark, data_dir, "listings"), fill)


def canton_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main summary table: GDP tier and median area, rooms and rent per square metre for each canton."""
    return reports.canton_summary(read_enriched(spark, data_dir))


def canton_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median rent per square metre and GDP for each canton, including cantons with missing GDP."""
    return reports.canton_medians(read_enriched(spark, data_dir, [AREA]))


def monthly_canton_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median rent per square metre by canton and month, joined to canton GDP.

    Listings are deduplicated to their first row per month so that long-running adverts are not overweighted.
    """
    keys = ["month_start", "canton"]
    listings = _read_priced_listings(spark, data_dir).withColumn(
        "month_start", F.trunc("date_scraped", "month")
    )
    deduplicated = listings.groupBy(*keys, "listing_url").agg(
        F.min_by(UNIT_PRICE, "row_id").alias(UNIT_PRICE)
    )
    medians = group_medians(
        deduplicated, keys, median_price_m2=UNIT_PRICE
    ).withColumnRenamed("n_rows", "n_listings")
    with_cantons = attach_cantons(medians, read_table(spark, data_dir, "cantons"))
    with_gdp = attach_gdp(with_cantons, read_table(spark, data_dir, "gdp_figures"))
    return with_gdp.select(*keys, "canton_gdp", "n_listings", "median_price_m2")


def gdp_tier_housing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median area and room count for each of the three GDP tiers."""
    return reports.tier_profile(read_enriched(spark, data_dir))


def describe_listing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of rent, area and rooms."""
    return reports.summary_statistics(
        _read_priced_listings(spark, data_dir, SIZE_COLUMNS)
    )


def measure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the raw and derived measures to show how much the log transform reduces skew."""
    return reports.measure_boxes(_read_priced_listings(spark, data_dir, SIZE_COLUMNS))


def canton_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log rent per square metre by canton."""
    return reports.canton_boxes(_read_priced_listings(spark, data_dir))


def tier_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log rent per square metre by GDP, room and area tier, and of area by GDP tier."""
    return reports.tier_boxes(read_enriched(spark, data_dir))


def capital_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and box plot statistics of log rent per square metre for capital and non-capital listings."""
    listings = attach_cantons(
        _read_priced_listings(spark, data_dir), read_table(spark, data_dir, "cantons")
    )
    return reports.capital_boxes(with_capital_flag(listings))


def area_density_by_gdp_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of living area by GDP tier for a violin plot."""
    return reports.area_densities(read_enriched(spark, data_dir, [AREA]))


def area_price_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per bin for a scatter plot of rent per square metre against area, by GDP tier."""
    return reports.scatter_cells(read_enriched(spark, data_dir, [AREA]))


def gdp_price_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per bin for a scatter plot of log rent per square metre against canton GDP."""
    return reports.gdp_scatter_cells(read_enriched(spark, data_dir, [AREA]))


def flag_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing with its canton's IQR fences and an outlier flag for log rent per square metre."""
    listings = _read_priced_listings(spark, data_dir).select(
        "row_id", "canton", LOG_UNIT_PRICE
    )
    return flag_outliers(listings, ["canton"], LOG_UNIT_PRICE)


def approx_canton_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of rent per square metre by canton, using quantile sketches of near-constant size."""
    quartiles = F.percentile_approx(
        UNIT_PRICE, list(QUARTILES.values()), _RANK_ACCURACY
    )
    by_canton = (
        _read_priced_listings(spark, data_dir)
        .dropna(subset=UNIT_PRICE)
        .groupBy("canton")
    )
    return by_canton.agg(
        F.count("*").alias("n"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
    )
