"""Drivers of rent per square metre: correlations, trend lines and regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators.listings import AREA
from rentlens.plans import reports
from rentlens.plans.market import canton_tier_summary
from rentlens.plans.preparation import read_enriched


def price_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of rent, rent per square metre, their logs and canton GDP."""
    moments = reports.factor_moments(
        read_enriched(spark, data_dir, [AREA]), reports.CORRELATION_COLUMNS
    )
    return reports.correlation_matrix(spark, moments)


def gdp_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log rent per square metre on canton GDP and return the trend line and correlation."""
    return reports.gdp_trend(
        spark,
        reports.factor_moments(read_enriched(spark, data_dir, [AREA]), ["canton_gdp"]),
    )


def gdp_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% confidence band of the GDP trend line from 1,000 bootstrap resamples of the listings."""
    return reports.gdp_band(read_enriched(spark, data_dir, [AREA]))


def area_price_trends_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rent per square metre on living area within each GDP tier."""
    return reports.area_trends(read_enriched(spark, data_dir, [AREA]))


def area_trend_bands_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% confidence band of each GDP tier's area trend from 1,000 bootstrap resamples of its listings."""
    return reports.area_bands(read_enriched(spark, data_dir, [AREA]))


def canton_median_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress median rent per square metre on median area within each GDP tier, with one observation per canton."""
    return reports.canton_trends(canton_tier_summary(spark, data_dir))


def unit_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log rent per square metre on canton GDP, area and rooms, and return the coefficients and R-squared."""
    return reports.combined_regression(
        spark, reports.factor_moments(read_enriched(spark, data_dir), reports.FACTORS)
    )


def partial_r2_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of variance in log rent per square metre uniquely explained by each of GDP, area and rooms."""
    return reports.partial_r2(
        spark, reports.factor_moments(read_enriched(spark, data_dir), reports.FACTORS)
    )


def compare_factor_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the variance in log rent per square metre explained by GDP, housing, location, and GDP plus housing."""
    moments = reports.factor_moments(
        read_enriched(spark, data_dir), (*reports.FACTORS, "is_center")
    )
    return reports.factor_models(spark, moments)
