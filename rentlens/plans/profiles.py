"""Data profiling for the listings archive: snapshot audits, previews, diffs, and price and city distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.models.training_data import MIN_CITY_LISTINGS, OTHER_CITY
from rentlens.operators.categories import top_values
from rentlens.operators.listings import is_normal_price, with_city
from rentlens.operators.profiling import column_profile
from rentlens.operators.selection import first_per_key, head_per_group
from rentlens.operators.snapshots import SNAPSHOT_KEY, audit_snapshots, diff_snapshots
from rentlens.sources.tables import SNAPSHOT_COLUMNS, read_clean_table, read_table

PREVIEW_ROWS = 10
TOP_CITIES = 20
LUXURY_THRESHOLDS = (5000, 10000)

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def dedup_listings_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by snapshot, canton and URL, keeping the first row and counting copies. Null URLs compare equal."""
    listings = read_clean_table(spark, data_dir, "listings").drop("loaded_at")
    return first_per_key(
        listings,
        [*SNAPSHOT_KEY, "canton", "listing_url"],
        ["row_id"],
        n_copies=F.count("*"),
    )


def audit_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, cantons, distinct URLs and missing values per snapshot to help detect faulty crawls."""
    return audit_snapshots(read_clean_table(spark, data_dir, "listings"))


def snapshot_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of each snapshot for manual inspection."""
    first_rows = head_per_group(
        read_clean_table(spark, data_dir, "listings"),
        SNAPSHOT_KEY,
        ["row_id"],
        PREVIEW_ROWS,
    )
    return first_rows.select("row_id", "position", *SNAPSHOT_COLUMNS)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed, retained and repriced listings between consecutive snapshots of each source."""
    return diff_snapshots(read_clean_table(spark, data_dir, "listings"))


def profile_listing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count, null count and exact distinct count of each listings column."""
    return column_profile(read_clean_table(spark, data_dir, "listings"))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty cities by listing count."""
    listings = with_city(read_table(spark, data_dir, "listings"))
    return top_values(listings, "city", TOP_CITIES).withColumnRenamed(
        "count", "n_listings"
    )


def luxury_tail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings above each luxury threshold and compute the percentage within the models' price cap."""
    n_total = F.count("*")
    n_normal = F.count_if(is_normal_price())
    return read_clean_table(spark, data_dir, "listings").agg(
        n_total.alias("n_total"),
        *(
            F.count_if(F.col("price_chf") > threshold).alias(f"n_above_{threshold}")
            for threshold in LUXURY_THRESHOLDS
        ),
        F.max("price_chf").alias("max_price"),
        n_normal.alias("n_normal"),
        (n_total - n_normal).alias("n_excluded"),
        F.try_divide(n_normal * 100.0, n_total).alias("normal_percent"),
    )


def city_grouping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rare and frequent cities within the price cap, and the listings that the models group as 'Other'."""
    city_counts = (
        with_city(read_table(spark, data_dir, "listings").filter(is_normal_price()))
        .groupBy("city")
        .count()
    )
    city, n_listings = F.col("city"), F.col("count")
    frequent_city = F.when(n_listings >= MIN_CITY_LISTINGS, city)
    is_other = F.ifnull(frequent_city, F.lit(OTHER_CITY)) == OTHER_CITY
    return city_counts.agg(
        F.count(city).alias("n_cities"),
        F.count(F.when(n_listings < 10, city)).alias("n_under_10"),
        F.count(frequent_city).alias("n_frequent"),
        (F.count_if(~is_other) + F.least(F.count_if(is_other), F.lit(1))).alias(
            "n_groups"
        ),
        F.zeroifnull(F.sum(F.when(is_other, n_listings))).alias("n_other_rows"),
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing URLs and cities per canton in a single pass, using fixed-size HyperLogLog sketches."""
    by_canton = with_city(read_table(spark, data_dir, "listings")).groupBy("canton")
    return by_canton.agg(
        F.count("*").alias("n_rows"),
        _estimate_distinct("listing_url").alias("approx_urls"),
        _estimate_distinct("city").alias("approx_cities"),
    )


def _estimate_distinct(column: str) -> Column:
    """Estimate the number of distinct non-null values. Values are hashed because the sketch ignores empty strings."""
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS)
    )
