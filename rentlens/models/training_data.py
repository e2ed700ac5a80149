"""Training data preparation for the rent models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.categories import collapse_rare, frequent_values
from rentlens.operators.imputation import fill_medians, fill_with_medians
from rentlens.operators.listings import (
    PRICE_CAP,
    SIZE_COLUMNS,
    is_normal_price,
    with_city,
)
from rentlens.operators.selection import random_fraction
from rentlens.runtime import checkpoint_frame, broadcast_if_small, run_concurrently

CATEGORIES = ("canton", "city_grouped")
FEATURES = (*CATEGORIES, *SIZE_COLUMNS)
TARGET = "price_chf"

# Cities with fewer listings have too little data to estimate rents, and are collapsed into one category.
MIN_CITY_LISTINGS = 20
OTHER_CITY = "Other"

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5


def frequent_cities(
    listings: DataFrame, cap: float = PRICE_CAP, min_listings: int = MIN_CITY_LISTINGS
) -> DataFrame:
    """Return each ``city`` with enough listings within the price cap, its ``n_listings`` and most frequent ``canton``.

    Each location is parsed once per canton. Without the checkpoint, Spark would push the city predicates below the
    aggregation and parse every listing's location once per predicate.
    """
    locations = checkpoint_frame(
        listings.filter(is_normal_price(cap)).groupBy("location_text", "canton").count()
    )
    cities = frequent_values(
        with_city(locations), "city", min_listings, mode_of="canton", weight="count"
    )
    return cities.filter(F.col("city") != OTHER_CITY).withColumnRenamed(
        "count", "n_listings"
    )


def compute_size_medians(listings: DataFrame) -> DataFrame:
    """Compute the per-canton medians used to impute missing areas and room counts."""
    return fill_medians(listings, "canton", SIZE_COLUMNS)


def prepare_model_input(
    listings: DataFrame,
    cities: DataFrame,
    cap: float = PRICE_CAP,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Return IDs, features and rent for listings within the price cap. Cities not in ``cities`` become 'Other'.

    Missing values are imputed before the cap is applied, so the medians reflect the whole market.
    """
    steps = {
        "filled": lambda: fill_with_medians(listings, "canton", SIZE_COLUMNS, medians),
        "known": lambda: broadcast_if_small(cities.select("city")),
    }
    imputed, known_cities = run_concurrently(listings.sparkSession, steps).values()
    df = collapse_rare(
        with_city(imputed.filter(is_normal_price(cap))),
        "city",
        known_cities,
        "city_grouped",
        OTHER_CITY,
    )
    return df.dropna(subset=SIZE_COLUMNS).select(
        "row_id", "listing_url", *FEATURES, TARGET
    )


def with_split(
    df: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add a ``split`` column with the value 'train' or 'test'.

    A listing recurs across snapshots, so the split is assigned per URL to keep training listings from leaking into the
    test set. Each row without a URL is treated as a separate listing.
    """
    return df.withColumn(
        "split",
        F.when(random_fraction(_listing_key(), seed) < test_fraction, "test").otherwise(
            "train"
        ),
    )


def with_folds(df: DataFrame, seed: int = SEED, n_folds: int = FOLDS) -> DataFrame:
    """Add a zero-based ``fold``, assigned uniformly at random per listing. It is null for non-training rows."""
    fold = F.floor(random_fraction(_listing_key(), seed + 1) * n_folds).cast("int")
    return df.withColumn("fold", F.when(F.col("split") == "train", fold))


def _listing_key() -> Column:
    return F.coalesce("listing_url", F.col("row_id").cast("string"))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col("split") == split)


def split_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row counts ``n_rows``, ``n_train`` and ``n_test``."""
    split_counts = [
        F.count_if(F.col("split") == split).alias(f"n_{split}")
        for split in ("train", "test")
    ]
    return df.agg(F.count("*").alias("n_rows"), *split_counts).collect()[0].asDict()
