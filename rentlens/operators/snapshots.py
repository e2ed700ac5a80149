"""Operations on a snapshot archive. A snapshot is all listings with the same ``source`` and ``date_scraped``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.profiling import count_missing
from rentlens.operators.selection import last_per_key

SNAPSHOT_KEY = ["source", "date_scraped"]


def audit_snapshots(listings: DataFrame, by: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Count rows, distinct cantons and URLs, and missing values in the optional columns for each snapshot."""
    return listings.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("canton").alias("n_cantons"),
        F.count_distinct("listing_url").alias("n_urls"),
        count_missing("living_area_m2").alias("missing_area"),
        count_missing("rooms").alias("missing_rooms"),
        count_missing("location_text").alias("missing_location"),
        count_missing("listing_url").alias("missing_url"),
    )


def diff_snapshots(listings: DataFrame) -> DataFrame:
    """Count each snapshot's new, removed, retained and repriced URLs relative to the source's previous snapshot.

    To avoid a self-join, a lag window finds each URL's previous appearance (at most one row per date), and these
    transitions are aggregated. A URL is retained if its previous appearance was in the preceding snapshot.
    """
    first_price = F.min_by("price_chf", "row_id").alias("price")
    url_prices = listings.groupBy(*SNAPSHOT_KEY, "listing_url").agg(first_price)

    url_window = Window.partitionBy("source", "listing_url").orderBy("date_scraped")
    lagged = url_prices.withColumns(
        {
            "seen_before": F.lag("date_scraped").over(url_window),
            "repriced": F.lag("price").over(url_window) != F.col("price"),
        }
    )
    transitions = lagged.groupBy(*SNAPSHOT_KEY, "seen_before").agg(
        F.count("listing_url").alias("n_urls"),
        F.count_if(F.col("repriced") & F.isnotnull("listing_url")).alias("n_moved"),
    )

    source_window = Window.partitionBy("source").orderBy(F.unix_date("date_scraped"))
    previous_date = F.max("date_scraped").over(
        source_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_retained = F.col("seen_before") == F.col("previous_date")
    snapshots = transitions.withColumn("previous_date", previous_date).groupBy(
        *SNAPSHOT_KEY, "previous_date"
    )
    totals = snapshots.agg(
        F.sum("n_urls").alias("n_urls"),
        F.sum(F.when(is_retained, F.col("n_urls")).otherwise(0)).alias("n_kept"),
        F.sum(F.when(is_retained, F.col("n_moved")).otherwise(0)).alias("n_repriced"),
    )
    n_new = (F.col("n_urls") - F.col("n_kept")).alias("n_new")
    n_gone = (F.lag("n_urls", default=0).over(source_window) - F.col("n_kept")).alias(
        "n_gone"
    )
    return totals.select(
        *SNAPSHOT_KEY, "previous_date", n_new, n_gone, "n_kept", "n_repriced"
    )


def as_current_rows(listings: DataFrame) -> DataFrame:
    """Convert listings to the current-listings schema, setting ``first_seen`` and ``last_seen`` to the scrape date."""
    with_dates = listings.withColumns(
        {"first_seen": F.col("date_scraped"), "last_seen": F.col("date_scraped")}
    )
    return with_dates.drop("date_scraped", "loaded_at")


def merge_current_rows(rows: DataFrame) -> DataFrame:
    """Return the latest row for each URL, with that URL's earliest ``first_seen``.

    The merge is idempotent and order-independent, so late or duplicate batches are safe.
    """
    return last_per_key(
        rows, ["listing_url"], ["last_seen", "row_id"], first_seen=F.min("first_seen")
    )
