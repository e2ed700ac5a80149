"""Streaming jobs that maintain daily metrics and the set of distinct listing URLs.

No watermarks are used, because late rows must never be dropped. The daily aggregations keep one small state row per
day and group. The URL deduplication state grows with the archive and is stored in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.accuracy import error_metric_aggs
from rentlens.operators.cleaning import nullify_non_finite
from rentlens.operators.listings import AREA, is_normal_price
from rentlens.operators.profiling import count_missing
from rentlens.runtime import create_scratch_folder
from rentlens.sources.stored_tables import KeyedTable
from rentlens.streaming.inbox import catch_up, deduplicate_stream, replay, state_on_disk


def maintain_running_totals(
    stream: DataFrame,
    keys: Sequence[str],
    totals: Sequence[Column],
    output_dir: str,
    after_batch: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Upsert the running totals of the groups updated by each micro-batch. Retrying a batch is idempotent.

    ``after_batch`` receives the totals of all groups. A batch is committed only after the callback returns.
    """
    aggregated = stream.groupBy(*keys).agg(*totals)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in aggregated.dtypes)
    table = KeyedTable(stream.sparkSession, f"{output_dir}/totals", schema, keys)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df)
        if after_batch:
            after_batch(table.read())

    catch_up(
        aggregated.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
    )
    return table.read()


def keep_daily_rents(listings: DataFrame, output_dir: str) -> DataFrame:
    """Update and return the counts and mean rent per scrape date and canton from a stream of listings."""
    aggs = [
        F.count("*").alias("n_listings"),
        F.count_if(~is_normal_price()).alias("n_luxury"),
        count_missing(AREA).alias("missing_area"),
        F.avg(F.when(is_normal_price(), F.col("price_chf"))).alias("mean_normal_price"),
    ]
    return maintain_running_totals(
        nullify_non_finite(listings), ["date_scraped", "canton"], aggs, output_dir
    )


def keep_daily_errors(scores: DataFrame, output_dir: str) -> DataFrame:
    """Update and return the error metrics per model and day from a stream of holdout scores."""
    is_scored = F.isnotnull("actual_price") & F.isnotnull("predicted_price")
    aggs = [
        F.count_if(is_scored).alias("n_scored"),
        F.count_if(~is_scored).alias("n_failed"),
        *error_metric_aggs(),
    ]
    with_date = nullify_non_finite(scores).withColumn(
        "score_date", F.col("scored_at").cast("date")
    )
    return maintain_running_totals(
        with_date, ["model_name", "score_date"], aggs, output_dir
    )


def keep_new_urls(listings: DataFrame, output_dir: str) -> DataFrame:
    """Append previously unseen URLs from a stream of listings, and return all URLs seen so far."""
    spark = listings.sparkSession
    path = f"{output_dir}/urls"
    new_urls = deduplicate_stream(
        listings.select("listing_url").dropna(), "listing_url"
    )
    with state_on_disk(spark):
        catch_up(
            new_urls.writeStream.format("parquet").option("path", path), output_dir
        )
    return spark.read.schema(new_urls.schema).parquet(path)


def stream_daily_canton_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to compute listing, luxury and missing-area counts and mean normal rent per day and canton."""
    listings = replay(
        spark, data_dir, "listings", ["date_scraped", "canton", "price_chf", AREA]
    )
    return keep_daily_rents(listings, create_scratch_folder(spark, "daily-rents"))


def stream_daily_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the score log to compute each model's daily error and failed prediction count for drift monitoring."""
    scores = replay(
        spark,
        data_dir,
        "holdout_scores",
        ["model_name", "scored_at", "actual_price", "predicted_price"],
    )
    return keep_daily_errors(scores, create_scratch_folder(spark, "daily-errors"))


def stream_new_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and emit each listing URL on its first occurrence."""
    return keep_new_urls(
        replay(spark, data_dir, "listings", ["listing_url"]),
        create_scratch_folder(spark, "new-urls"),
    )
