"""Incrementally update listing snapshots from a stream of crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.crawl import MAX_PAGES, PAGE_KEY
from rentlens.operators.joins import join_groups
from rentlens.plans.collection import RUN_SNAPSHOT_SCHEMA, parse_cards, build_snapshots
from rentlens.runtime import measure, create_scratch_folder
from rentlens.sources.pages import extract_page_cards
from rentlens.sources.stored_tables import AppendTable, GroupedTable
from rentlens.sources.tables import read_table
from rentlens.streaming.inbox import catch_up, replay

_CARD_SCHEMA = (
    "run_id bigint, region_order int, canton string, page int, card_pos int, link string, "
    "price_chf double, living_area_m2 double, rooms double, location_text string"
)


def keep_snapshots(
    pages: DataFrame, output_dir: str, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Update each crawl run's snapshot from a stream of pages and return the snapshot table.

    ``data_dir`` must contain the ``crawl_runs`` and ``cantons`` tables.

    A late-arriving page can fill a pagination gap, change where the crawl stops or become a link's first occurrence,
    so it may affect any row of its run. Each page is therefore parsed once into a cards table, from which the runs
    affected by a micro-batch are recomputed. Duplicate cards do not change the result, so reprocessing a page or a
    whole batch is idempotent.
    """
    spark = pages.sparkSession
    cards = AppendTable(spark, f"{output_dir}/cards", _CARD_SCHEMA)
    snapshots = GroupedTable(
        spark, f"{output_dir}/snapshots", RUN_SNAPSHOT_SCHEMA, "run_id"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        runs = read_table(spark, data_dir, "crawl_runs")
        cantons = read_table(spark, data_dir, "cantons")
        new_cards = cards.append(
            parse_cards(extract_page_cards(batch_df), runs, cantons, max_pages)
        )
        affected_runs = measure(new_cards.select("run_id").distinct())
        if affected_runs.n_rows:
            # Filter on the run_id range so the scan can skip the files of older runs.
            in_range = F.col("run_id").between(
                *affected_runs.frame.agg(F.min("run_id"), F.max("run_id")).collect()[0]
            )
            run_cards = join_groups(
                cards.read().filter(in_range),
                affected_runs.join_side(),
                ["run_id"],
                "left_semi",
            )
            snapshots.replace(affected_runs.frame, build_snapshots(run_cards, runs))

    catch_up(
        pages.filter(F.col("page").between(1, max_pages)).writeStream.foreachBatch(
            process_batch
        ),
        output_dir,
    )
    return snapshots.read()


def stream_listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each crawl run's listings by replaying its pages as a stream. Arrival order does not affect the result."""
    pages = replay(spark, data_dir, "search_pages", [*PAGE_KEY, "html"])
    return keep_snapshots(pages, create_scratch_folder(spark, "snapshots"), data_dir)
