"""Stop reasons, page yields and rebuilt listings for crawl runs that stored only their cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import crawl
from rentlens.operators.selection import first_per_key
from rentlens.plans.collection import parse_cards, build_snapshots
from rentlens.runtime import create_scratch_folder, ensure_min_partitions
from rentlens.sources.stored_tables import GroupedTable
from rentlens.sources.tables import (
    SNAPSHOT_SCHEMA,
    validate_table_schemas,
    literal_table,
    read_table,
)

INPUTS = ("listing_cards", "crawl_runs", "cantons")


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in INPUTS]


def cut_at_empty_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards with links, up to each search's first page without any, which marks the end of the results."""
    cards = (
        read_table(spark, data_dir, "listing_cards")
        .filter(F.col("href") != "")
        .drop("card_text")
    )
    return crawl.filter_to_kept_pages(
        cards, crawl.count_consecutive_pages(cards)
    ).select(*cards.columns)


def crawl_stop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of kept pages and the stop reason for each run and canton."""
    cards, runs, cantons = _read_inputs(spark, data_dir)
    return crawl.get_stop_reasons(crawl.with_absolute_links(cards, runs), cantons)


def page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards and new listings on each kept page, to show what crawl depth is worthwhile."""
    cards, runs, cantons = _read_inputs(spark, data_dir)
    in_scope = crawl.filter_crawl_scope(crawl.with_absolute_links(cards, runs), cantons)
    return crawl.compute_page_yields(
        crawl.filter_to_kept_pages(in_scope, crawl.count_kept_pages(in_scope))
    )


def first_seen_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest card for each link across all runs, with the link's card and run counts."""
    cards, runs, cantons = _read_inputs(spark, data_dir)
    linked_cards = crawl.with_absolute_links(
        cards.filter(F.col("href") != "").drop("card_text"), runs, "run_date"
    )
    first_cards = first_per_key(
        linked_cards.join(
            cantons.select("canton", "region_order"), "canton"
        ).withColumnRenamed("run_date", "first_seen"),
        ["link"],
        ["first_seen", "run_id", "region_order", "canton", "page", "card_pos"],
        n_cards=F.count("*"),
        n_runs=F.count_distinct("run_id"),
    )
    return first_cards.select(
        "link", "card_id", "run_id", "canton", "first_seen", "n_cards", "n_runs"
    )


def run_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_ids: list[int] | None = None,
) -> DataFrame:
    """Rebuild snapshots from stored cards using the current extraction rules, and return the full table.

    Overwrites the rows of each run in ``run_ids`` (by default, every run with cards), even if the run now yields no
    rows. Other runs are unchanged.
    """
    validate_table_schemas(spark, data_dir, *INPUTS)
    cards, runs, cantons = _read_inputs(spark, data_dir)
    target_runs = cards.select("run_id").distinct()
    if run_ids is not None:
        cards = cards.filter(F.col("run_id").isin(run_ids))
        target_runs = literal_table(spark, zip(run_ids), "run_id bigint")
    listings = build_snapshots(
        parse_cards(ensure_min_partitions(cards), runs, cantons), runs, "card_id"
    )

    table = GroupedTable(
        spark, output_dir, f"run_id bigint, card_id bigint, {SNAPSHOT_SCHEMA}", "run_id"
    )
    table.replace(target_runs, listings)
    return table.read()


def rebuild_listings_from_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings of all runs with stored cards, as written by :func:`run_rebuild`."""
    return run_rebuild(spark, data_dir, create_scratch_folder(spark, "rebuilt"))
