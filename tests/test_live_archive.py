"""Tests for streaming from an archive with late-arriving data, job failures and compaction."""

import shutil
from datetime import date

import pytest

from rentlens.cli import main
from rentlens.plans.archiving import ListingArchive
from rentlens.plans.deliveries import read_delivered_lines
from rentlens.plans.preparation_sql import WITH_ENRICHED
from rentlens.sources.outputs import OutputFolder
from rentlens.sources.stored_tables import AppendTable
from rentlens.sources.tables import SCHEMAS, read_table
from rentlens.streaming import live_market, monitors, monitors_sql
from rentlens.streaming.commits import unread_versions
from rentlens.streaming.inbox import follow, read_inbox
from tests import brute_force
from tests.support import (
    assert_rows,
    physical_plan,
    run_sql,
    stop_before_commit,
    read_rows,
    unreadable,
    write_tables,
)

# A null row_id distinguishes ingested CSV lines from the other listings.
ALL_CANTONS_SUMMARY_SQL = f"""{WITH_ENRICHED}
SELECT canton, gdp_tier, canton_gdp, count(*), count(*) - count(row_id),
    median(living_area_m2), median(rooms), median(price_per_m2)
FROM enriched GROUP BY ALL
"""


def expected_summary(data_dir, output_dir):
    table_names = ("listings", "cantons", "gdp_figures")
    tables = {
        name: [tuple(vars(row).values()) for row in read_rows(data_dir, name)]
        for name in table_names
    }
    tables["listings"] += [
        (None, *row[3:], None)
        for row in brute_force.parse_loaded_lines(data_dir)
        if not row[2]
    ]
    return run_sql(
        write_tables(output_dir, **tables), ALL_CANTONS_SUMMARY_SQL
    ).fetchall()


def test_streaming_summary_matches_batch_summary_of_final_archive(
    spark, data_dir, tmp_path
):
    assert_rows(
        live_market.stream_archive_canton_summary(spark, data_dir),
        expected_summary(data_dir, tmp_path),
    )


def test_summary_is_unaffected_by_failures_replays_and_compaction_cleanup(
    spark, awkward_dir, tmp_path
):
    archive = ListingArchive(spark, f"{tmp_path}/archive")
    listings_df = read_table(spark, awkward_dir, "listings")

    def update_summary():
        return live_market.run_summary_stream(
            spark, f"{tmp_path}/archive", awkward_dir, f"{tmp_path}/market"
        )

    archive.add_rows(listings_df.filter("row_id % 2 = 0"))
    with stop_before_commit("summary"):
        update_summary()
    with stop_before_commit("listings.parquet"):
        archive.add_rows(listings_df)
    archive.add_lines(read_delivered_lines(spark, awkward_dir))
    main(["compact", f"{tmp_path}/archive"])
    assert update_summary().count() > 0

    for version_dir in (tmp_path / "archive" / "listings.parquet").glob("v??????"):
        shutil.rmtree(version_dir)
    archive.add_rows(listings_df)
    assert_rows(update_summary(), expected_summary(awkward_dir, tmp_path / "expected"))
    n_commits = len(OutputFolder(spark, f"{tmp_path}/market/summary").committed())
    main(["stream-summary", f"{tmp_path}/archive", awkward_dir, f"{tmp_path}/market"])
    assert (
        len(OutputFolder(spark, f"{tmp_path}/market/summary").committed())
        == n_commits
        == 3
    )


def test_monitor_streams_process_committed_listings_exactly_once(
    spark, awkward_dir, tmp_path
):
    path = f"{tmp_path}/archive"
    listings_df = read_table(spark, awkward_dir, "listings")
    archive = ListingArchive(spark, path)
    expected = run_sql(awkward_dir, monitors_sql.STREAM_DAILY_CANTON_RENTS)
    archive.add_rows(listings_df.filter("row_id % 3 = 0"))
    monitors.keep_daily_rents(
        read_inbox(spark, f"{path}/listings.parquet", "listings", 100),
        f"{tmp_path}/rents",
    )
    with stop_before_commit():
        archive.add_rows(listings_df)
    archive.listings.compact()
    archive.add_rows(listings_df)

    rents_df = monitors.keep_daily_rents(
        read_inbox(spark, path, "listings", 5), f"{tmp_path}/rents"
    )
    assert_rows(rents_df, expected.fetchall())
    main(["stream-urls", path, f"{tmp_path}/new"])
    expected_urls = run_sql(
        awkward_dir, monitors_sql.STREAM_NEW_LISTING_URLS
    ).fetchall()
    assert_rows(spark.read.parquet(f"{tmp_path}/new/urls"), expected_urls)


def test_offsets_track_committed_versions(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint")
    folder = OutputFolder(spark, f"{tmp_path}/table")

    def consume_versions(stream_name):
        with unread_versions(folder, f"{tmp_path}/{stream_name}") as versions:
            return versions

    table.append(spark.range(1))
    assert consume_versions("early") == ["v000001"]
    table.append(spark.range(1))
    table.compact()
    table.append(spark.range(1))
    assert (consume_versions("early"), consume_versions("late")) == (
        ["v000002", "v000004"],
        ["v000003-base", "v000004"],
    )
    assert consume_versions("early") == []

    table.append(spark.range(1))
    shutil.rmtree(tmp_path / "table" / "v000005")
    with pytest.raises(FileNotFoundError, match="v000005"), follow(
        spark, folder.path, "listings", f"{tmp_path}/late"
    ):
        pass
    table.overwrite(spark.range(1))
    with pytest.raises(ValueError, match="overwritten"):
        consume_versions("early")


def test_month_filter_prunes_partitions(spark, awkward_dir, tmp_path):
    archive = ListingArchive(spark, str(tmp_path))
    listings_df = read_table(spark, awkward_dir, "listings")
    archive.add_rows(listings_df.filter("row_id % 2 = 0"))
    archive.add_rows(listings_df)
    expected = [
        (row.row_id,)
        for row in read_rows(awkward_dir, "listings")
        if row.date_scraped.month == 2
    ]
    with unreadable(
        tmp_path, "listings.parquet/v*/rows/date_scraped=2026-0[13]-*/*.parquet"
    ):
        assert_rows(archive.month(2026, 2).select("given_id"), expected)
        february_df = read_table(spark, str(tmp_path), "listings").filter(
            "month(date_scraped) = 2"
        )
        assert february_df.count() == len(expected) > 0
    assert "PartitionFilters: [isnotnull(date_scraped" in physical_plan(
        archive.month(2026, 2)
    )


def test_table_retains_original_partitioning(spark, awkward_dir, tmp_path):
    listings_df = read_table(spark, awkward_dir, "listings")
    for partition_by in (None, "date_scraped"):
        table = AppendTable(spark, str(tmp_path), SCHEMAS["listings"], partition_by)
        table.append(listings_df.filter("row_id = 9000"))
    assert_rows(table.read().select("date_scraped"), [(date(2026, 1, 5),)] * 2)
