"""Test that streaming jobs match batch results in any arrival order and recover after a failure."""

import random
from functools import partial

import pytest

from rentlens.sources.outputs import OutputFolder
from rentlens.streaming import monitors, monitors_sql, snapshots
from rentlens.streaming.inbox import catch_up, read_inbox, replay
from tests import awkward
from tests.brute_force import Crawl
from tests.support import (
    assert_rows,
    backdate,
    card,
    run_sql,
    stop_before_commit,
    write_rows,
)


class StreamHarness:
    """Write input files for one table and run a streaming job over the available files on demand."""

    def __init__(self, spark, base_dir, table, job):
        self.inbox = base_dir / "inbox"
        self.table = table
        self.n_files = 0
        self.run = lambda: job(
            read_inbox(spark, str(self.inbox), table, 1), str(base_dir / "out")
        )

    def deliver(self, rows, days_old=0):
        self.n_files += 1
        write_rows(self.inbox / f"{self.n_files}.parquet", self.table, rows)
        backdate(self.inbox / f"{self.n_files}.parquet", days_old)
        return self


def _split_into_thirds(table):
    rows = awkward.tables()[table]
    random.Random(5).shuffle(rows)
    return rows[::3], rows[1::3], rows[2::3]


def _run_with_interruption(harness, output_name):
    """Interrupt the second micro-batch, then add a final file backdated by 30 days and restart."""
    first, second, third = _split_into_thirds(harness.table)
    harness.deliver(first).deliver(second)
    with stop_before_commit(output_name, skip=1):
        harness.run()
    return harness.deliver(third, days_old=30).run()


def test_streaming_snapshots_match_batch_snapshots(spark, data_dir):
    assert_rows(
        snapshots.stream_listing_snapshot(spark, data_dir), Crawl(data_dir).snapshots()
    )


def test_snapshots_recover_from_failure_and_process_late_files(
    spark, awkward_dir, tmp_path
):
    harness = StreamHarness(
        spark,
        tmp_path,
        "search_pages",
        partial(snapshots.keep_snapshots, data_dir=awkward_dir),
    )
    assert_rows(
        _run_with_interruption(harness, "snapshots"), Crawl(awkward_dir).snapshots()
    )


def test_late_pages_fill_gaps_reassign_urls_and_retract_rows(
    spark, awkward_dir, tmp_path
):
    harness = StreamHarness(
        spark,
        tmp_path,
        "search_pages",
        partial(snapshots.keep_snapshots, data_dir=awkward_dir),
    )

    def ingest_page(canton, page, html):
        return (
            harness.deliver([(1, canton, page, "/search", None, html)])
            .run()
            .select("canton", "listing_url")
        )

    assert_rows(ingest_page("CC", 2, card("CHF 2", "b")), [])
    assert_rows(ingest_page("CC", 1, card("CHF 1", "a")), [("CC", "a"), ("CC", "b")])
    assert_rows(ingest_page("AA", 1, card("CHF 3", "a")), [("AA", "a")])
    assert_rows(ingest_page("BB", 1, card("no price", "a")), [])


@pytest.mark.parametrize(
    ("table", "job", "sql"),
    [
        ("listings", monitors.keep_daily_rents, monitors_sql.STREAM_DAILY_CANTON_RENTS),
        (
            "holdout_scores",
            monitors.keep_daily_errors,
            monitors_sql.STREAM_DAILY_MODEL_ERROR,
        ),
    ],
    ids=["rents", "errors"],
)
def test_daily_aggregates_recover_from_failure_and_process_late_files(
    spark, awkward_dir, tmp_path, table, job, sql
):
    assert_rows(
        _run_with_interruption(StreamHarness(spark, tmp_path, table, job), "totals"),
        run_sql(awkward_dir, sql).fetchall(),
    )


def test_url_deduplication_survives_restarts_and_processes_late_files(
    spark, awkward_dir, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "listings", monitors.keep_new_urls)
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(provider_key)
    for rows, days_old in zip(_split_into_thirds("listings"), (0, 30, 0)):
        urls_df = harness.deliver(rows, days_old).run()
    assert_rows(
        urls_df, run_sql(awkward_dir, monitors_sql.STREAM_NEW_LISTING_URLS).fetchall()
    )
    assert spark.conf.get(provider_key) == original_provider


def test_replay_produces_requested_number_of_batches(spark, awkward_dir, tmp_path):
    monitors.keep_daily_rents(
        replay(spark, awkward_dir, "listings", batches=4), str(tmp_path)
    )
    assert len(OutputFolder(spark, str(tmp_path / "totals")).committed()) == 4


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    paths = [tmp_path / "listings.parquet" / f"{n}.parquet" for n in range(3)]
    for path, rows in zip(paths, _split_into_thirds("listings")):
        write_rows(path, "listings", rows)
    files_per_batch = []
    files_df = replay(spark, str(tmp_path), "listings", ["canton"]).selectExpr(
        "input_file_name()"
    )
    writer = files_df.writeStream.foreachBatch(
        lambda df, _: files_per_batch.append({row[0] for row in df.collect()})
    )
    catch_up(writer, str(tmp_path))
    assert sorted(map(list, files_per_batch)) == [[path.as_uri()] for path in paths]
