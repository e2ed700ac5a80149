"""Tests for loading, appending, exporting and merging listings, including replayed batches and job failures."""

import itertools
import random

import pytest

from rentlens.operators.cleaning import nullify_empty_strings
from rentlens.plans import collection, deliveries, deliveries_sql
from rentlens.sources.csv_files import read_csv, write_csv
from rentlens.sources.outputs import published
from rentlens.sources.tables import SNAPSHOT_COLUMNS, literal_table, read_clean_table
from tests import brute_force
from tests.awkward import HEADER
from tests.support import (
    assert_rows,
    run_sql,
    spark_settings,
    stop_before_commit,
    read_rows,
    unreadable,
)


def test_every_line_is_parsed_or_rejected(spark, data_dir):
    assert_rows(
        deliveries.load_snapshot_csv(spark, data_dir),
        brute_force.parse_loaded_lines(data_dir),
    )


def test_load_resumes_partial_upload_and_is_idempotent(spark, awkward_dir, tmp_path):
    ingestor = deliveries.SnapshotIngestor(spark, str(tmp_path))
    expected = brute_force.parse_loaded_lines(awkward_dir)
    ingestor.load(
        deliveries.read_delivered_lines(spark, awkward_dir).filter("line_no < 100")
    )
    for _ in range(2):
        assert_rows(deliveries.run_load(spark, awkward_dir, str(tmp_path)), expected)

    raw_lines = {
        (row.file_name, row.line_no): row.line
        for row in read_rows(awkward_dir, "snapshot_lines")
    }
    assert_rows(
        ingestor.quarantine.read(),
        [(*row[:2], raw_lines[row[:2]], row[2]) for row in expected if row[2]],
    )


def test_loads_csv_files_from_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f"{HEADER}\r\nAA,2026-02-03,900,,,Ätzwil,,site\r\n\r\nbroken\r\n".encode()
    )
    loaded_df = deliveries.run_load(spark, str(tmp_path), str(tmp_path / "out"))
    actual_df = loaded_df.select(
        "file_name", "line_no", "reject_reason", "location_text"
    )
    path = f"file:{tmp_path}/a.csv"
    assert_rows(actual_df, [(path, 2, None, "Ätzwil"), (path, 4, "shape", None)])


def _load_file(spark, input_dir, output_dir, *lines):
    input_dir.mkdir(exist_ok=True)
    (input_dir / "s.csv").write_bytes("\n".join(lines).encode())
    return deliveries.run_load(spark, str(input_dir), str(output_dir))


def test_reused_file_name_does_not_drop_records(spark, tmp_path):
    first_line, second_line, third_line = (
        f"AA,2026-02-03,{price},,,,,site" for price in (1, 2, 3)
    )
    _load_file(spark, tmp_path / "monday", tmp_path / "out", HEADER, first_line)
    with unreadable(tmp_path / "out", "*/v*/rows/*.parquet"):
        _load_file(spark, tmp_path / "tuesday", tmp_path / "out", HEADER, second_line)
    for _ in range(2):
        loaded_df = _load_file(
            spark, tmp_path / "monday", tmp_path / "out", HEADER, third_line
        )
    assert_rows(
        loaded_df.select("reject_reason", "price_chf"),
        [(None, 1.0), (None, 2.0), ("conflict", None)],
    )
    assert_rows(
        deliveries.get_line_quarantine_table(spark, str(tmp_path / "out"))
        .read()
        .select("line"),
        [(third_line,)],
    )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    swapped_header = "note," + HEADER.replace(
        "living_area_m2,rooms", '"rooms",living_area_m2'
    )
    _load_file(
        spark,
        tmp_path / "swapped",
        tmp_path / "out",
        swapped_header,
        "x,AA,2026-02-03,900,3.5,80,,,site",
    )
    df = _load_file(
        spark,
        tmp_path / "lacking",
        tmp_path / "out",
        HEADER.replace("rooms", "zimmer"),
        "1,2,3",
    )
    assert_rows(
        df.select("reject_reason", "living_area_m2", "rooms"),
        [(None, 80.0, 3.5), ("header", None, None)],
    )


def test_line_numbers_and_multiline_records_are_preserved_across_input_splits(
    spark, tmp_path
):
    lines, expected = [HEADER], []
    for n in range(300):
        location = [f"Town {n}", 'two\r\n\nlines, "quoted"', "\n"][n % 3]
        escaped = location.replace('"', '""')
        is_truncated = n % 7 == 0
        expected.append(
            (len(lines) + 1, "shape", None)
            if is_truncated
            else (len(lines) + 1, None, location)
        )
        lines += (
            ['AA,2026-02-03,1,,,"cut']
            if is_truncated
            else f'AA,2026-02-03,1,,,"{escaped}",,site'.split("\n")
        )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        loaded_df = _load_file(spark, tmp_path / "in", tmp_path / "out", *lines)
    assert_rows(loaded_df.select("line_no", "reject_reason", "location_text"), expected)


def test_collection_output_loads_without_preprocessing(spark, awkward_dir, tmp_path):
    collection_output = collection.run_collection(
        spark, awkward_dir, str(tmp_path / "collected")
    )
    loaded_df = deliveries.run_load(
        spark, collection_output.path_of("listings"), str(tmp_path / "out")
    )
    expected_df = nullify_empty_strings(
        collection.read_collected_listings(collection_output).drop("run_id")
    )
    assert_rows(loaded_df.select(*SNAPSHOT_COLUMNS), expected_df.collect())


def _expected_rows_after_append(data_dir):
    archived_rows = [
        ("archive", *map(vars(row).get, SNAPSHOT_COLUMNS))
        for row in read_rows(data_dir, "listings")
    ]
    valid_rows = [
        (row[0], *row[3:])
        for row in brute_force.parse_loaded_lines(data_dir)
        if not row[2]
    ]
    return [brute_force.nullify_non_finite(row) for row in archived_rows + valid_rows]


def test_append_preserves_all_records(spark, data_dir):
    assert_rows(
        deliveries.append_snapshot_batches(spark, data_dir),
        _expected_rows_after_append(data_dir),
    )


def test_append_is_idempotent_after_failed_commit(spark, awkward_dir, tmp_path):
    with stop_before_commit("records", skip=1):
        deliveries.run_append(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_rows(
            deliveries.run_append(spark, awkward_dir, str(tmp_path)),
            _expected_rows_after_append(awkward_dir),
        )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    alphabet = ["", "a", ",", '"', "\\", "\n", "\r", " ", "\t", "#", "\xa0", "\0", "😀"]
    texts = {"".join(chars) for chars in itertools.product(alphabet, repeat=3)} | {
        None,
        "null",
        "x" * 300_000,
    }
    rows = [(text, 0.1 + n * 1e15, text) for n, text in enumerate(texts)]
    df = literal_table(spark, rows, "first string, number double, last string")
    write_csv(df, str(tmp_path / "csv"))
    assert_rows(read_csv(spark, str(tmp_path / "csv"), df.schema), rows)


def test_export_overwrites_previous_output_and_is_readable_by_other_tools(
    spark, awkward_dir, tmp_path
):
    expected = run_sql(awkward_dir, deliveries_sql.EXPORT_LISTINGS_CSV).fetchall()
    deliveries.run_export(spark, awkward_dir, str(tmp_path))
    assert_rows(deliveries.run_export(spark, awkward_dir, str(tmp_path)), expected)
    csv_glob = published(spark, str(tmp_path)).path_of("listings/*.csv")
    assert sorted(
        run_sql(awkward_dir, f"""FROM read_csv('{csv_glob}', escape='"')""").fetchall()
    ) == sorted(expected)


def _shuffled_batches(spark, data_dir, seed):
    """Split listings by scrape date and row ID, and return the batches in random order with one duplicated."""
    df = read_clean_table(spark, data_dir, "listings")
    splits = itertools.product(["= 3", "!= 3"], [0, 1])
    batches = [
        df.filter(f"month(date_scraped) {condition} AND abs(row_id) % 2 = {parity}")
        for condition, parity in splits
    ]
    random.Random(seed).shuffle(batches)
    return [*batches, batches[1]]


@pytest.mark.parametrize("seed", [0, 1])
def test_latest_snapshots_do_not_depend_on_batch_order(
    spark, awkward_dir, tmp_path, seed
):
    snapshots = deliveries.LatestSnapshots(spark, str(tmp_path))
    for batch in _shuffled_batches(spark, awkward_dir, seed):
        snapshots.deliver(batch)
    assert_rows(
        snapshots.read(),
        run_sql(awkward_dir, deliveries_sql.REPLACE_LATEST_SNAPSHOTS).fetchall(),
    )


def test_latest_snapshots_without_adaptive_execution(spark, awkward_dir):
    expected = run_sql(awkward_dir, deliveries_sql.REPLACE_LATEST_SNAPSHOTS).fetchall()
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows(deliveries.replace_latest_snapshots(spark, awkward_dir), expected)


def test_snapshot_update_writes_only_changed_sources(spark, awkward_dir, tmp_path):
    listings_df = read_clean_table(spark, awkward_dir, "listings")
    snapshots = deliveries.LatestSnapshots(spark, str(tmp_path))
    snapshots.deliver(listings_df.filter("date_scraped = '2026-01-08'"))
    snapshots.deliver(listings_df.filter("source = 'a' OR date_scraped = '2026-01-01'"))
    assert_rows(
        published(spark, str(tmp_path)).load("rows").select("source").distinct(),
        [("a",)],
    )


def test_upsert_handles_out_of_order_batches_and_failed_commit(
    spark, awkward_dir, tmp_path
):
    target = deliveries.CurrentListings(spark, str(tmp_path))
    first_batch, *remaining_batches = _shuffled_batches(spark, awkward_dir, seed=0)
    target.merge(first_batch)
    rows_before_failure = target.table.read().collect()
    with stop_before_commit("current"):
        target.merge(remaining_batches[0])
    assert_rows(target.table.read(), rows_before_failure)

    for batch in remaining_batches:
        target.merge(batch)
    assert_rows(
        target.table.read(),
        run_sql(awkward_dir, deliveries_sql.UPSERT_CURRENT_LISTINGS).fetchall(),
    )
    null_url_ids = [
        (row.row_id,)
        for row in read_rows(awkward_dir, "listings")
        if row.listing_url is None
    ]
    assert_rows(target.quarantine.read().select("row_id"), null_url_ids)


def test_incremental_batch_does_not_scan_stored_listings(spark, awkward_dir, tmp_path):
    target = deliveries.CurrentListings(spark, str(tmp_path / "current"))
    snapshots = deliveries.LatestSnapshots(spark, str(tmp_path / "latest"))
    listings_df = read_clean_table(spark, awkward_dir, "listings")
    for apply_batch in (target.merge, snapshots.deliver):
        apply_batch(listings_df.filter("row_id % 10 != 0"))
        with unreadable(tmp_path, "**/rows/*.parquet"):
            apply_batch(listings_df.filter("row_id % 10 = 0"))
    assert_rows(
        target.table.read(),
        run_sql(awkward_dir, deliveries_sql.UPSERT_CURRENT_LISTINGS).fetchall(),
    )
    assert_rows(
        snapshots.read(),
        run_sql(awkward_dir, deliveries_sql.REPLACE_LATEST_SNAPSHOTS).fetchall(),
    )


def test_superseded_snapshots_are_not_scanned(spark, awkward_dir, tmp_path):
    listings_df = read_clean_table(spark, awkward_dir, "listings").filter(
        "source = 'a'"
    )
    snapshots = deliveries.LatestSnapshots(spark, str(tmp_path))
    snapshots.deliver(listings_df.filter("date_scraped = '2026-01-08'"))
    snapshots.deliver(listings_df)
    assert {path.split("/")[-3] for path in snapshots.read().inputFiles()} == {
        "v000002"
    }
