"""Tests that collected listings are processed without redundant scans. All rows and files are synthetic."""

import pytest

from rentlens.operators.profiling import missing_counts, compute_value_counts
from rentlens.plans import archiving, collection
from rentlens.runtime import stage
from rentlens.sources import outputs
from rentlens.sources.csv_files import read_csv
from rentlens.sources.tables import literal_table
from tests.awkward import HEADER
from tests.support import assert_rows, with_read_counter


def test_audit_and_empty_runs_are_computed_in_one_scan(
    spark, awkward_dir, tmp_path, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        outputs,
        "read_csv",
        lambda *args: with_read_counter(read_csv(*args), read_counter),
    )
    output = collection.run_collection(spark, awkward_dir, str(tmp_path))
    assert (
        read_counter.value
        == output.read_json("audit.json")["rows"]
        == collection.read_collected_listings(output).count()
        > 0
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, "AA", ""),
            (1, "AA", ""),
            (2, None, None),
            (None, "BB", None),
            (None,) * 3,
        ],
    ],
)
def test_missing_counts_handles_null_keys_duplicates_and_empty_input(spark, rows):
    df = literal_table(spark, rows, "run_id bigint, canton string, text string")
    null_counts = {
        name: sum(row[index] is None for row in rows)
        for index, name in enumerate(df.columns)
    }
    expected = {"rows": len(rows), "missing": null_counts}
    assert missing_counts(df) == expected
    expected["distinct_canton"] = len({canton for _, canton, _ in rows} - {None})
    assert missing_counts(df, ["canton"]) == expected
    assert (
        missing_counts(df, ["canton"], compute_value_counts(df, ["run_id", "canton"]))
        == expected
    )


def test_staged_lines_are_scanned_once_per_target_table(spark, tmp_path, monkeypatch):
    read_counter = spark.sparkContext.accumulator(0)
    archive = archiving.ListingArchive(spark, f"{tmp_path}/archive")
    monkeypatch.setattr(
        archiving, "stage", lambda df: with_read_counter(stage(df), read_counter)
    )
    lines = [
        "1,AA,2026-02-03,7,,,,/a,site",
        "1,AA,2026-02-03,8,,,,/a,site",
        "2,,,,,,,/a,",
        ",AA,2026-02-03,9,,,,/b,",
    ]
    (tmp_path / "s.csv").write_text("\n".join([f"run_id,{HEADER}", *lines]))
    archive.load(str(tmp_path))
    assert read_counter.value == 2 * len(lines)

    archive.load(str(tmp_path))
    assert_rows(
        archive.listings.read().select("run_id", "price_chf"), [(1, 7.0), (2, None)]
    )
    assert archive.listings.read().select("row_id").distinct().count() == 2
    assert_rows(
        archive.quarantine.read().select("line_no", "reject_reason"), [(5, "missing")]
    )
