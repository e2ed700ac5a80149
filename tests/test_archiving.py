"""Tests for loading listings from stored pages into the archive. The delivered files are synthetic."""

from rentlens.plans import archiving, market, model_data
from rentlens.sources.tables import SNAPSHOT_COLUMNS, read_table
from rentlens.streaming import monitors
from tests import brute_force
from tests.awkward import HEADER
from tests.support import assert_rows, stop_before_commit, read_rows, unreadable


def _expected_archive_rows(data_dir):
    existing = [
        (None, *map(vars(row).get, SNAPSHOT_COLUMNS))
        for row in read_rows(data_dir, "listings")
    ]
    collected = [
        [None if value == "" else value for value in row]
        for row in brute_force.Crawl(data_dir).snapshots()
    ]
    return [brute_force.nullify_non_finite(row) for row in existing + collected]


def test_archives_all_collected_listings(spark, data_dir):
    assert_rows(
        archiving.archive_collected_listings(spark, data_dir),
        _expected_archive_rows(data_dir),
    )


def test_archiving_is_idempotent_and_output_is_usable_as_data_dir(
    spark, awkward_dir, tmp_path
):
    output_dirs = (str(tmp_path / "deliveries"), str(tmp_path / "archive"))
    expected = _expected_archive_rows(awkward_dir)
    with stop_before_commit("listings.parquet", skip=1):
        archiving.run_archiving(spark, awkward_dir, *output_dirs)
    for _ in range(2):
        assert_rows(
            archiving.run_archiving(spark, awkward_dir, *output_dirs).select(
                "run_id", *SNAPSHOT_COLUMNS
            ),
            expected,
        )

    archive_dir = output_dirs[1]
    assert archiving.ListingArchive(spark, archive_dir).quarantine.read().isEmpty()
    row_ids = [
        row.row_id for row in read_table(spark, archive_dir, "listings").collect()
    ]
    assert len(set(row_ids)) == len(row_ids) == len(expected)
    assert (
        market.canton_tier_summary(spark, archive_dir).count()
        >= market.canton_tier_summary(spark, awkward_dir).count()
    )
    count_before, count_after = (
        model_data.build_model_input(spark, folder).count()
        for folder in (awkward_dir, archive_dir)
    )
    assert count_after > count_before
    assert sum(
        row.n_listings
        for row in monitors.stream_daily_canton_rents(spark, archive_dir).collect()
    ) == len(expected)


def test_load_handles_reused_file_names_large_numbers_and_malformed_records(
    spark, tmp_path
):
    archive = archiving.ListingArchive(spark, str(tmp_path / "archive"))

    def load_csv(*lines):
        (tmp_path / "s.csv").write_text("\n".join(lines))
        archive.load(str(tmp_path))

    load_csv(
        f"run_id,{HEADER}",
        '1,AA,2026-02-03,1.5E19,Infinity,," a\nb ",/a,""',
        "x,AA,2026-02-03,1,,,,/b,site",
    )
    with unreadable(tmp_path, "archive/listings.parquet/v*/rows/*/*.parquet"):
        load_csv(f"{HEADER},run_id", "AA,2026-02-03,7,,,,/a,site,2")
    load_csv(HEADER, "AA,2026-02-03,8,,,,/c,site")
    stored_df = archive.listings.read().select(
        "run_id", "price_chf", "living_area_m2", "location_text", "source"
    )
    assert_rows(
        stored_df, [(1, 1.5e19, None, " a\nb ", None), (2, 7.0, None, None, "site")]
    )
    assert_rows(
        archive.quarantine.read().select("line_no", "reject_reason"),
        [(4, "number"), (2, "header")],
    )
