"""Tests that appends evaluate their input once and read only the files they need. All rows are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from rentlens.plans.archiving import ListingArchive
from rentlens.sources.stored_tables import IdempotentAppendTable
from rentlens.sources.tables import literal_table
from tests.support import assert_rows, unreadable

MONDAY = date(2026, 2, 2)
TUESDAY = date(2026, 2, 3)


def _make_listings(spark, *rows):
    return literal_table(spark, rows, "date_scraped date, row_id bigint")


def test_append_evaluates_input_once(spark, tmp_path):
    call_counter = spark.sparkContext.accumulator(0)

    def get_file_name(row_id):
        call_counter.add(1)
        return f"{row_id % 2}.csv"

    table = IdempotentAppendTable(
        spark, str(tmp_path), "file string, id bigint", ["file", "id"], tracked=["id"]
    )
    table.append(
        spark.range(10).withColumn(
            "file", F.udf(get_file_name, "string", useArrow=False)("id")
        )
    )
    assert call_counter.value == 10
    assert_rows(table.ledger(), [("0.csv", 8, 1), ("1.csv", 9, 1)])


def test_appending_late_rows_reads_only_their_date_partition(spark, tmp_path):
    archive = ListingArchive(spark, str(tmp_path))
    archive.add_rows(_make_listings(spark, (MONDAY, 1), (TUESDAY, 2)))
    with unreadable(
        tmp_path, f"listings.parquet/v*/rows/date_scraped={MONDAY}/*.parquet"
    ):
        archive.add_rows(_make_listings(spark, (TUESDAY, 2), (TUESDAY, 3)))
    assert_rows(
        archive.listings.read().select("date_scraped", "given_id"),
        [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3)],
    )


def test_compaction_handles_null_keys_duplicate_ids_and_empty_batches(spark, tmp_path):
    archive = ListingArchive(spark, str(tmp_path))
    keyed_rows = [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 1)]
    null_key_rows = [(None, 2), (MONDAY, None)]
    archive.listings.compact()
    archive.add_rows(_make_listings(spark, *keyed_rows, *null_key_rows))
    archive.add_rows(_make_listings(spark))
    archive.add_rows(_make_listings(spark, *keyed_rows, *null_key_rows))
    archive.listings.compact()

    stored_df = archive.listings.read()
    assert_rows(
        stored_df.select("date_scraped", "given_id"), keyed_rows + null_key_rows * 2
    )
    assert stored_df.select("row_id").distinct().count() == 7
    ledger_df = spark.read.parquet(f"{tmp_path}/listings.parquet/v000005-base/groups")
    totals_df = stored_df.groupBy("run_id", "file_name", "date_scraped").agg(
        F.count("*"), F.max("row_id"), F.lit(5)
    )
    assert_rows(ledger_df, totals_df.collect())


def test_append_is_idempotent_for_dates_after_year_9999(spark, tmp_path):
    archive = ListingArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.add_rows(
            spark.sql("SELECT make_date(10000, 1, 1) AS date_scraped, 1L AS row_id")
        )
    assert archive.listings.read().count() == 1
