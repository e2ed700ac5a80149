"""Load listings from stored search pages, via CSV deliveries, into the archive used for analysis and training."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.cleaning import nullify_non_finite
from rentlens.operators.selection import first_per_key
from rentlens.plans.collection import RUN_SNAPSHOT_SCHEMA, run_collection
from rentlens.plans.deliveries import SnapshotIngestor, read_delivered_lines
from rentlens.runtime import run_concurrently, create_scratch_folder, stage
from rentlens.sources.csv_records import LINE_KEY
from rentlens.sources.files import Folder
from rentlens.sources.snapshot_lines import (
    ANY_NUMBER_PATTERN,
    Layout,
    read_snapshot_folder,
)
from rentlens.sources.stored_tables import AppendTable, IdempotentAppendTable
from rentlens.sources.tables import (
    SCHEMAS,
    SNAPSHOT_COLUMNS,
    validate_table_schemas,
    literal_table,
    read_clean_table,
    read_table,
)

# URLs are unique within a run, so this key identifies a collected listing regardless of its source file.
_COLLECTED_KEY = ("run_id", "listing_url")
_COLLECTED_LAYOUT = Layout(RUN_SNAPSHOT_SCHEMA, _COLLECTED_KEY, ANY_NUMBER_PATTERN)
_ROW_KEY = ("date_scraped", "given_id")
_STORAGE = {
    "tracked": ["row_id"],
    "listed": ["run_id", "file_name", "date_scraped"],
    "partition_by": "date_scraped",
}
_LOOKUPS = ("cantons", "gdp_figures")


class ListingArchive:
    """A data directory with an incrementally loaded ``listings`` table and a ``quarantine`` for rejected lines.

    A listing comes from a crawl run, a line of a file, or a row of another table identified by ``given_id``. This
    lineage is stored with each row to make loads idempotent. Each delivery is one commit, partitioned by scrape date.
    """

    SCHEMA = f"{SCHEMAS['listings']}, run_id bigint, file_name string, line_no int, line_hash bigint, given_id bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        open_table = partial(
            IdempotentAppendTable,
            spark,
            f"{folder}/listings.parquet",
            self.SCHEMA,
            **_STORAGE,
        )
        self.listings = open_table(_COLLECTED_KEY)
        self._by_given_id = open_table(_ROW_KEY)
        self._intake = SnapshotIngestor(spark, folder, records=open_table(LINE_KEY))
        self.quarantine = self._intake.quarantine

    def start_from(self, data_dir: str) -> None:
        """Seed a new archive with the listings, cantons and GDP figures in ``data_dir``, skipping missing tables."""
        source_folder = Folder(self._spark, data_dir)
        for name in _LOOKUPS:
            table = AppendTable(
                self._spark, f"{self._folder}/{name}.parquet", SCHEMAS[name]
            )
            if source_folder.has(f"{name}.parquet") and not table.exists():
                table.append(read_table(self._spark, data_dir, name))
        if source_folder.has("listings.parquet") and not self.listings.exists():
            validate_table_schemas(self._spark, data_dir, "listings")
            initial_listings = read_clean_table(self._spark, data_dir, "listings")
            self.listings.append(
                self._completed(
                    initial_listings.withColumn("given_id", F.col("row_id"))
                )
            )

    def load(self, csv_folder: str) -> None:
        """Append collected listings from a CSV directory with new row IDs, skipping those already stored."""
        lines = stage(read_snapshot_folder(self._spark, csv_folder, _COLLECTED_LAYOUT))
        self.quarantine.append_new(lines.filter(F.isnotnull("reject_reason")))
        accepted = lines.filter(F.isnull("reject_reason")).drop("line", "reject_reason")
        deduplicated = first_per_key(accepted, _COLLECTED_KEY, LINE_KEY).drop(*LINE_KEY)
        new_listings = deduplicated.join(
            self.listings.delivered_before(accepted), list(_COLLECTED_KEY), "left_anti"
        )
        self.listings.append(
            self._admitted(new_listings.sortWithinPartitions(*_COLLECTED_KEY))
        )

    def add_lines(self, parsed_lines: DataFrame) -> None:
        """Append the accepted lines of delivered files with new row IDs; see :meth:`SnapshotIngestor.load`."""
        self._intake.load(parsed_lines, self._admitted)

    def add_rows(self, listings: DataFrame) -> None:
        """Append rows from a ``listings`` table, skipping (scrape date, row ID) pairs that are already loaded.

        The input is not materialized and is scanned twice: once for its dates and once for the write. Stage it first
        if it comes from a shuffle or random sampling.
        """
        self._by_given_id.append_new(
            self._admitted(listings.withColumnRenamed("row_id", "given_id"))
        )

    def month(self, year: int, month: int) -> DataFrame:
        """Return the listings scraped in the given month. Partition pruning skips the files of other months."""
        first_day = F.lit(date(year, month, 1))
        return self.listings.read().filter(
            F.col("date_scraped").between(first_day, F.last_day(first_day))
        )

    def _admitted(self, records: DataFrame) -> DataFrame:
        """Normalize records and assign new row IDs. Row order must be deterministic so retries assign the same IDs."""
        max_row_id = self.listings.ledger().agg(F.max("row_id")).first()[0] or 0
        row_id = F.monotonically_increasing_id() + max_row_id + 1
        loaded_at = F.coalesce("loaded_at", F.localtimestamp())
        return nullify_non_finite(self._completed(records)).withColumns(
            {"row_id": row_id, "loaded_at": loaded_at}
        )

    def _completed(self, records: DataFrame) -> DataFrame:
        empty_df = literal_table(self._spark, [], self.SCHEMA)
        return empty_df.unionByName(records, allowMissingColumns=True).select(
            *empty_df.columns
        )


def run_archiving(
    spark: SparkSession, data_dir: str, delivery_dir: str, archive_dir: str
) -> DataFrame:
    """Extract listings from the stored pages, publish them as CSV, append them to the archive and return the archive.

    ``archive_dir`` is itself a data directory, seeded from the tables in ``data_dir``. Redelivering a run adds no rows,
    so the job is safe to rerun after an interruption.
    """
    archive = ListingArchive(spark, archive_dir)
    steps = {
        "start": lambda: archive.start_from(data_dir),
        "files": lambda: run_collection(spark, data_dir, delivery_dir),
    }
    archive.load(run_concurrently(spark, steps)["files"].path_of("listings"))
    return archive.listings.read()


def run_delivery(spark: SparkSession, delivery_dir: str, archive_dir: str) -> None:
    """Commit a directory of snapshot CSV files to an archive and quarantine the rejected lines.

    ``delivery_dir`` may contain the ``snapshot_lines`` table instead. Redelivering a file adds no rows.
    """
    ListingArchive(spark, archive_dir).add_lines(
        read_delivered_lines(spark, delivery_dir)
    )


def run_compaction(spark: SparkSession, archive_dir: str) -> None:
    """Compact an archive's listings into fewer files per scrape date. Streaming readers are not affected."""
    ListingArchive(spark, archive_dir).listings.compact()


def archive_collected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after appending every run's collected listings; see :func:`run_archiving`."""
    folder = create_scratch_folder(spark, "archiving")
    archive = run_archiving(
        spark, data_dir, f"{folder}/deliveries", f"{folder}/archive"
    )
    return archive.select("run_id", *SNAPSHOT_COLUMNS)
