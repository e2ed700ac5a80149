"""Archive ingestion and export, and the derived tables updated on each delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.arrivals import DEFAULT_NUM_BATCHES, build_arrival_filters
from rentlens.operators.cleaning import nullify_empty_strings, nullify_non_finite
from rentlens.operators.joins import join_groups
from rentlens.operators.snapshots import (
    SNAPSHOT_KEY,
    as_current_rows,
    merge_current_rows,
)
from rentlens.runtime import measure, run_concurrently, create_scratch_folder, stage
from rentlens.sources.csv_records import LINE_KEY
from rentlens.sources.files import Folder
from rentlens.sources.outputs import publish
from rentlens.sources.snapshot_lines import (
    ANY_NUMBER_PATTERN,
    Layout,
    parse_snapshot_lines,
    read_snapshot_folder,
    get_record_lines,
)
from rentlens.sources.stored_tables import (
    BucketedTable,
    IdempotentAppendTable,
    GroupedTable,
    KeyedTable,
)
from rentlens.sources.tables import (
    SCHEMAS,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
    validate_table_schemas,
    read_clean_table,
    read_table,
)

_LINE_SCHEMA = "file_name string, line_no int"


def get_line_quarantine_table(
    spark: SparkSession, folder: str
) -> IdempotentAppendTable:
    """Return a job's quarantine table, which holds each rejected line's file name, number, text and reject reason."""
    schema = f"{_LINE_SCHEMA}, line string, reject_reason string"
    return IdempotentAppendTable(
        spark, f"{folder}/quarantine", schema, [*LINE_KEY, "line"]
    )


class SnapshotIngestor:
    """Loads records from delivered CSV files and quarantines rejected lines.

    Records are written to ``records`` if given, otherwise to a table in ``folder`` with the columns of ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str = SNAPSHOT_SCHEMA,
        records: IdempotentAppendTable | None = None,
    ) -> None:
        stored_schema = f"{_LINE_SCHEMA}, {schema}, line_hash bigint"
        self.records = records or IdempotentAppendTable(
            spark, f"{folder}/records", stored_schema, LINE_KEY
        )
        self.quarantine = get_line_quarantine_table(spark, folder)

    def start_from(self, archive: DataFrame) -> None:
        """Seed a new table from an existing archive, whose rows have no source file."""
        if not self.records.exists():
            self.records.append(
                self.records.read().unionByName(archive, allowMissingColumns=True)
            )

    def load(
        self,
        parsed_lines: DataFrame,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append the accepted lines that are not yet stored, applying ``prepare`` first if given.

        Reloading a file adds only its missing lines, so partial loads can be resumed. A line whose text differs from
        the stored line with the same file name and line number is quarantined as a 'conflict'.
        """
        lines = stage(parsed_lines.withColumn("line_hash", F.xxhash64("line")))
        existing = self.records.delivered_before(lines).select(
            *LINE_KEY, F.col("line_hash").alias("held_hash")
        )
        if not existing.isEmpty():
            new_or_changed = lines.join(existing, LINE_KEY, "left").filter(
                ~F.equal_null("line_hash", "held_hash")
            )
            reason = F.coalesce(
                "reject_reason", F.when(F.isnotnull("held_hash"), "conflict")
            )
            lines = stage(new_or_changed.withColumn("reject_reason", reason))
        accepted = lines.filter(F.isnull("reject_reason"))
        steps = {
            "records": lambda: self.records.append(
                prepare(accepted) if prepare else accepted
            ),
            "quarantine": lambda: self.quarantine.append_new(
                lines.filter(F.isnotnull("reject_reason"))
            ),
        }
        run_concurrently(lines.sparkSession, steps)


class LatestSnapshots:
    """The published table of each source's latest snapshot."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = GroupedTable(
            spark, folder, f"row_id bigint, {SNAPSHOT_SCHEMA}", *SNAPSHOT_KEY
        )

    def deliver(self, listings: DataFrame) -> None:
        """Replace a source's snapshot with a newer one, or append late-arriving rows. Older snapshots are ignored."""
        existing = self._table.editions().withColumnRenamed("date_scraped", "held_date")
        incoming = listings.groupBy("source").agg(
            F.max("date_scraped").alias("date_scraped")
        )
        is_current = F.isnull("held_date") | (
            F.col("date_scraped") >= F.col("held_date")
        )
        changed = measure(
            join_groups(incoming, existing, ["source"])
            .filter(is_current)
            .select(*SNAPSHOT_KEY)
        )
        if changed.n_rows:
            self._table.replace(
                changed.frame,
                listings.join(changed.join_side(), SNAPSHOT_KEY, "left_semi"),
            )

    def read(self) -> DataFrame:
        """Read the current table, deduplicating redelivered rows."""
        return self._table.read().distinct()


class CurrentListings:
    """A table of the latest row per listing URL, with a quarantine for rows whose URL is null."""

    SCHEMA = (
        "listing_url string, row_id bigint, canton string, price_chf double, living_area_m2 double, rooms double, "
        "location_text string, source string, first_seen date, last_seen date"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = BucketedTable(
            spark, f"{folder}/current", self.SCHEMA, ["listing_url"], merge_current_rows
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", SCHEMAS["listings"], ["row_id"]
        )

    def merge(self, listings: DataFrame) -> None:
        """Upsert a batch into the table without reading existing rows. The operation is idempotent."""
        updates = merge_current_rows(
            as_current_rows(listings.filter(F.isnotnull("listing_url")))
        )
        steps = {
            "current": lambda: self.table.upsert(updates),
            "quarantine": lambda: self.quarantine.upsert(
                listings.filter(F.isnull("listing_url"))
            ),
        }
        run_concurrently(listings.sparkSession, steps)


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the ``snapshot_lines`` table in ``folder``, falling back to CSV files if the table is absent."""
    if not Folder(spark, folder).has("snapshot_lines.parquet"):
        return read_snapshot_folder(spark, folder, Layout(number=ANY_NUMBER_PATTERN))
    validate_table_schemas(spark, folder, "snapshot_lines")
    return parse_snapshot_lines(
        get_record_lines(read_table(spark, folder, "snapshot_lines"))
    )


def _read_validated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    validate_table_schemas(spark, data_dir, "listings")
    return read_clean_table(spark, data_dir, "listings")


def run_load(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Load snapshot CSVs into a typed table, quarantine bad lines, and return each stored line's validation result.

    ``data_dir`` contains either the ``snapshot_lines`` table or CSV files.
    """
    ingestor = SnapshotIngestor(spark, output_dir)
    ingestor.load(read_delivered_lines(spark, data_dir))
    results = ingestor.records.read().unionByName(
        ingestor.quarantine.read(), allowMissingColumns=True
    )
    return results.select(*LINE_KEY, "reject_reason", *SNAPSHOT_COLUMNS)


def run_append(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Append the delivered snapshot files to the archive, and return all records with their source ``batch``."""
    ingestor = SnapshotIngestor(spark, output_dir)
    ingestor.start_from(_read_validated_listings(spark, data_dir))
    ingestor.load(read_delivered_lines(spark, data_dir))
    batch = F.ifnull("file_name", F.lit("archive")).alias("batch")
    return nullify_non_finite(ingestor.records.read().select(batch, *SNAPSHOT_COLUMNS))


def run_export(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish the archive as CSV under ``listings`` and read it back. Nulls are written as empty fields."""
    listings = nullify_empty_strings(
        _read_validated_listings(spark, data_dir).select("row_id", *SNAPSHOT_COLUMNS)
    )
    with publish(spark, output_dir) as output:
        return output.save_csv("listings", listings)


def run_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Load the listings into the latest-snapshots table in arrival order, and return the table."""
    listings = _read_validated_listings(spark, data_dir)
    latest = LatestSnapshots(spark, output_dir)
    for batch_filter in build_arrival_filters(listings, "loaded_at", batches):
        latest.deliver(listings.filter(batch_filter))
    return latest.read()


def run_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert the listings into the current-listings table in arrival order, and return the table."""
    listings = _read_validated_listings(spark, data_dir)
    current = CurrentListings(spark, output_dir)
    for batch_filter in build_arrival_filters(listings, "loaded_at", batches):
        current.merge(listings.filter(batch_filter))
    return current.table.read()


def load_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered CSV line with its typed values or reject reason; see :func:`run_load`."""
    return run_load(spark, data_dir, create_scratch_folder(spark, "intake"))


def append_snapshot_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive plus the accepted lines of the new files, including duplicates; see :func:`run_append`."""
    return run_append(spark, data_dir, create_scratch_folder(spark, "archive"))


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after a lossless CSV round trip; see :func:`run_export`."""
    return run_export(spark, data_dir, create_scratch_folder(spark, "export"))


def replace_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's latest snapshot after all deliveries; see :func:`run_latest`."""
    return run_latest(spark, data_dir, create_scratch_folder(spark, "latest"))


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each listing URL, with its first and last seen dates; see :func:`run_upsert`."""
    return run_upsert(spark, data_dir, create_scratch_folder(spark, "current"))
