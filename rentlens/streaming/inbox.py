"""Helpers for reading tables as streams and running queries over all available data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from rentlens.operators.arrivals import DEFAULT_NUM_BATCHES, build_arrival_filters
from rentlens.runtime import create_scratch_folder
from rentlens.sources.outputs import OutputFolder
from rentlens.sources.tables import SCHEMAS, validate_table_schemas, read_table
from rentlens.streaming.commits import (
    list_data_versions_after,
    read_versions,
    unread_versions,
)

FILES_PER_BATCH = 1000

# Arrival timestamp column of each streamed table.
_ARRIVAL_COLUMNS = {
    "search_pages": "fetched_at",
    "listings": "loaded_at",
    "rent_requests": "requested_at",
    "holdout_scores": "scored_at",
}

# By default, Spark ignores files over a week older than the latest one it has seen, which could drop backfilled files.
_MAX_FILE_AGE = "36500d"

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files under ``inbox`` with the schema of ``table``, regardless of file age.

    If ``inbox`` is a versioned table, or an archive containing one named ``table``, stream all deliveries committed so
    far. Prefer :func:`follow` in that case, since it does not depend on versions it has already processed.
    """
    reader = _file_source(spark, files_per_batch)
    versioned_table = _find_versioned_table(spark, inbox, table)
    if versioned_table:
        return read_versions(
            reader,
            versioned_table,
            list_data_versions_after(versioned_table, 0),
            SCHEMAS[table],
        )
    return reader.schema(SCHEMAS[table]).parquet(inbox, recursiveFileLookup=True)


@contextmanager
def follow(
    spark: SparkSession,
    inbox: str,
    table: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    schema: str | None = None,
) -> Iterator[DataFrame]:
    """Yield a stream like :func:`read_inbox`, for a block that processes all available data into ``output_dir``.

    For a versioned table, the stream contains only the rows committed since the last successful run.
    """
    reader = _file_source(spark, files_per_batch)
    versioned_table = _find_versioned_table(spark, inbox, table)
    if versioned_table:
        with unread_versions(versioned_table, output_dir) as versions:
            yield read_versions(
                reader, versioned_table, versions, schema or SCHEMAS[table]
            )
    else:
        yield reader.schema(schema or SCHEMAS[table]).parquet(
            inbox, recursiveFileLookup=True
        )


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = ("*",),
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the selected columns of a stored table in micro-batches to backfill a streaming job.

    Files are streamed in place, except that a single-file table is first partitioned by arrival period.
    """
    validate_table_schemas(spark, data_dir, table)
    df = read_table(spark, data_dir, table)
    inbox = f"{data_dir}/{table}.parquet"
    n_files = len(df.inputFiles())
    if n_files < 2:
        inbox = f"{create_scratch_folder(spark, 'replay')}/{table}"
        arrival_filters = build_arrival_filters(df, _ARRIVAL_COLUMNS[table], batches)
        period = F.coalesce(
            *(
                F.when(condition, index)
                for index, condition in enumerate(arrival_filters)
            )
        )
        df.select(*columns, period.alias("period")).write.partitionBy("period").parquet(
            inbox
        )
        n_files = len(spark.read.schema(SCHEMAS[table]).parquet(inbox).inputFiles())
    files_per_batch = max(1, math.ceil(n_files / batches))
    if source := _find_versioned_table(spark, inbox, table):
        stream = read_versions(
            _file_source(spark, files_per_batch),
            source,
            source.since_base(),
            SCHEMAS[table],
        )
    else:
        stream = read_inbox(spark, inbox, table, files_per_batch)
    return stream.select(*columns)


def _file_source(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def _find_versioned_table(
    spark: SparkSession, folder: str, table: str
) -> OutputFolder | None:
    """Return the first versioned table among an archive's table, a load's records and ``folder`` itself, or None."""
    candidates = (
        OutputFolder(spark, path)
        for path in (f"{folder}/{table}.parquet", f"{folder}/records", folder)
    )
    return next(filter(OutputFolder.has_versions, candidates), None)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, assuming rows with the same key are identical. The state never expires.

    Spark's streaming deduplication shuffles every duplicate of a key to the same task. To limit skew, each Arrow batch
    is deduplicated first, so even a hot key covering a third of all rows reaches its task only a few times.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def catch_up(writer: DataStreamWriter, output_dir: str) -> None:
    """Resume from the checkpoint under ``output_dir``, process all available data in micro-batches, then stop."""
    query = (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started inside the block, so state can exceed the executor heap."""
    previous_conf = {key: spark.conf.get(key, None) for key in _ROCKSDB_STATE_CONFIG}
    for key, value in _ROCKSDB_STATE_CONFIG.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
