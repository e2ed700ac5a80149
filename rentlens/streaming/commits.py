"""A streaming source for versioned tables that uses committed version numbers as offsets.

Only the ``rows`` of committed deliveries are streamed; ledgers, incomplete writes and compacted copies are skipped.
Spark's file source provides column pruning and prevents duplicates after an interrupted run. The offset determines
which versions a run reads, so only new versions are listed and those already processed can be deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rentlens.sources.outputs import (
    ACROSS_VERSIONS,
    BASE,
    NEW_BASE,
    OutputFolder,
    version_label,
    version_number,
)

_OFFSET_FILE = "offset.json"


def list_data_versions_after(table: OutputFolder, offset: int) -> list[str]:
    """List the committed versions after ``offset`` that added rows. With offset 0, they cover the whole table."""
    versions = [name for name in table.committed() if version_number(name) > offset]
    initial = [] if offset else versions[:1]
    if any(version_label(name) == NEW_BASE for name in versions if name not in initial):
        raise ValueError(
            f"{table.path} was overwritten; follow it into a new output folder"
        )
    return [name for name in versions if name in initial or version_label(name) != BASE]


@contextmanager
def unread_versions(table: OutputFolder, output_dir: str) -> Iterator[Sequence[str]]:
    """Yield the pending versions for the stream writing to ``output_dir``, and mark them as read on success.

    A new stream starts from the latest base. Pending versions are checkpointed before they are read, so a restarted
    stream gets the same versions again, even if the table has since been compacted.
    """
    offsets = OutputFolder(table.spark, f"{output_dir}/offsets")
    state = (
        offsets.current().read_json(_OFFSET_FILE)
        if offsets.committed()
        else {"offset": 0, "unread": []}
    )
    new_versions = (
        list_data_versions_after(table, state["offset"])
        if state["offset"]
        else table.since_base()
    )
    offset = max(map(version_number, new_versions), default=state["offset"])
    unread = [*state["unread"], *new_versions]

    def write_checkpoint(versions: Sequence[str]) -> None:
        with offsets.new_version() as entry:
            entry.write_json(_OFFSET_FILE, {"offset": offset, "unread": versions})

    if new_versions:
        write_checkpoint(unread)
    yield unread
    if unread:
        write_checkpoint([])


def read_versions(
    reader: DataStreamReader, table: OutputFolder, versions: Sequence[str], schema: str
) -> DataFrame:
    """Read the given committed versions as a streaming DataFrame."""
    if missing := [name for name in versions if not table.has(f"{name}/rows")]:
        raise FileNotFoundError(
            f"{', '.join(missing)} of {table.path} went missing before the stream had read them"
        )
    # Spark puts a partition column last in each batch, and matches a batch's columns to the stream's by position.
    declared_schema = StructType.fromDDL(schema)
    partition_column = table.partition_column()
    read_schema = StructType(
        sorted(declared_schema, key=lambda field: field.name == partition_column)
    )
    reader = reader.schema(read_schema).options(basePath=table.path, **ACROSS_VERSIONS)
    return reader.parquet(table.rows_pattern(versions)).select(*declared_schema.names)
