"""Versioned job output with atomic commits.

Each run writes a new numbered version under the output directory and commits it with a single marker file. Readers use
the latest committed version, so a rerun atomically replaces earlier output and a failed run has no visible effect::

    report/v000001/...            superseded
    report/v000002/...            uncommitted; never read
    report/v000003/...            current
    report/_committed/v000001
    report/_committed/v000003

Nothing is renamed or deleted, which suits object stores and lets in-flight reads finish. Each directory supports only
one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from rentlens.sources.csv_files import read_csv, write_csv
from rentlens.sources.files import Folder

log = logging.getLogger(__name__)

# Labels for full snapshots that need no earlier version: BASE compacts earlier versions, NEW_BASE replaces them.
BASE, NEW_BASE = "base", "new-base"

# Required for Spark to read partitions from multiple versions as one table.
ACROSS_VERSIONS = {"ignoreInvalidPartitionPaths": True}

_COMMITS = "_committed"
_LAYOUT = "_layout.json"
_VERSION_NAME = re.compile(r"v(?P<number>[0-9]+)(?:-(?P<label>.+))?")


def version_number(name: str) -> int:
    """Parse the sequence number from a version name."""
    return int(_VERSION_NAME.fullmatch(name)["number"])


def version_label(name: str) -> str | None:
    """Parse the optional label from a version name."""
    return _VERSION_NAME.fullmatch(name)["label"]


class Version(Folder):
    """A directory containing the tables and reports of one run."""

    @property
    def name(self) -> str:
        """The name of the version directory."""
        return self.path.rpartition("/")[2]

    def save(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        rows.write.parquet(self.path_of(table), partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(self.path_of(table))

    def save_csv(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a CSV table and return a DataFrame backed by the written files."""
        write_csv(rows, self.path_of(table))
        return read_csv(self.spark, self.path_of(table), rows.schema)

    def load(self, table: str) -> DataFrame:
        """Read one of the version's Parquet tables."""
        return self.spark.read.parquet(self.require(table))

    def require(self, name: str) -> str:
        """Return the path of a required file or directory, raising ``FileNotFoundError`` if it is missing."""
        if not self.has(name):
            raise FileNotFoundError(f"{name} is missing from {self.path}")
        return self.path_of(name)

    def report(self, title: str, metrics: dict) -> None:
        """Log summary metrics and write them to ``<title>.json``."""
        log.info("%s: %s", title, metrics)
        self.write_json(f"{title}.json", metrics)


class OutputFolder(Folder):
    """A versioned output directory."""

    def committed(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        return sorted(
            filter(_VERSION_NAME.fullmatch, self.names(_COMMITS)), key=version_number
        )

    def since_base(self) -> list[str]:
        """Return the committed versions that make up an incremental table: the latest base and all later ones."""
        versions = self.committed()
        return versions[
            max(
                (
                    i
                    for i, name in enumerate(versions)
                    if version_label(name) in (BASE, NEW_BASE)
                ),
                default=0,
            ) :
        ]

    def has_versions(self) -> bool:
        """Return whether any version has been started, committed or not."""
        return self.is_folder() and self.has(_COMMITS)

    def rows_pattern(self, versions: Sequence[str]) -> str:
        """Return a glob matching the data of only the given versions of an incremental table."""
        return self.path_of(f"{{{','.join(versions or [_COMMITS])}}}/rows")

    def partition_column(self, requested_col: str | None = None) -> str | None:
        """Return an incremental table's partition column, first persisting ``requested_col`` if the table is new."""
        if requested_col and not self.has(_LAYOUT) and not self.committed():
            self.write_json(_LAYOUT, {"partition_by": requested_col})
        return self.read_json(_LAYOUT)["partition_by"] if self.has(_LAYOUT) else None

    def current(self) -> Version:
        """Return the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"no finished output in {self.path}")
        return Version(self.spark, self.path_of(versions[-1]))

    def is_current(self, label: str) -> bool:
        """Return whether the latest committed version has the given label."""
        return [version_label(name) for name in self.committed()[-1:]] == [label]

    @contextmanager
    def new_version(self, label: str | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an exception."""
        next_number = 1 + max(
            map(version_number, filter(_VERSION_NAME.fullmatch, self.names())),
            default=0,
        )
        name = f"v{next_number:06d}-{label}" if label else f"v{next_number:06d}"
        self.create(_COMMITS)
        yield Version(self.spark, self.path_of(name))
        self.write_json(
            f"{_COMMITS}/{name}", {"application": self.spark.sparkContext.applicationId}
        )
        log.info("published %s", self.path_of(name))


def publish(
    spark: SparkSession, output_dir: str, label: str | None = None
) -> AbstractContextManager[Version]:
    """Return a context manager for writing a version that supersedes the previous output in ``output_dir``."""
    return OutputFolder(spark, output_dir).new_version(label)


def published(spark: SparkSession, output_dir: str) -> Version:
    """Return the latest committed version in ``output_dir``."""
    return OutputFolder(spark, output_dir).current()
