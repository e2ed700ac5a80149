"""Versioned Parquet tables that are updated incrementally.

Each write commits one version of an output folder containing only the changed rows (a delta), so its cost scales with
the batch and an interrupted write leaves the previous state readable. Versions are merged on read. Once the deltas are
numerous and as large as their base, the table is compacted into a new base, which bounds write amplification.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.joins import join_groups
from rentlens.operators.selection import last_per_key
from rentlens.runtime import broadcast_if_small
from rentlens.sources.outputs import (
    ACROSS_VERSIONS,
    BASE,
    NEW_BASE,
    OutputFolder,
    Version,
    version_label,
    version_number,
)
from rentlens.sources.tables import column_names, literal_table

CHANGES_BETWEEN_CHECKS = 64

_VERSION = "table_version"
_BUCKETS = "buckets.json"
_BUCKET_BYTES = 128 * 1024 * 1024


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.columns = column_names(schema)
        self._spark = spark
        self._schema = f"{schema}, {_VERSION} int"
        self._folder = OutputFolder(spark, path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        raise NotImplementedError

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._folder.committed())

    def compact(self) -> None:
        """Rewrite the table as a single base version that supersedes all earlier versions."""
        self._write(BASE, **self._as_parts(self.read()))

    def _as_parts(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {"rows": rows.select(*self.columns)}

    def _change(self, **parts: DataFrame) -> str:
        version_name = self._write(None, **parts)
        base, *deltas = self._folder.since_base()
        if deltas and len(deltas) % CHANGES_BETWEEN_CHECKS == 0:
            if sum(map(self._folder.size, deltas)) >= self._folder.size(base):
                self.compact()
        return version_name

    def _write(self, label: str | None, **parts: DataFrame) -> str:
        with self._folder.new_version(label) as version:
            for part, rows in parts.items():
                self._save(
                    version,
                    part,
                    rows.withColumn(_VERSION, F.lit(version_number(version.name))),
                )
        return version.name

    def _save(self, version: Version, part: str, rows: DataFrame) -> None:
        rows.write.parquet(version.path_of(part))

    def _scan(self, part: str, versions: Sequence[str]) -> DataFrame:
        if not versions:
            return literal_table(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).options(**ACROSS_VERSIONS)
        return reader.parquet(
            *(self._folder.path_of(f"{v}/{part}") for v in versions)
        ).select(*self.columns, _VERSION)

    def _rows_of(self, groups: DataFrame, versions: Sequence[str]) -> DataFrame:
        """Read rows from only the versions referenced by ``groups``."""
        (version_numbers,) = groups.agg(F.collect_set(_VERSION)).first()
        return self._scan(
            "rows",
            [name for name in versions if version_number(name) in version_numbers],
        )


class AppendTable(_StoredTable):
    """An append-only table.

    Creating the table with ``partition_by`` enables partition pruning for filters on that column. Large partitions are
    written by multiple tasks, and small ones as a single file per version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._partition_by = partition_by

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows atomically and return them as stored."""
        return self._scan("rows", [self._change(**self._as_parts(rows))]).drop(_VERSION)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(NEW_BASE, **self._as_parts(rows))

    def read(self) -> DataFrame:
        return self._scan("rows", self._folder.since_base()).drop(_VERSION)

    def _save(self, version: Version, part: str, rows: DataFrame) -> None:
        if part == "rows" and (
            column := self._folder.partition_column(self._partition_by)
        ):
            rows.hint("rebalance", column).write.parquet(
                version.path_of(part), partitionBy=column
            )
        else:
            super()._save(version, part, rows)


class IdempotentAppendTable(AppendTable):
    """An append-only table that stores each row once, even if it is redelivered.

    The first column in ``keys`` identifies the delivery, such as a file. A ledger lists the deliveries in each version,
    so a new delivery scans no stored rows, and a redelivery scans only the versions that contain it (only its own
    partitions, if the table is partitioned by delivery). The ledger also records the maximum of each ``tracked`` column
    per delivery. It is built from the written files, so the input rows are computed only once.

    For a table with several delivery types, open it with each type's keys and pass all their first keys in ``listed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        tracked: Sequence[str] = (),
        listed: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(keys)
        self._tracked = tracked
        self._listed = listed or keys[:1]

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per delivery and version."""
        return self._scan("groups", self._folder.since_base()).select(
            self.keys[0], *self._tracked, _VERSION
        )

    def delivered_before(self, rows: DataFrame) -> DataFrame:
        """Return the rows already stored for the deliveries in ``rows``."""
        if not self.exists():
            return self.read()
        key = self.keys[0]
        versions = self._folder.since_base()
        entries = self.ledger().join(rows.select(key).distinct(), key, "left_semi")
        if key == self._folder.partition_column():
            return self._partitions_of(entries, versions).select(*self.columns)
        return (
            self._rows_of(entries, versions)
            .join(entries.select(key), key, "left_semi")
            .select(*self.columns)
        )

    def append_new(self, rows: DataFrame) -> None:
        """Append only rows whose key is not already in the table, so reloading is idempotent."""
        self._change(
            **self._as_parts(
                rows.join(self.delivered_before(rows), self.keys, "left_anti")
            )
        )

    def _partitions_of(self, entries: DataFrame, versions: Sequence[str]) -> DataFrame:
        """Like :meth:`_rows_of`, but prune to the partitions of the deliveries in ``entries``."""
        # Cast to string because Python cannot represent every date that Spark can.
        partition_col = F.col(self.keys[0]).cast("string")
        version_numbers, partition_values = entries.agg(
            F.collect_set(_VERSION), F.collect_set(partition_col)
        ).first()
        stored = self._scan(
            "rows",
            [name for name in versions if version_number(name) in version_numbers],
        )
        return stored.filter(partition_col.isin(partition_values))

    def _save(self, version: Version, part: str, rows: DataFrame) -> None:
        """Write the rows, then their ledger. On compaction, build the ledger by aggregating the ones it replaces."""
        super()._save(version, part, rows)
        ledger_paths = [
            self._folder.path_of(f"{name}/groups") for name in self._folder.since_base()
        ]
        if ledger_paths and version_label(version.name) == BASE:
            schema = rows.select(*self._listed, *self._tracked).schema.add("n", "long")
            source = self._spark.read.schema(schema).parquet(*ledger_paths)
            n = F.sum("n")
        else:
            source = self._scan("rows", [version.name])
            n = F.count("*")
        entries = source.groupBy(*self._listed).agg(
            n.alias("n"), *(F.max(name).alias(name) for name in self._tracked)
        )
        super()._save(
            version,
            "groups",
            entries.withColumn(_VERSION, F.lit(version_number(version.name))),
        )


class KeyedTable(_StoredTable):
    """A merge-on-read table with one row per key.

    Upserts read no existing rows. Reads combine the versions of each key with ``merge``, or keep the latest by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._merge = merge or (lambda rows: last_per_key(rows, keys, [_VERSION]))

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys."""
        self._change(**self._as_parts(rows))

    def read(self) -> DataFrame:
        versions = self._folder.since_base()
        rows = self._scan("rows", versions)
        return (self._merge(rows) if len(versions) > 1 else rows).select(*self.columns)


class BucketedTable(KeyedTable):
    """A keyed table whose base version is bucketed and sorted by key. Keys must be non-null.

    Reads shuffle only the deltas and the base rows with matching keys. The rest of the base is not shuffled.
    """

    def read(self) -> DataFrame:
        versions = self._folder.since_base()
        if len(versions) < 2 or not self._folder.has(f"{versions[0]}/{_BUCKETS}"):
            return super().read()
        n_buckets = self._folder.read_json(f"{versions[0]}/{_BUCKETS}")
        keys = ", ".join(self._keys)
        with self._catalog_name() as name:
            layout = f"USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {n_buckets} BUCKETS"
            path = self._folder.absolute_path_of(f"{versions[0]}/rows")
            self._spark.sql(
                f"CREATE TABLE {name} ({self._schema}) {layout} LOCATION {{path}}",
                path=path,
            )
            base = self._spark.table(name)
        deltas = self._scan("rows", versions[1:])
        changed_keys = (
            deltas.select(*self._keys).repartition(n_buckets, *self._keys).distinct()
        )
        unmatched, matched = (
            base.join(changed_keys, self._keys, how)
            for how in ("left_anti", "left_semi")
        )
        return unmatched.select(*self.columns).union(
            self._merge(matched.unionByName(deltas)).select(*self.columns)
        )

    def _save(self, version: Version, part: str, rows: DataFrame) -> None:
        prior_versions = self._folder.since_base()
        if prior_versions and version_label(version.name) != BASE:
            return super()._save(version, part, rows)
        min_buckets = math.ceil(
            sum(map(self._folder.size, prior_versions)) / _BUCKET_BYTES
        )
        n_buckets = max(
            min_buckets, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        writer = (
            rows.repartition(n_buckets, *self._keys)
            .write.bucketBy(n_buckets, *self._keys)
            .sortBy(*self._keys)
        )
        with self._catalog_name() as name:
            writer.saveAsTable(name, "parquet", path=version.absolute_path_of(part))
        version.write_json(_BUCKETS, n_buckets)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
        """
        name = f"rentlens_buckets_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


class GroupedTable(_StoredTable):
    """A table that is overwritten by group, such as all listings of one crawl run.

    Reads return each group's rows with the highest ``edition``, which defaults to the table version. Writes with the
    same edition are unioned. Fully superseded versions are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        group: str,
        edition: str = _VERSION,
    ) -> None:
        super().__init__(spark, path, schema)
        self._group, self._edition = group, edition
        self._listed = [name for name in (group, edition) if name in self.columns]

    def replace(self, groups: DataFrame, rows: DataFrame) -> None:
        """Overwrite the groups listed in ``groups`` with ``rows``. A listed group without rows becomes empty."""
        self._change(
            rows=rows.select(*self.columns), groups=groups.select(*self._listed)
        )

    def editions(self) -> DataFrame:
        """Return the latest edition of each group, reading only group metadata."""
        return self._newest(self._scan("groups", self._folder.since_base()))

    def read(self) -> DataFrame:
        versions = self._folder.since_base()
        join_keys = [self._group, self._edition]
        groups = self._scan("groups", versions)
        latest_editions = broadcast_if_small(self._newest(groups))
        rows = self._rows_of(
            join_groups(groups, latest_editions, join_keys, "left_semi"), versions
        )
        return join_groups(rows, latest_editions, join_keys, "left_semi").select(
            *self.columns
        )

    def _newest(self, groups: DataFrame) -> DataFrame:
        return groups.groupBy(self._group).agg(
            F.max(self._edition).alias(self._edition)
        )

    def _as_parts(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {"rows": rows, "groups": rows.select(*self._listed).distinct()}
