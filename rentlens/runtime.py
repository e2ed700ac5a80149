"""Intermediate storage and parallelism utilities.

Intermediate results are written to the shared directory configured in ``spark.checkpoint.dir``, so they survive
executor loss.
"""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import NamedTuple, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources.files import Folder

T = TypeVar("T")

BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16

# DataFrames up to this size are coalesced to one partition, so further aggregations need no shuffle.
_ONE_TASK_BYTES = 8 * 1024 * 1024

_SETTING_UP = threading.RLock()
_APPLICATIONS_WITH_PACKAGE: set[str] = set()
_STAGE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_INTERIM_STAGES: ContextVar[list[DataFrame]] = ContextVar("interim_stages")


def create_cli_session() -> SparkSession:
    """Get or create the SparkSession for a CLI command, with automatic checkpoint cleanup enabled."""
    builder = SparkSession.builder.appName("rentlens")
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the working directory shared by all executors, and use it for checkpoints if none is set.

    Falls back to a temporary directory under the warehouse, which is deleted when the application exits.
    """
    sc = spark.sparkContext
    with _SETTING_UP:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir()
            or _create_warehouse_work_folder(spark)
        )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def _create_warehouse_work_folder(spark: SparkSession) -> str:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse_dir.startswith("file:")
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, warehouse_dir).create_temporary(
        f"rentlens-work-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique shared directory that is deleted when the Spark application exits."""
    return Folder(spark, shared_folder(spark)).create_temporary(
        f"rentlens-{purpose}-{uuid.uuid4().hex}"
    )


def application_folder(spark: SparkSession, name: str) -> str:
    """Like :func:`create_scratch_folder`, but reuse one directory per ``name`` within an application."""
    root = Folder(spark, shared_folder(spark))
    dir_name = f"rentlens-{name}-{spark.sparkContext.applicationId}"
    return (
        root.path_of(dir_name)
        if root.has(dir_name)
        else root.create_temporary(dir_name)
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application.

    Skipped when running from an archive, which was already submitted with the job.
    """
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _SETTING_UP:
        if app_id in _APPLICATIONS_WITH_PACKAGE or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, create_scratch_folder(spark, "code"))
        folder.write_bytes("rentlens-modules.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(folder.path_of("rentlens-modules.zip"))
        _APPLICATIONS_WITH_PACKAGE.add(app_id)


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so it is computed once and later reads get column pruning."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(f"{folder}/rows", compression=compression)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    _STAGE_FOLDERS[staged_df] = folder
    _INTERIM_STAGES.get([]).append(staged_df)
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files behind :func:`stage` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _STAGE_FOLDERS.pop(df, None):
            Folder(df.sparkSession, folder).remove_temporary()


@contextmanager
def interim_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release the DataFrames this thread staged in the block, except those passed to the yielded function."""
    staged_dfs: list[DataFrame] = []
    outer_staged_dfs = _INTERIM_STAGES.get([])
    token = _INTERIM_STAGES.set(staged_dfs)

    def retain(df: DataFrame) -> DataFrame:
        staged_dfs.remove(df)
        outer_staged_dfs.append(df)
        return df

    try:
        yield retain
    finally:
        _INTERIM_STAGES.reset(token)
        release_staged(*staged_dfs)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame to truncate its lineage.

    Columns are re-aliased to get new expression IDs, avoiding ambiguous references when joining back to the source.
    """
    shared_folder(df.sparkSession)
    return df.toDF(*df.columns).checkpoint()


class SizedCheckpoint(NamedTuple):
    """A checkpointed DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return self.n_bytes <= BROADCAST_BYTES

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or a sort-merge hint otherwise.

        The sort-merge join shuffles the data and relies on adaptive query execution to handle skewed join keys.
        """
        return F.broadcast(self.frame) if self.is_small else self.frame.hint("merge")


def measure(df: DataFrame) -> SizedCheckpoint:
    """Checkpoint a DataFrame and estimate its size, so callers can choose an execution strategy.

    Only scalar columns and numeric arrays are supported.
    """
    checkpoint_df = checkpoint_frame(df)
    text_bytes = [
        F.sum(F.octet_length(name))
        for name, dtype in checkpoint_df.dtypes
        if dtype in ("string", "binary")
    ]
    array_bytes = [
        8 * F.sum(F.array_size(name))
        for name, dtype in checkpoint_df.dtypes
        if dtype.startswith("array")
    ]
    n_rows, *column_bytes = checkpoint_df.agg(
        F.count("*"), *text_bytes, *array_bytes
    ).collect()[0]
    n_bytes = n_rows * len(checkpoint_df.columns) * _BYTES_PER_FIELD + sum(
        filter(None, column_bytes)
    )
    return SizedCheckpoint(
        checkpoint_df.coalesce(1) if n_bytes <= _ONE_TASK_BYTES else checkpoint_df,
        n_rows,
        n_bytes,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for joining back to its source, broadcasting it if small to avoid a shuffle."""
    return measure(df).join_side()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to the default parallelism before expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]], at_once: int = 8
) -> dict[str, T]:
    """Run independent steps as concurrent Spark jobs, and return their results by name."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
