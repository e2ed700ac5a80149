"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the path of a child file or directory."""
        return f"{self.path}/{name}"

    def absolute_path_of(self, name: str) -> str:
        """Like :meth:`path_of`, but return a fully qualified URI."""
        return self._file_system.makeQualified(self._locate(name)).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._file_system.exists(self._locate(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches the glob pattern."""
        return bool(self._file_system.globStatus(self._locate(pattern)))

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._file_system.isDirectory(self._hadoop_path(self.path))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._locate(subfolder))
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file, failing if it already exists."""
        self.write_bytes(name, json.dumps(content, indent=2, default=str).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes(name))

    def read_bytes(self, name: str, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of a file of any size."""
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def create(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._file_system.mkdirs(self._locate(name))

    def create_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted when the Spark application exits, and return its path."""
        if self.has(name):
            raise FileExistsError(self.path_of(name))
        self.create(name)
        self._file_system.deleteOnExit(self._locate(name))
        return self.path_of(name)

    def remove_temporary(self) -> None:
        """Delete this directory now if :meth:`create_temporary` created it in this application; otherwise a no-op."""
        if self._file_system.cancelDeleteOnExit(self._hadoop_path(self.path)):
            self._file_system.delete(self._hadoop_path(self.path), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))
