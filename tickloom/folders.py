"""Directory operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class AtomicDirectory:
    """A directory in shared storage whose entries are committed atomically.

    Each entry is written to a hidden staging path and then renamed. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def child(self, name: str) -> AtomicDirectory:
        return AtomicDirectory(self.spark, self / name)

    def create(self) -> None:
        if not self._files.exists(self._root):
            self._files.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of entries visible to Spark in this directory, or in `subdir` if given."""
        parent = self._hadoop_path(self / subdir)
        if not self._files.exists(parent):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(parent)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def hidden_content(self, subdir: str = "") -> Iterator[str]:
        """Recursively yield the relative paths of non-empty entries that Spark would skip as hidden."""
        parent = self._hadoop_path(self / subdir)
        for status in (
            self._files.listStatus(parent) if self._files.exists(parent) else ()
        ):
            name = status.getPath().getName()
            if not name.startswith(_HIDDEN_PREFIXES):
                yield from (
                    self.hidden_content(f"{subdir}{name}/")
                    if status.isDirectory()
                    else ()
                )
            elif self._files.getContentSummary(status.getPath()).getLength():
                yield subdir + name

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._root).getLength()

    def add_table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Write `rows` to the subdirectory `name`. If it already exists, return without evaluating `rows`."""
        if self.holds(name):
            return
        staging_path = self._draft()
        rows.write.partitionBy(*partition_by).format(file_format).save(staging_path)
        self._reveal(staging_path, name)

    def add_text(self, name: str, text: str, modified_ms: int | None = None) -> None:
        """Write a small text file if it does not exist, optionally setting its modification time."""
        if self.holds(name):
            return
        staging_path = self._draft()
        stream = self._files.create(self._hadoop_path(staging_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if modified_ms is not None:
            self._files.setTimes(self._hadoop_path(staging_path), modified_ms, -1)
        self._reveal(staging_path, name)

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass names of entries they created."""
        self._files.delete(self._hadoop_path(self / name), True)

    def _draft(self) -> str:
        return self / f"_draft-{uuid.uuid4().hex}"

    def _reveal(self, staging_path: str, name: str) -> None:
        if self.holds(name) or not self._files.rename(
            self._hadoop_path(staging_path), self._hadoop_path(self / name)
        ):
            raise OSError(
                f"Could not add {self / name}. Is another job writing to this folder?"
            )
