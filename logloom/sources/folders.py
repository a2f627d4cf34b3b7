"""File operations used by the stored tables, on any file system that Spark is configured for."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BatchSize:
    """Input limits per micro-batch. Remaining input is deferred to later batches; files are never split."""

    max_bytes: int | None = 16 << 30
    max_files: int | None = None
    """Takes precedence over ``max_bytes``. If neither is set, a batch reads all available input."""


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, batch_size: BatchSize
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, oldest first."""
    # By default, Spark silently skips files that are moved in with a modification time more than a week old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if batch_size.max_files:
        reader = reader.option("maxFilesPerTrigger", batch_size.max_files)
    elif batch_size.max_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_size.max_bytes)
    return reader.parquet(path)


class Folder:
    """A directory on a Hadoop-compatible file system. Names are relative to it, and no method deletes data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self._files.exists(self._root):
            self._files.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._child(name))

    def holds_file(self, name: str) -> bool:
        """Return whether ``name``, which must exist, is a file rather than a directory."""
        return self._files.getFileStatus(self._child(name)).isFile()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching the glob ``pattern``, or None if nothing matches."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of the paths matching the glob ``pattern``. Intended for small listings."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._child(pattern)) or []
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(
                f"cannot create {target.toString()}; is a second writer running?"
            )

    def _child(self, name: str):
        return self._path_class(self._root, name)
