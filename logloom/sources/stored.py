"""Parquet tables with atomic, idempotent appends, so a job can retry after a crash without losing or duplicating rows.

Each commit is one directory ``commit_no=N``. It is written under ``_staging`` and then renamed, so readers never see
a partial commit. The writer's progress metadata (*marks*), such as the highest id or micro-batch processed, is stored
in the same directory and therefore commits atomically with the rows. A table supports one writer at a time and needs
a file system with atomic renames, as streaming checkpoints do. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from logloom.sources.folders import BatchSize, Folder, stream_files

COMMIT = "commit_no"

# Part of the storage layout: a table must be read with the same value it was written with.
WRITES_PER_PACK = 16
MAX_PACK_BYTES = 4 << 30

# Commit metadata, or a callable that returns it after the rows have been written.
Marks = Mapping[str, Any] | Callable[[], Mapping[str, Any]] | None

_MARKS_FILE = "_marks.json"


class BatchId(NamedTuple):
    """Identifies a micro-batch of a streaming query. A replayed batch keeps its id."""

    stream: str
    number: int


class StoredTable:
    """An append-only table with a declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        parquet_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._parquet_options = parquet_options or {}
        self._folder = Folder(spark, path)
        self._folder.create()
        latest_dir = self._folder.last_name(f"{COMMIT}=*")
        self._known_commit = int(latest_dir.partition("=")[2]) if latest_dir else 0

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        # Increment a local variable, because the job thread and the streaming thread may call this concurrently.
        commit = self._known_commit
        while self._folder.holds(_commit_folder_name(commit + 1)):
            commit += 1
        self._known_commit = commit
        return commit

    def marks(self, commit: int | None = None) -> dict[str, Any]:
        """Return the latest value of every metadata key as of ``commit``, which defaults to the latest commit."""
        commit = self.last_commit() if commit is None else commit
        return (
            json.loads(
                self._folder.read_text(f"{_commit_folder_name(commit)}/{_MARKS_FILE}")
            )
            if commit
            else {}
        )

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return (
            batch is not None
            and self.marks().get(batch.stream, -math.inf) >= batch.number
        )

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        marks: Marks = None,
        compression: str | None = None,
    ) -> None:
        """Commit ``df`` and ``marks`` atomically. Does nothing if ``batch`` is already committed."""
        if not self.holds(batch):
            with self._next_commit(batch, marks) as path:
                self._write(df, path, compression)

    def set_marks(self, marks: Mapping[str, Any]) -> None:
        """Commit a metadata update without adding rows."""
        with self._next_commit(None, marks):
            pass

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._scan([self.path]).select(*self.schema.names)

    def read_last(self) -> DataFrame:
        """Return the rows of the latest commit."""
        return self.read_after(max(self.last_commit() - 1, 0))

    def read_after(self, commit: int) -> DataFrame:
        """Return the rows committed after ``commit``."""
        return self.read_commits(range(commit + 1, self.last_commit() + 1)).select(
            *self.schema.names
        )

    def read_commits(self, commits: Sequence[int]) -> DataFrame:
        """Return the rows of the given commits, including the ``commit_no`` column."""
        if not commits:
            return self._scan([self.path]).limit(0)
        return self._scan([self.commit_path(commit) for commit in commits])

    def read_folders(self, folders: Iterable[tuple[int, str]]) -> DataFrame:
        """Like `read_commits`, but read only the given (commit, subpath) directories. Missing ones are skipped."""
        relative_paths = (
            f"{_commit_folder_name(commit)}/{subpath}" for commit, subpath in folders
        )
        paths = [
            f"{self.path}/{name}" for name in relative_paths if self._folder.holds(name)
        ]
        return (
            self._scan(paths)
            if paths
            else self.spark.createDataFrame([], self._layout()).limit(0)
        )

    def commit_path(self, commit: int) -> str:
        """Return the directory path of a commit."""
        return f"{self.path}/{_commit_folder_name(commit)}"

    def read_stream(self, size: BatchSize = BatchSize()) -> DataFrame:
        """Return a streaming DataFrame of all existing and future rows."""
        stream_df = stream_files(self.spark, self.path, self._layout(), size)
        return self._with_empty_names(stream_df).select(*self.schema.names)

    @contextmanager
    def _next_commit(self, batch: BatchId | None, marks: Marks) -> Iterator[str]:
        """Yield a staging path and commit it on exit. The commit fails if another writer committed in the meantime."""
        commit = self.last_commit() + 1
        batch_marks = {batch.stream: batch.number} if batch else {}
        staging_dir = _new_staging_folder()
        yield f"{self.path}/{staging_dir}"
        new_marks = marks() if callable(marks) else marks or {}
        self._folder.write_text(
            f"{staging_dir}/{_MARKS_FILE}",
            json.dumps({**self.marks(), **new_marks, **batch_marks}),
        )
        self._folder.rename(staging_dir, _commit_folder_name(commit))

    def _write(self, df: DataFrame, path: str, compression: str | None) -> None:
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        writer = typed_df.write.options(**self._parquet_options)
        writer.parquet(path, partitionBy=self._partition_by, compression=compression)

    def _layout(self) -> StructType:
        """Return the schema in Spark's read order: data columns first, then partition columns."""
        data_fields = [
            field for field in self.schema if field.name not in self._partition_by
        ]
        return StructType(
            [
                *data_fields,
                StructField(COMMIT, LongType()),
                *(self.schema[n] for n in self._partition_by),
            ]
        )

    def _scan(self, paths: Sequence[str], base_path: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(self._layout()).option(
            "basePath", base_path or self.path
        )
        return self._with_empty_names(reader.parquet(*paths))

    def _with_empty_names(self, df: DataFrame) -> DataFrame:
        """Restore empty-string partition values, which Spark reads as null. Partition columns are never null here."""
        return df.fillna("", self._partition_by) if self._partition_by else df


class CompactedTable(StoredTable):
    """A stored table with tiered compaction, so readers of a frequently written table need not list every commit.

    Every `WRITES_PER_PACK` commits are also compacted into one directory, a *pack*. The same number of packs are
    compacted into a larger one, and so on, up to `MAX_PACK_BYTES`. `read` uses the largest available packs, so listing
    cost scales with table size rather than commit count. The original commits are retained for streaming readers.
    """

    def read(self) -> DataFrame:
        """Return all committed rows."""
        if self.last_commit() < WRITES_PER_PACK:
            return super().read()
        spans = get_covering_spans(self.last_commit(), WRITES_PER_PACK)
        return self._read_spans(
            stored_span for span in spans for stored_span in self._stored_pieces(span)
        )

    @contextmanager
    def _next_commit(self, batch: BatchId | None, marks: Marks) -> Iterator[str]:
        with super()._next_commit(batch, marks) as path:
            yield path
        self._pack()

    def _pack(self) -> None:
        """Compact the latest span. After a crash, readers use its sub-spans until the next larger pack merges them."""
        span = get_covering_spans(self.last_commit(), WRITES_PER_PACK)[0]
        stored_spans = list(self._stored_pieces(span))
        cumulative_sizes = accumulate(
            self._folder.size(stored_span.folder) for stored_span in stored_spans
        )
        if len(stored_spans) > 1 and all(
            size <= MAX_PACK_BYTES for size in cumulative_sizes
        ):
            staging_dir = _new_staging_folder()
            self._write(
                self._read_spans(stored_spans).hint("rebalance", *self._partition_by),
                f"{self.path}/{staging_dir}",
                None,
            )
            Folder(self.spark, f"{self.path}/{span.tier}").create()
            self._folder.rename(staging_dir, span.folder)

    def _stored_pieces(self, span: CommitSpan) -> Iterator[CommitSpan]:
        if span.writes == 1 or self._folder.holds(span.folder):
            yield span
        else:
            step = span.writes // WRITES_PER_PACK
            for end_commit in range(span.last, span.last - span.writes, -step):
                yield from self._stored_pieces(CommitSpan(end_commit, step))

    def _read_spans(self, spans: Iterable[CommitSpan]) -> DataFrame:
        paths_by_tier = defaultdict(list)
        for span in spans:
            paths_by_tier[f"{self.path}/{span.tier}"].append(
                f"{self.path}/{span.folder}"
            )
        tier_dfs = (
            self._scan(paths, tier).select(*self.schema.names)
            for tier, paths in paths_by_tier.items()
        )
        return reduce(DataFrame.union, tier_dfs)


class CommitSpan(NamedTuple):
    """A range of ``writes`` consecutive commits ending at commit ``last``."""

    last: int
    writes: int

    @property
    def tier(self) -> str:
        """The directory for spans of this length, relative to the table root."""
        return f"_packs/{self.writes}/" if self.writes > 1 else ""

    @property
    def folder(self) -> str:
        """The directory of this span, relative to the table root."""
        return self.tier + _commit_folder_name(self.last)


def get_covering_spans(commit: int, base: int) -> list[CommitSpan]:
    """Cover commits 1 to ``commit`` with the fewest spans whose lengths are powers of ``base``, newest first."""
    spans, span_length = [], 1
    while commit:
        while commit % (span_length * base) == 0:
            span_length *= base
        spans.append(CommitSpan(commit, span_length))
        commit -= span_length
    return spans


def _commit_folder_name(commit: int) -> str:
    return f"{COMMIT}={commit:010d}"


def _new_staging_folder() -> str:
    return f"_staging/{uuid.uuid4().hex}"
