"""A record log stored as Parquet, partitioned by topic and partition number."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, lit

from logloom.functions.times import now
from logloom.model import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    RAW_RECORD_SCHEMA,
    RECORD_SCHEMA,
)
from logloom.operators.keyed import distinct_records
from logloom.operators.offsets import get_offset_ranges
from logloom.operators.routing import assign_offsets
from logloom.operators.skew import MAX_BROADCAST_ROWS
from logloom.sources.stored import BatchId, Marks, CompactedTable

EndOffsets = dict[tuple[str, int], int]


class StoredLog(CompactedTable):
    """Stores records by topic, partition and offset. ``extra_columns`` is DDL that extends the record schema.

    Keys and values are strings, or binary if ``raw`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra_columns: str | None = None,
        raw: bool = False,
    ) -> None:
        schema = RAW_RECORD_SCHEMA if raw else RECORD_SCHEMA
        super().__init__(
            spark,
            path,
            f"{schema}, {extra_columns}" if extra_columns else schema,
            PARTITION_COLUMNS,
        )

    def publish(
        self,
        records_df: DataFrame,
        order_by: Sequence[str],
        batch: BatchId | None = None,
        marks: Mapping[str, Any] | None = None,
        compression: str | None = None,
    ) -> None:
        """Append routed records, assigning each partition's next consecutive offsets in ``order_by`` order."""
        if self.holds(batch):
            return
        end_offsets = self.end_offsets()
        with self._next_commit(
            batch, {**(marks or {}), **self._as_marks(end_offsets)}
        ) as path:
            with_offsets_df = assign_offsets(
                records_df,
                order_by,
                self._as_rows(end_offsets) if end_offsets else None,
            )
            self._write(_with_defaults(with_offsets_df), path, compression)

    def store(
        self,
        records_df: DataFrame,
        batch: BatchId | None = None,
        marks: Marks = None,
        compression: str | None = None,
    ) -> None:
        """Append records that already have partitions and offsets assigned."""
        self.append(
            _with_defaults(records_df).sortWithinPartitions(*POSITION_COLUMNS),
            batch,
            marks,
            compression,
        )

    def missing(self, records_df: DataFrame) -> DataFrame:
        """Return the deduplicated records whose (topic, partition, offset) is not yet in the log."""
        deduped_df = distinct_records(records_df)
        return (
            deduped_df.join(self.read(), POSITION_COLUMNS, "left_anti")
            if self.last_commit()
            else deduped_df
        )

    def continue_after(self, records_df: DataFrame) -> None:
        """Advance this log's end offsets past the records in ``records_df``, which are stored elsewhere."""
        self.set_marks(
            self._as_marks(_advance_end_offsets(self.end_offsets(), records_df))
        )

    def end_offsets(self) -> EndOffsets:
        """Return the next offset per (topic, partition), scanning only commits since the offsets were last saved."""
        marks = self.marks()
        offsets = {
            (topic, partition): offset
            for topic, partition, offset in marks.get("end_offsets", [])
        }
        last_scanned = marks.get("counted_commits", 0)
        return (
            _advance_end_offsets(offsets, self.read_after(last_scanned))
            if last_scanned < self.last_commit()
            else offsets
        )

    def published_count(self, topic: str) -> int:
        """Return the sum of a topic's end offsets across its partitions."""
        return sum(
            offset
            for (topic_name, _), offset in self.end_offsets().items()
            if topic_name == topic
        )

    def _as_marks(self, offsets: EndOffsets) -> dict[str, Any]:
        return {
            "end_offsets": [[*key, end] for key, end in offsets.items()],
            "counted_commits": self.last_commit(),
        }

    def _as_rows(self, offsets: EndOffsets) -> DataFrame:
        topics, partitions = zip(*offsets)
        columns = [
            pa.array(topics),
            pa.array(partitions, pa.int32()),
            pa.array(offsets.values(), pa.int64()),
        ]
        offsets_df = self.spark.createDataFrame(
            pa.table(columns, names=[*PARTITION_COLUMNS, "next_offset"])
        )
        return (
            broadcast(offsets_df) if len(offsets) <= MAX_BROADCAST_ROWS else offsets_df
        )


class RewrittenLog(StoredLog):
    """A log in which every write is a full snapshot, such as the output of log compaction or retention."""

    def read(self) -> DataFrame:
        """Return the records in the latest snapshot."""
        return self.read_last()

    def _pack(self) -> None:
        """Skip file compaction, since earlier snapshots are never read again."""


def _advance_end_offsets(end_offsets: EndOffsets, records_df: DataFrame) -> EndOffsets:
    """Advance offsets past ``records_df``. Like Spark's Kafka source, this collects one offset per partition."""
    updated_offsets = dict(end_offsets)
    for row in get_offset_ranges(records_df).collect():
        key = (row.topic, row.partition_no)
        updated_offsets[key] = max(
            row.next_offset, end_offsets.get(key, row.next_offset)
        )
    return updated_offsets


def _with_defaults(records_df: DataFrame) -> DataFrame:
    defaults = {"record_key": lit(None), "record_ts": now(), "headers": array()}
    return records_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in records_df.columns
        }
    )
