"""Replay a log with throttling to avoid overloading the destination."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logloom.operators.reading import filter_by_topics
from logloom.operators.throttling import Throttle, iter_throttled_batches_with_offsets
from logloom.sources.log import StoredLog
from logloom.sources.stored import BatchId
from logloom.streaming.once import advance_marks, find_unseen_records
from logloom.streaming.runner import RunOptions, run_batches


class ThrottledReplay:
    """Copies records to `destination` in size-limited writes, numbered from 1 in ``batch_no``.

    Each partition's next offset is committed atomically with each write. If a run stops between two writes, the
    completed writes are kept and the next run resumes after them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.destination = StoredLog(spark, f"{folder}/log", "batch_no bigint")

    def run(
        self,
        records: DataFrame,
        topics: Sequence[str] | None = None,
        throttle: Throttle = Throttle(),
        options: RunOptions = RunOptions(),
    ) -> None:
        """Replay ``topics`` (all by default) from a stream. Each partition must arrive in offset order."""
        filtered_df = filter_by_topics(records, *topics) if topics else records
        run_batches(filtered_df, partial(self._deliver, throttle), self.folder, options)

    def _deliver(self, throttle: Throttle, records: DataFrame, _: BatchId) -> None:
        for batch_df, next_offsets in iter_throttled_batches_with_offsets(
            find_unseen_records(self.destination, records).rows.checkpoint(), throttle
        ):
            numbered_df = batch_df.withColumn(
                "batch_no", lit(self.destination.last_commit() + 1)
            )
            self.destination.store(
                numbered_df, marks=advance_marks(self.destination.marks(), next_offsets)
            )
