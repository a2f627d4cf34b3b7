"""Relay a log, storing a report for every batch and invoking delivery, failure and commit callbacks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lead, struct, when

from logloom.functions.planning import create_local_df
from logloom.functions.records import byte_size
from logloom.model import PARTITION_COLUMNS
from logloom.operators.skew import SLICE_COLUMN, RangeSlicer
from logloom.sources.dead_letters import DeadLetterQueue
from logloom.sources.log import StoredLog
from logloom.sources.stored import BatchId, CompactedTable, StoredTable
from logloom.streaming.once import Transform, run_deduplicated_by_offset
from logloom.streaming.progress import CommitProgress
from logloom.streaming.runner import RunOptions

REPORT_SCHEMA = """
    batch_no bigint, topic string, partition_no int,
    delivered bigint, failed bigint, delivered_bytes bigint, committed_offset bigint
"""


class PartitionReport(NamedTuple):
    """Delivery metrics for one partition in a batch, and the offset after its last record, delivered or failed."""

    topic: str
    partition_no: int
    delivered: int
    failed: int
    delivered_bytes: int
    committed_offset: int


class BatchReport(NamedTuple):
    """Delivery metrics for each partition that had records in a batch."""

    batch_no: int
    partitions: list[PartitionReport]

    @property
    def delivered(self) -> int:
        """The number of records written to the destination."""
        return sum(partition.delivered for partition in self.partitions)

    @property
    def failed(self) -> int:
        """The number of records sent to the dead-letter queue."""
        return sum(partition.failed for partition in self.partitions)


def _noop(*_: object) -> None:
    """Default callback that does nothing."""


@dataclass(frozen=True)
class Callbacks:
    """Hooks called once per batch, in order. If one raises, the job fails and the next run calls it again.

    The job can also crash right after a call, so callbacks that must be idempotent should deduplicate on ``batch_no``.
    """

    on_delivery: Callable[[BatchReport], None] = _noop
    """Called after the batch's records are written to the destination."""
    on_failure: Callable[[BatchReport, DataFrame], None] = _noop
    """Called if any records failed. Also receives those records with their ``error`` column."""
    on_commit: Callable[[BatchReport], None] = _noop
    """Called after Spark commits the batch, at which point it will never be reprocessed."""


class ReportingRelay:
    """Writes each record once to `destination`, or to `dead_letters` if ``validate`` sets its ``error`` column.

    The metrics for `reports` are observed during the write and committed atomically with it, so they need no extra
    scan and cannot be lost or double-counted after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        validate: Transform,
        callbacks: Callbacks = Callbacks(),
    ) -> None:
        self.folder = folder
        self.destination = StoredLog(spark, f"{folder}/log")
        self.dead_letters = DeadLetterQueue(spark, f"{folder}/dead_letters", "relay")
        self.reports = CompactedTable(spark, f"{folder}/reports", REPORT_SCHEMA)
        self._announced = StoredTable(spark, f"{folder}/announced", REPORT_SCHEMA)
        self._check = validate
        self._callbacks = callbacks

    def run(self, records: DataFrame, options: RunOptions = RunOptions()) -> None:
        """Consume a stream of records."""
        run_deduplicated_by_offset(
            records,
            self._send,
            self.folder,
            options,
            prepare=self._tallied,
            on_commit=self._announce,
        )
        self._announce(None)

    def totals(self) -> DataFrame:
        """Return `reports` aggregated by partition."""
        sums = (
            F.sum(name).alias(name)
            for name in ("delivered", "failed", "delivered_bytes")
        )
        return (
            self.reports.read()
            .groupBy(*PARTITION_COLUMNS)
            .agg(*sums, F.max("committed_offset").alias("committed_offset"))
        )

    def _tallied(self, records: DataFrame) -> DataFrame:
        """Validate the records and add per-slice metrics.

        Observed metrics cannot be grouped, so the last record of each slice holds the slice's totals in ``tally``.
        """
        slice_window = Window.partitionBy(*PARTITION_COLUMNS, SLICE_COLUMN).orderBy(
            "record_offset"
        )
        running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
        is_valid = col("error").isNull()
        valid_bytes = when(is_valid, byte_size("record_value")).otherwise(0)
        running_totals = (
            agg.over(running_window)
            for agg in (count_if(is_valid), count("error"), F.sum(valid_bytes))
        )
        is_last = lead("record_offset").over(slice_window).isNull()
        sliced_df = RangeSlicer(records, PARTITION_COLUMNS, ["record_offset"]).assign(
            self._check(records)
        )
        return sliced_df.withColumn(
            "tally",
            when(
                is_last,
                struct(*PARTITION_COLUMNS, *running_totals, col("record_offset") + 1),
            ),
        )

    def _send(self, records: DataFrame, batch_id: BatchId) -> None:
        if not self.destination.holds(batch_id):
            # Collect the metrics as a set so that task retries cannot double-count them.
            observation = Observation()
            slice_metrics = collect_set("tally").alias("tallies")
            valid_df = records.observe(observation, slice_metrics).filter(
                col("error").isNull()
            )
            self.destination.store(
                valid_df,
                batch_id,
                lambda: {
                    "report": _build_batch_report(batch_id, observation.get["tallies"])
                },
            )
        report = self._report_of(self.destination.last_commit())
        failed_df = records.filter(col("error").isNotNull()).drop("tally", SLICE_COLUMN)
        if report.failed:
            self.dead_letters.add(failed_df, batch_id)
        report_rows = [(report.batch_no, *partition) for partition in report.partitions]
        self.reports.append(
            create_local_df(records.sparkSession, report_rows, REPORT_SCHEMA), batch_id
        )
        self._callbacks.on_delivery(report)
        if report.failed:
            self._callbacks.on_failure(report, failed_df)

    def _announce(self, progress: CommitProgress | None) -> None:
        """Call ``on_commit`` for pending batches up to ``progress`` (all if None), including any missed in a crash."""
        for commit_no in range(
            self._announced.last_commit() + 1, self.destination.last_commit() + 1
        ):
            report = self._report_of(commit_no)
            if progress and report.batch_no > progress.batch.number:
                return
            self._callbacks.on_commit(report)
            self._announced.set_marks({"batch_no": report.batch_no})

    def _report_of(self, commit_no: int) -> BatchReport:
        batch_no, partitions = self.destination.marks(commit_no)["report"]
        return BatchReport(
            batch_no, [PartitionReport(*fields) for fields in partitions]
        )


def _build_batch_report(batch_id: BatchId, slice_metrics: Sequence[Row]) -> BatchReport:
    metrics_by_partition = defaultdict(list)
    for topic, partition_no, *metrics in slice_metrics:
        metrics_by_partition[topic, partition_no].append(metrics)
    reports = []
    for partition, slices in sorted(metrics_by_partition.items()):
        *counts, next_offsets = zip(*slices)
        reports.append(
            PartitionReport(*partition, *map(sum, counts), max(next_offsets))
        )
    return BatchReport(batch_id.number, reports)
