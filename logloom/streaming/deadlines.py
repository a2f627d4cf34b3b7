"""A streaming check that every acknowledged send is consumed by its deadline. Finalized sends are evicted from state."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_seconds,
    when,
)

from logloom.functions.times import MICROS_PER_SECOND, timestamp_literal, to_micros
from logloom.model import POSITION_COLUMNS
from logloom.operators.keyed import union_all
from logloom.sources.stored import BatchId, CompactedTable, StoredTable
from logloom.streaming.progress import CommitProgress
from logloom.streaming.runner import RunOptions, run_batches
from logloom.streaming.state import NO_BATCH, ManagedState

DEADLINE_S = 60
ALLOWED_LATENESS_S = 600

CONSUMED, TIMED_OUT = "consumed", "timed out"

OUTCOME_SCHEMA = """
    send_id bigint, topic string, partition_no int, record_offset bigint, sent_at timestamp_ntz,
    consumed_at timestamp_ntz, group_id string, outcome string
"""
REPORT_SCHEMA = "batch_no bigint, state_rows bigint, late_rows bigint"
LATE_SCHEMA = """
    batch_no bigint, send_id bigint, attempt_id bigint, group_id string,
    topic string, partition_no int, record_offset bigint, happened_at timestamp_ntz
"""

_SEND_COLUMNS = ["send_id", *POSITION_COLUMNS, "sent_at"]
_DEADLINES_PER_PERIOD = 4
_CHOICE, _JOIN, _COPIES = range(3)
_STATE_PARTS = ((_CHOICE, "none"), (_JOIN, "left"), (_JOIN, "right"), (_COPIES, "none"))

# Spark treats every event time before 1970 as late, so shift the epoch to before year 1.
_EPOCH_SHIFT_S = 1971 * 366 * 86_400


class SendDeadlineMonitor:
    """Matches each acknowledged send to the first successful attempt at its log position within ``deadline_s``.

    An interval join keeps sends and attempts in state only while they can still match. A send is finalized and
    appended to `outcomes` once both streams are ``allowed_lateness_s`` past its deadline, so either may run ahead of
    the other. Rows behind the watermark are excluded from the join and stored in `late`, duplicates included.
    `reports` records the late and state row counts per batch. `overlooked` and `disputed` show how late rows would
    have changed the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline_s: int = DEADLINE_S,
        allowed_lateness_s: int = ALLOWED_LATENESS_S,
    ) -> None:
        self.folder = folder
        self.deadline_s = deadline_s
        self.allowed_lateness_s = allowed_lateness_s
        self.outcomes = CompactedTable(spark, f"{folder}/outcomes", OUTCOME_SCHEMA)
        self.reports = CompactedTable(spark, f"{folder}/reports", REPORT_SCHEMA)
        self.late = CompactedTable(spark, f"{folder}/late", LATE_SCHEMA)
        self._ticks = StoredTable(spark, f"{folder}/ticks", "event_time timestamp")
        self._state = ManagedState(spark, folder)
        self._one_row = spark.range(1, numPartitions=1)

    def run(
        self, sends: DataFrame, attempts: DataFrame, options: RunOptions = RunOptions()
    ) -> None:
        """Consume a stream of producer sends and a stream of consumer attempts."""
        sends_df = self._clocked(
            _filter_acknowledged_sends(sends), "sent_at", "sent_time"
        )
        successful_df = attempts.filter(col("error_message").isNull())
        match = struct("processed_at", "attempt_id", "group_id").alias("match")
        # Deduplicate before the join to avoid fan-out. This also drops late attempts, so each is counted only once.
        attempts_df = self._clocked(
            successful_df.select(*POSITION_COLUMNS, match),
            "match.processed_at",
            "tried_time",
        ).distinct()

        # Add a time bucket to the join key to spread a hot log position across many tasks.
        sent_time = col("sent_time")
        attempt_time = col("tried_time")
        deadline = timedelta(seconds=self.deadline_s)
        left_df = sends_df.withColumn(
            "slot", struct(*POSITION_COLUMNS, self._period(sent_time).alias("period"))
        )
        right_df = attempts_df.withColumn(
            "period", explode(self._periods_up_to(attempt_time))
        )
        right_df = right_df.select(
            struct(*POSITION_COLUMNS, "period").alias("tried_slot"),
            "tried_time",
            "match",
        )
        join_condition = (col("slot") == col("tried_slot")) & attempt_time.between(
            sent_time, sent_time + deadline
        )
        joined_df = left_df.join(right_df, join_condition, "left").select(
            *_SEND_COLUMNS, "sent_time", "match"
        )

        outcomes_df = _select_outcomes(
            joined_df.groupBy("sent_time", *_SEND_COLUMNS).agg(
                F.min("match").alias("match")
            )
        )
        # Spark only reports a count of dropped rows, so all rows also bypass the join for `_store` to find late ones.
        combined_df = union_all(
            [
                outcomes_df,
                _union_sends_and_attempts(
                    _filter_acknowledged_sends(sends), successful_df
                ),
            ]
        )
        self._report_missed_batches()
        run_batches(
            combined_df,
            self._store,
            self.folder,
            options,
            pin=True,
            on_commit=self._report,
        )

    def declare_complete(self, up_to: datetime = datetime.max) -> None:
        """Write a heartbeat declaring both streams complete through ``up_to``, by default for all time.

        The next batch finalizes the sends whose deadline has passed by then. This advances the watermark while a
        stream is idle, for example when all consumers are down.
        """
        margin = timedelta(
            seconds=self.allowed_lateness_s
            + (self.deadline_s + 1) * (up_to == datetime.max)
        )
        self._ticks.append(
            self._one_row.select(
                (_to_event_time(timestamp_literal(up_to.isoformat())) + margin).alias(
                    "event_time"
                )
            )
        )

    def awaited(self) -> DataFrame:
        """Return the pending sends in the state store, each with the outcome it will have if no more data arrives."""
        if self._state.last_batch() == NO_BATCH:
            return self.outcomes.read().limit(0)
        matched_df = (
            self._state.read(_CHOICE)
            .select(*(f"key.{name}" for name in _SEND_COLUMNS), "value.*")
            .toDF(*_SEND_COLUMNS, "match")
        )
        pending_df = union_all(
            [
                matched_df,
                self._state.read(_JOIN, "left").select(
                    *(f"value.{name}" for name in _SEND_COLUMNS)
                ),
            ]
        )
        return _select_outcomes(
            pending_df.dropna(subset=["sent_at"])
            .groupBy(*_SEND_COLUMNS)
            .agg(F.min("match").alias("match"))
        )

    def read(self) -> DataFrame:
        """Return both finalized and pending sends."""
        return self.outcomes.read().unionByName(self.awaited())

    def overlooked(self, sends: DataFrame) -> DataFrame:
        """Return the acknowledged ``sends`` that are neither finalized nor pending because they arrived too late."""
        return _filter_acknowledged_sends(sends).join(
            self.read(), "send_id", "left_anti"
        )

    def disputed(self) -> DataFrame:
        """Return corrected `outcomes` where a `late` attempt would have prevented a timeout or matched earlier."""
        match = struct(
            col("happened_at").alias("processed_at"), "attempt_id", "group_id"
        ).alias("match")
        deadline = timedelta(seconds=self.deadline_s)
        sent_at = col("sent_at")
        processed_at = col("match.processed_at")
        late_attempts_df = (
            self.late.read()
            .dropna(subset=["attempt_id"])
            .select(*POSITION_COLUMNS, match)
            .distinct()
        )
        late_attempts_df = late_attempts_df.withColumn(
            "period", explode(self._periods_up_to(_to_event_time(processed_at)))
        )
        outcomes_df = self.outcomes.read().withColumn(
            "period", self._period(_to_event_time(sent_at))
        )
        is_earlier = col("consumed_at").isNull() | (processed_at < col("consumed_at"))
        is_within_deadline = processed_at.between(sent_at, sent_at + deadline)
        corrections_df = outcomes_df.join(
            late_attempts_df, [*POSITION_COLUMNS, "period"]
        ).filter(is_within_deadline & is_earlier)
        return _select_outcomes(
            corrections_df.groupBy(*_SEND_COLUMNS).agg(F.min("match").alias("match"))
        )

    def _clocked(self, df: DataFrame, time_col: str, watermark_col: str) -> DataFrame:
        """Add a watermarked ``watermark_col`` and union in heartbeat rows, whose other columns are all null."""
        with_heartbeats_df = union_all(
            [
                df.withColumn("event_time", _to_event_time(col(time_col))),
                self._ticks.read_stream(),
            ]
        )
        # Each batch's plan prunes an empty side of the union. Wrapping it in a generator keeps the state schema stable.
        stable_df = with_heartbeats_df.select(
            inline(array(struct("*")))
        ).withColumnRenamed("event_time", watermark_col)
        return stable_df.withWatermark(
            watermark_col, f"{self.allowed_lateness_s} seconds"
        )

    def _period(self, event_time: Column) -> Column:
        return floor(
            unix_seconds(event_time) / max(self.deadline_s * _DEADLINES_PER_PERIOD, 1)
        )

    def _periods_up_to(self, attempt_time: Column) -> Column:
        """Return the time buckets of the sends that an attempt can match."""
        return sequence(
            self._period(attempt_time - timedelta(seconds=self.deadline_s)),
            self._period(attempt_time),
        )

    def _store(self, batch_df: DataFrame, batch: BatchId) -> None:
        # Drop heartbeats only in the sink. A filter in the streaming query would be pushed below the watermark.
        self.outcomes.append(batch_df.dropna(subset=["sent_at"]), batch)
        watermark = timestamp_millis(lit(self._state.late_up_to_ms(batch.number)))
        late_df = batch_df.filter(_to_event_time(col("happened_at")) <= watermark)
        if not late_df.isEmpty():
            self.late.append(late_df.withColumn("batch_no", lit(batch.number)), batch)

    def _report(self, progress: CommitProgress) -> None:
        self._add_report(progress.batch.number, progress.state_rows, progress.late_rows)

    def _report_missed_batches(self) -> None:
        """Backfill reports from stored data for batches where the job crashed between committing and reporting."""
        last_reported_batch = (
            self.reports.read_last()
            .agg(coalesce(F.max("batch_no"), lit(NO_BATCH)))
            .first()[0]
        )
        for batch_no in range(last_reported_batch + 1, self._state.last_batch() + 1):
            state_rows = sum(
                self._state.read(*store, batch_no).count() for store in _STATE_PARTS
            )
            self._add_report(
                batch_no,
                state_rows,
                self.late.read().filter(col("batch_no") == batch_no).count(),
            )

    def _add_report(self, *values: int) -> None:
        self.reports.append(
            self._one_row.select(*map(lit, values)).toDF(*self.reports.schema.names)
        )


def _union_sends_and_attempts(sends: DataFrame, attempts: DataFrame) -> DataFrame:
    sends_df = sends.withColumnRenamed("sent_at", "happened_at")
    attempts_df = attempts.select(
        "attempt_id",
        "group_id",
        *POSITION_COLUMNS,
        col("processed_at").alias("happened_at"),
    )
    return union_all([sends_df, attempts_df])


def _filter_acknowledged_sends(sends: DataFrame) -> DataFrame:
    return (
        sends.filter(col("error_name").isNull())
        .dropna(subset=["finished_at", *POSITION_COLUMNS])
        .select(*_SEND_COLUMNS)
    )


def _to_event_time(timestamp: Column) -> Column:
    return timestamp_micros(to_micros(timestamp) + _EPOCH_SHIFT_S * MICROS_PER_SECOND)


def _select_outcomes(matches_df: DataFrame) -> DataFrame:
    outcome = (
        when(col("match").isNull(), TIMED_OUT).otherwise(CONSUMED).alias("outcome")
    )
    return matches_df.select(
        *_SEND_COLUMNS,
        col("match.processed_at").alias("consumed_at"),
        "match.group_id",
        outcome,
    )
