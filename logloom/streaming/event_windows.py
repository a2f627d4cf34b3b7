"""Event-time windows with bounded state that route late events to a side output instead of dropping them.

Spark's built-in watermark silently drops late rows and only advances between batches, so lateness depends on batch
boundaries. Here each partition tracks its own stream time (``clock``): the maximum event time at any lower offset.
A window closes once stream time passes its end by the allowed lateness. As long as each partition arrives in offset
order, a replay produces exactly the same result as the live run. An out-of-order record is aggregated if its window
is still open, and is late otherwise. The state consists of the open windows and one offset per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when, zeroifnull

from logloom.functions.times import floor_time, add_seconds
from logloom.model import CONTENT_COLUMNS, PARTITION_COLUMNS, POSITION_COLUMNS
from logloom.operators.keyed import union_all
from logloom.operators.latency import ALLOWED_LATENESS_S
from logloom.operators.running import running_max_before, with_running_aggregates
from logloom.operators.skew import broadcast_if_small
from logloom.operators.validation import upcast_order_events
from logloom.sources.stored import BatchId, StoredTable
from logloom.streaming.once import run_deduplicated_by_offset
from logloom.streaming.runner import RunOptions

LATE_REASON = "window_closed"
NO_EVENT_TIME_REASON = "no_event_time"

WINDOW = [*PARTITION_COLUMNS, "window_start"]

WINDOW_SCHEMA = "topic string, partition_no int, window_start timestamp_ntz, event_count bigint, amount double"

DIVERTED_SCHEMA = """
    topic string, partition_no int, record_offset bigint, record_key string, record_value string,
    record_ts timestamp_ntz, window_start timestamp_ntz, reason string
"""

# Open windows, each with its partition's stream time. The window of the event that set that time is always open.
_STATE_SCHEMA = f"{WINDOW_SCHEMA}, clock timestamp_ntz"


class EventWindowAggregator:
    """Counts events and sums their amounts per partition and tumbling window of ``occurred_at``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_s: int = 600,
        allowed_lateness_s: int = ALLOWED_LATENESS_S,
    ) -> None:
        self.folder = folder
        self.window_s = window_s
        self.allowed_lateness_s = allowed_lateness_s
        self.closed = StoredTable(spark, f"{folder}/closed", WINDOW_SCHEMA)
        self.diverted = StoredTable(spark, f"{folder}/diverted", DIVERTED_SCHEMA)
        self._state = StoredTable(spark, f"{folder}/open", _STATE_SCHEMA)

    def run(self, records: DataFrame, options: RunOptions = RunOptions()) -> None:
        """Consume a stream of events."""
        run_deduplicated_by_offset(
            records.select(*POSITION_COLUMNS, *CONTENT_COLUMNS),
            self._advance,
            self.folder,
            options,
            prepare=self._timed,
        )

    def open_windows(self) -> DataFrame:
        """Return the windows that still accept events."""
        return (
            self._state.read_last()
            .dropna(subset=["window_start"])
            .select(*self.closed.schema.names)
        )

    def read(self) -> DataFrame:
        """Return every window with its totals, its late event count and whether it is closed."""
        late_df = self.diverted.read().filter(col("reason") == LATE_REASON)
        combined_df = union_all(
            [
                self.closed.read(),
                self.open_windows().withColumn("is_open", lit(True)),
                late_df,
            ]
        )
        return combined_df.groupBy(*WINDOW).agg(
            zeroifnull(F.sum("event_count")).alias("event_count"),
            F.sum("amount").cast("double").alias("amount"),
            count("reason").alias("late_events"),
            (count("is_open") == 0).alias("closed"),
        )

    def _is_closed(self) -> Column:
        return add_seconds(
            "window_start", self.window_s + self.allowed_lateness_s
        ) <= col("clock")

    def _timed(self, records: DataFrame) -> DataFrame:
        occurred_at = col("event.occurred_at")
        return upcast_order_events(records).select(
            *records.columns,
            floor_time(occurred_at, self.window_s).alias("window_start"),
            "event.amount",
            # Cap event time at the record timestamp, so one future-dated event cannot close every window.
            when(occurred_at.isNotNull(), least(occurred_at, "record_ts")).alias(
                "tick"
            ),
        )

    def _advance(self, events_df: DataFrame, batch: BatchId) -> None:
        if self._state.holds(batch):
            return
        state_df = self._state.read_last()
        classified_df = self._with_reasons(
            events_df.drop(*CONTENT_COLUMNS), state_df
        ).checkpoint()
        is_accepted = col("reason").isNull()
        increments_df = classified_df.filter(is_accepted).withColumns(
            {"event_count": lit(1), "clock": col("tick")}
        )
        windows_df = (
            state_df.unionByName(increments_df.select(*state_df.columns))
            .groupBy(*WINDOW)
            .agg(
                *(F.sum(name).alias(name) for name in ("event_count", "amount")),
                F.max("clock").alias("clock"),
            )
            .withColumn(
                "clock", F.max("clock").over(Window.partitionBy(*PARTITION_COLUMNS))
            )
            .checkpoint()
        )
        reasons_df = broadcast_if_small(
            classified_df.filter(~is_accepted).select(*POSITION_COLUMNS, "reason")
        )
        self.diverted.append(events_df.join(reasons_df, POSITION_COLUMNS), batch)
        self.closed.append(windows_df.filter(self._is_closed()), batch)
        # Commit the state last: until it is written, a retried batch computes the same outputs.
        self._state.append(windows_df.filter(~self._is_closed()), batch)

    def _with_reasons(self, events_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Add a ``reason`` column saying why an event goes to the side output. It is null for accepted events."""
        stream_times_df = broadcast_if_small(
            state_df.select(*PARTITION_COLUMNS, "clock").distinct()
        )
        running_max_df = with_running_aggregates(
            events_df,
            PARTITION_COLUMNS,
            ["record_offset"],
            newest=running_max_before("tick"),
        )
        joined_df = running_max_df.join(
            stream_times_df, PARTITION_COLUMNS, "left"
        ).withColumn("clock", greatest("clock", "newest"))
        return joined_df.withColumn(
            "reason",
            when(col("tick").isNull(), NO_EVENT_TIME_REASON).when(
                self._is_closed(), LATE_REASON
            ),
        )
