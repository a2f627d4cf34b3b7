"""Streaming monitors that maintain stored reports on consumer lag, propagation of new rows, and throughput."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, forall, lit, max_by, sequence, to_date

from logloom.functions.times import add_seconds
from logloom.model import GROUP_PARTITION_COLUMNS, POSITION_COLUMNS
from logloom.operators import traffic
from logloom.operators.keyed import union_all
from logloom.operators.lag import compute_topic_lag
from logloom.operators.propagation import (
    COMPLETE,
    DEADLINE_S,
    ROW_KEY_COLUMNS,
    with_arrival_times,
)
from logloom.operators.skew import broadcast_if_small
from logloom.sources.keyed_table import KeyedTable, AggregateTable
from logloom.sources.stored import BatchId, StoredTable
from logloom.streaming.once import run_deduplicated_by_offset
from logloom.streaming.runner import RunOptions, run_batches

LAG_SCHEMA = """
    group_id string, topic string, total_lag bigint,
    partitions_behind bigint, partitions_caught_up bigint, partitions_without_commit bigint
"""

ARRIVAL_SCHEMA = """
    source_table string, row_id bigint, created_at timestamp_ntz,
    logged_at timestamp_ntz, indexed_at timestamp_ntz, outcome string
"""

_OBSERVATION_SCHEMA = "source_table string, row_id bigint, stage string, seen_at timestamp_ntz, seen_on date"
_SOURCE_STAGE = "source"


class LagMonitor:
    """Reports each consumer group's lag after every batch.

    The state is one end offset per partition and one committed offset per group and partition.
    """

    def __init__(self, spark: SparkSession, folder: str, configs: DataFrame) -> None:
        self.folder = folder
        self._reports = StoredTable(spark, f"{folder}/reports", LAG_SCHEMA)
        self._configs = configs

    def run(
        self, records: DataFrame, commits: DataFrame, options: RunOptions = RunOptions()
    ) -> None:
        """Consume a stream of records and a stream of offset commits."""
        # Records have no consumer group, so the rows with a null group_id track the partitions' end offsets.
        latest_offsets_df = (
            union_all([records.select(*POSITION_COLUMNS), commits])
            .groupBy(*GROUP_PARTITION_COLUMNS)
            .agg(
                F.max("record_offset").alias("record_offset"),
                max_by("committed_offset", "commit_id").alias("committed_offset"),
            )
        )
        run_batches(
            latest_offsets_df,
            self._report,
            self.folder,
            options,
            output_mode="complete",
            pin=True,
        )

    def read(self) -> DataFrame:
        """Return the latest lag report."""
        return self._reports.read_last()

    def _report(self, latest_offsets_df: DataFrame, batch_id: BatchId) -> None:
        is_end_offset = col("group_id").isNull()
        committed_df = latest_offsets_df.filter(~is_end_offset).drop("record_offset")
        self._reports.append(
            compute_topic_lag(
                latest_offsets_df.filter(is_end_offset), committed_df, self._configs
            ),
            batch_id,
        )


class PropagationMonitor:
    """Checks that each inserted row reaches the log and the index before its deadline.

    A watermarked stream-stream join would drop late data and leave the newest rows unresolved. Instead, all stage
    events are stored, partitioned by date, and each batch recomputes only the rows it affects, reading the partitions
    around its own event times. Outcomes therefore always reflect all data received so far.
    """

    def __init__(
        self, spark: SparkSession, folder: str, deadline_s: int = DEADLINE_S
    ) -> None:
        self.folder = folder
        self.deadline_s = deadline_s
        self.outcomes = KeyedTable(
            spark, f"{folder}/outcomes", ARRIVAL_SCHEMA, ROW_KEY_COLUMNS
        )
        self._sightings = StoredTable(
            spark, f"{folder}/sightings", _OBSERVATION_SCHEMA, ["seen_on"]
        )

    def run(
        self, inserts: DataFrame, seen: DataFrame, options: RunOptions = RunOptions()
    ) -> None:
        """Consume a stream of inserts (`get_inserted_rows`) and a stream of their stage events (`get_stage_events`)."""
        source_events_df = inserts.select(
            *ROW_KEY_COLUMNS,
            lit(_SOURCE_STAGE).alias("stage"),
            col("created_at").alias("seen_at"),
        )
        events_df = source_events_df.unionByName(seen).dropna(subset=["seen_at"])
        run_batches(events_df, self._update, self.folder, options, pin=True)

    def overdue(self, now: Column) -> DataFrame:
        """Return the rows that are past their deadline at ``now`` and have not reached both stages."""
        is_past_deadline = add_seconds("created_at", self.deadline_s) < now
        return self.outcomes.read().filter(
            is_past_deadline & (col("outcome") != COMPLETE)
        )

    def _update(self, events_df: DataFrame, batch_id: BatchId) -> None:
        self._sightings.append(
            events_df.distinct().withColumn("seen_on", to_date("seen_at")), batch_id
        )
        # Safe to collect: at most one row per calendar date, regardless of the number of events.
        dates_df = events_df.select(
            explode(_dates_in_range("seen_at", -self.deadline_s, self.deadline_s))
        ).distinct()
        dates = [date for (date,) in dates_df.collect()]
        batch_keys_df = broadcast_if_small(
            events_df.select(*ROW_KEY_COLUMNS).distinct()
        )
        history_df = (
            self._sightings.read()
            .filter(col("seen_on").isin(dates))
            .join(batch_keys_df, ROW_KEY_COLUMNS, "left_semi")
        )
        # A row whose deadline window extends outside the partitions read cannot be affected by this batch.
        is_covered = forall(
            _dates_in_range("seen_at", 0, self.deadline_s),
            lambda date: date.isin(dates),
        )
        affected_df = history_df.filter((col("stage") == _SOURCE_STAGE) & is_covered)
        inserts_df = affected_df.select(
            *ROW_KEY_COLUMNS, col("seen_at").alias("created_at")
        )
        self.outcomes.upsert(
            with_arrival_times(
                inserts_df,
                history_df.filter(col("stage") != _SOURCE_STAGE),
                self.deadline_s,
            ),
            batch_id,
        )


def monitor_topic_throughput(
    records: DataFrame,
    folder: str,
    options: RunOptions = RunOptions(),
    window_s: int = 60,
) -> DataFrame:
    """Maintain a table of record and byte counts per topic and window. Late records are never dropped."""
    sizes_df = traffic.compute_record_sizes(records).drop("key_bytes")
    aggregate = partial(traffic.window_volumes, window_s=window_s)
    return traffic.with_volume_rates(
        _run_windowed_aggregation(
            sizes_df, POSITION_COLUMNS, aggregate, "topic", folder, options
        ),
        window_s,
    )


def monitor_processing_rates(
    attempts: DataFrame,
    folder: str,
    options: RunOptions = RunOptions(),
    window_s: int = 300,
    slide_s: int = 60,
) -> DataFrame:
    """Maintain a table of successes and failures per consumer group and sliding window."""
    outcomes_df = attempts.select(
        "attempt_id", "group_id", "processed_at", "error_message"
    )
    aggregate = partial(traffic.window_outcomes, window_s=window_s, slide_s=slide_s)
    windows_df = _run_windowed_aggregation(
        outcomes_df, ["attempt_id"], aggregate, "group_id", folder, options
    )
    return traffic.with_outcome_rates(windows_df, window_s)


def _run_windowed_aggregation(
    stream_df: DataFrame,
    position_columns: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    group_column: str,
    folder: str,
    options: RunOptions,
) -> DataFrame:
    """Merge each batch's partial sums into a stored table, so that windows without new records cost nothing."""
    schema = aggregate(stream_df).schema
    keys = ["window_start", group_column]
    merge_functions = {name: F.sum for name in schema.names if name not in keys}
    table = AggregateTable(
        stream_df.sparkSession, f"{folder}/windows", schema, keys, **merge_functions
    )
    run_deduplicated_by_offset(
        stream_df,
        lambda batch_df, batch_id: table.upsert(aggregate(batch_df), batch_id),
        folder,
        options,
        position_columns,
    )
    return table.read()


def _dates_in_range(time_column: str, start_offset_s: int, end_offset_s: int) -> Column:
    return sequence(
        to_date(add_seconds(time_column, start_offset_s)),
        to_date(add_seconds(time_column, end_offset_s)),
    )
