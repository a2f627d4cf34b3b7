"""Queries for log offset ranges, consumer lag and offset resets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logloom.jobs.positions import GroupPositions
from logloom.operators import lag, offsets
from logloom.operators.offsets import EARLIEST, LATEST, Reset, get_current_positions
from logloom.session import new_work_folder
from logloom.sources.tables import Tables
from logloom.streaming.runner import RunOptions
from logloom.streaming.watches import LagMonitor

# Replay all order events through the fraud scan, and skip the sensor archive's backlog.
PLANNED_RESETS = (
    Reset("fraud-scan", "order-events", EARLIEST),
    Reset("sensor-archive", "sensor-readings", LATEST),
)


def partition_log_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's earliest offset, next offset and stored record count."""
    tables = Tables(spark, data_dir)
    return offsets.summarize_log_state(tables.records(), tables.read("topic_configs"))


def topic_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user and system topics with the end offsets of their partitions."""
    tables = Tables(spark, data_dir)
    return offsets.summarize_topics(tables.records(), tables.read("topic_configs"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag on every partition of its subscribed topics."""
    tables = Tables(spark, data_dir)
    positions = get_current_positions(tables.read("offset_commits"))
    return lag.compute_partition_lag(
        tables.records(), positions, tables.read("topic_configs")
    )


def consumer_lag_watch_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream records and offset commits, and return each group's final total lag per topic."""
    tables = Tables(spark, data_dir, options.batch_size)
    monitor = LagMonitor(
        spark,
        folder or new_work_folder(spark, "lag-watch"),
        tables.read("topic_configs"),
    )
    monitor.run(tables.record_stream(), tables.stream("offset_commits"), options)
    return monitor.read()


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of each group's lag per partition."""
    tables = Tables(spark, data_dir)
    return lag.compute_lag_over_time(
        tables.records(), tables.read("offset_commits"), tables.read("topic_configs")
    )


def persistent_lag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a group's lag increased for at least three consecutive hourly checks."""
    tables = Tables(spark, data_dir)
    return lag.find_lag_growth_episodes(tables.records(), tables.read("offset_commits"))


def plan_offset_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a reset of every group to earliest and to latest, counting the records that would be replayed or skipped."""
    tables = Tables(spark, data_dir)
    positions = get_current_positions(tables.read("offset_commits"))
    return offsets.plan_offset_resets(
        tables.records(), positions, tables.read("topic_configs")
    )


def execute_offset_reset(
    spark: SparkSession,
    data_dir: str,
    resets: Sequence[Reset] = PLANNED_RESETS,
    folder: str | None = None,
) -> DataFrame:
    """Apply offset resets to the stored group positions, and return every position's previous and new offset."""
    tables = Tables(spark, data_dir)
    positions = GroupPositions(spark, folder or new_work_folder(spark, "positions"))
    positions.start_from(tables.read("offset_commits"))
    return positions.reset(
        tables.records(), tables.read("topic_configs"), resets, execute=True
    )
