"""Queries on latency and late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logloom.jobs.rollups import LatencyRollup
from logloom.operators import latency
from logloom.session import new_work_folder
from logloom.sources.tables import Tables
from logloom.streaming.deadlines import (
    ALLOWED_LATENESS_S,
    DEADLINE_S,
    SendDeadlineMonitor,
)
from logloom.streaming.event_windows import EventWindowAggregator
from logloom.streaming.runner import RunOptions


def produce_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median, p99 and maximum acknowledgement latency per producer profile."""
    return latency.compute_ack_latency(Tables(spark, data_dir).read("producer_sends"))


def end_to_end_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute producer-to-consumer latency per consumer group and topic, with approximate percentiles."""
    tables = Tables(spark, data_dir)
    return latency.compute_end_to_end_latency(
        tables.records(), tables.read("consumer_attempts")
    )


def latency_rollups_approx(
    spark: SparkSession,
    data_dir: str,
    range_hours: Sequence[int] = (1, 24, 168),
    folder: str | None = None,
) -> DataFrame:
    """Store hourly acknowledgement latency rollups, then query the trailing hour, day and week at each hour."""
    sends = Tables(spark, data_dir).read("producer_sends")
    rollup = LatencyRollup(spark, folder or new_work_folder(spark, "latency-rollup"))
    rollup.rebuild(sends)
    return rollup.trailing(range_hours)


def send_deadline_stream(
    spark: SparkSession,
    data_dir: str,
    deadline_s: int = DEADLINE_S,
    allowed_lateness_s: int = ALLOWED_LATENESS_S,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Match each acknowledged send in the stream to its first consumption within the deadline, or mark it timed out.

    Without a ``folder`` the stream cannot be resumed, so pending sends are finalized at the end of the input. With
    one they stay pending and are reported with their current status.
    """
    tables = Tables(spark, data_dir, options.batch_size)
    streams = tables.stream("producer_sends"), tables.stream("consumer_attempts")
    monitor = SendDeadlineMonitor(
        spark,
        folder or new_work_folder(spark, "send-deadlines"),
        deadline_s,
        allowed_lateness_s,
    )
    monitor.run(*streams, options)
    if folder:
        return monitor.read()
    monitor.declare_complete()
    monitor.run(*streams, options)
    return monitor.outcomes.read()


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delays between event time, publish time and processing time for order events and payments."""
    tables = Tables(spark, data_dir)
    return latency.compute_event_delays(
        tables.records("order-events", "payments"), tables.read("consumer_attempts")
    )


def flag_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order events that are more than ten minutes behind the maximum event time seen so far in their partition."""
    return latency.late_events(Tables(spark, data_dir).records("order-events")).drop(
        "topic"
    )


def drop_late_events_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream order events into ten-minute event-time windows, diverting late events whose window has closed."""
    events = Tables(spark, data_dir, options.batch_size).record_stream("order-events")
    aggregator = EventWindowAggregator(
        spark, folder or new_work_folder(spark, "event-windows")
    )
    aggregator.run(events, options)
    return aggregator.read()
