"""Queries that consume records from the log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from logloom.functions.records import byte_size
from logloom.functions.times import timestamp_literal
from logloom.jobs.positions import DELIVERY_SCHEMA, GroupPositions
from logloom.model import CONTENT_COLUMNS, LOG_ORDER, POSITION_COLUMNS
from logloom.operators import reading
from logloom.operators.keyed import distinct_records
from logloom.operators.offsets import EARLIEST, LATEST, OffsetResetStrategy
from logloom.operators.retention import check_sizes
from logloom.operators.throttling import Throttle
from logloom.operators.traffic import compute_record_sizes
from logloom.session import new_work_folder
from logloom.sources.log import StoredLog
from logloom.sources.stored import StoredTable
from logloom.sources.tables import Tables
from logloom.streaming import consumers
from logloom.streaming.replay import ThrottledReplay
from logloom.streaming.reporting import Callbacks, ReportingRelay
from logloom.streaming.runner import RunOptions


def consume_sensor_readings_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream the sensor topic from the earliest offset into a table of typed readings."""
    readings = Tables(spark, data_dir, options.batch_size).record_stream(
        "sensor-readings"
    )
    return consumers.consume_sensor_readings(
        readings, folder or new_work_folder(spark, "sensor-readings"), options
    )


def subscribe_by_pattern_stream(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "^order.*",
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream every topic whose name matches ``pattern``, discovering topics dynamically."""
    records = Tables(spark, data_dir, options.batch_size).record_stream()
    return consumers.subscribe(
        records,
        folder or new_work_folder(spark, "subscription"),
        pattern=pattern,
        options=options,
    )


def tail_from_latest_stream(
    spark: SparkSession,
    data_dir: str,
    joined_at: str = "2025-03-10 00:00:00",
    stopped_at: str = "2025-03-13 00:00:00",
) -> DataFrame:
    """Simulate a group that joins at the latest offset, stops and restarts, and return each run's delivered records."""
    records = Tables(spark, data_dir).records()
    history, while_running, while_stopped = reading.split_into_increments(
        records, [timestamp_literal(joined_at), timestamp_literal(stopped_at)]
    )
    folder = new_work_folder(spark, "tail")
    log = StoredLog(spark, f"{folder}/log")
    log.store(history)
    initial_consumer = consumers.GroupConsumer(folder, log.read(), "tail", start=LATEST)
    log.store(while_running)
    initial_consumer.run(log.read_stream())

    log.store(while_stopped)
    restarted_consumer = consumers.GroupConsumer(
        folder, log.read(), "tail", start=LATEST
    )
    restarted_consumer.run(log.read_stream())
    return restarted_consumer.delivered.read()


def delivery_reports_stream(
    spark: SparkSession,
    data_dir: str,
    callbacks: Callbacks = Callbacks(),
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Relay the log to a sink that rejects oversized records, and aggregate the batch delivery reports by partition."""
    tables = Tables(spark, data_dir, options.batch_size)
    size_check = partial(check_sizes, configs=tables.read("topic_configs"))
    relay = ReportingRelay(
        spark, folder or new_work_folder(spark, "relay"), size_check, callbacks
    )
    relay.run(tables.record_stream(), options)
    return relay.totals()


def throttled_replay_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Replay the whole log in numbered batches, each limited to a third of the total records and bytes."""
    tables = Tables(spark, data_dir, options.batch_size)
    sizes = distinct_records(compute_record_sizes(tables.records()))
    record_count, total_bytes = sizes.agg(
        count("*"), zeroifnull(F.sum("value_bytes"))
    ).first()
    replay = ThrottledReplay(spark, folder or new_work_folder(spark, "replay"))
    replay.run(
        tables.record_stream(),
        None,
        Throttle(max((record_count + 2) // 3, 1), (total_bytes + 2) // 3),
        options,
    )
    value_bytes = byte_size("record_value").alias("value_bytes")
    return replay.destination.read().select(
        *POSITION_COLUMNS, "record_key", "record_value", value_bytes, "batch_no"
    )


def read_assigned_partitions(
    spark: SparkSession,
    data_dir: str,
    topic: str = "order-events",
    partitions: Sequence[int] | None = (0, 2),
    start: OffsetResetStrategy | int = 500,
) -> DataFrame:
    """Read the given partitions from ``start`` to their end offsets, without using a consumer group."""
    records = reading.read_partitions(
        Tables(spark, data_dir).records(), topic, partitions, start
    )
    return records.select(*LOG_ORDER, "start_offset", *CONTENT_COLUMNS)


def bounded_read(
    spark: SparkSession, data_dir: str, topic: str = "order-events", limit: int = 1000
) -> DataFrame:
    """Read up to ``limit`` records from the beginning of a topic, and report the total number of available offsets."""
    records = reading.read_partitions(
        Tables(spark, data_dir).records(), topic, limit=limit
    )
    return records.select(
        "read_no", *LOG_ORDER, "record_key", "record_value", "available"
    )


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    uncommitted: OffsetResetStrategy = EARLIEST,
    folder: str | None = None,
) -> DataFrame:
    """Resume each group from its committed offsets, consume its backlog in polls of 500, and save its new offsets."""
    tables = Tables(spark, data_dir)
    folder = folder or new_work_folder(spark, "resume")
    delivered = StoredTable(spark, f"{folder}/delivered", DELIVERY_SCHEMA)
    positions = GroupPositions(spark, f"{folder}/positions")
    positions.start_from(tables.read("offset_commits"))
    positions.consume(tables.records(), delivered.append, uncommitted)
    return delivered.read()
