"""Latency metrics for send acknowledgement, event publishing and event processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, percentile_approx

from logloom.functions import json_values
from logloom.functions.times import MICROS_PER_SECOND, micros_between, seconds_between
from logloom.model import (
    BUSINESS_EVENT_SCHEMA,
    GROUP_TOPIC_COLUMNS,
    LOG_ORDER,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from logloom.operators.audits import get_first_successes, is_delivered
from logloom.operators.keyed import distinct_records
from logloom.operators.percentiles import compute_distribution_stats
from logloom.operators.running import running_max_before, with_running_aggregates

ALLOWED_LATENESS_S = 600

PERCENTILES = {"p50": 0.5, "p99": 0.99}

_MICROS_PER_UNIT = {"ms": 1000, "s": MICROS_PER_SECOND}


def compute_ack_latency(sends: DataFrame) -> DataFrame:
    """Compute exact latency statistics for delivered sends, per topic and producer profile."""
    latencies = sends.filter(is_delivered()).withColumn(
        "micros", micros_between("sent_at", "finished_at")
    )
    stats = compute_distribution_stats(
        latencies.filter(col("micros") >= 0),
        ["topic", "profile"],
        "micros",
        PERCENTILES,
    )
    return stats.select(
        "topic",
        "profile",
        col("count").alias("send_count"),
        *_convert_stats_to_unit("ms"),
    )


def compute_event_delays(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute exact per-topic delay statistics for 'emit' (occurred to emitted) and 'process' (emitted to processed)."""
    event_times = json_values.decode(records, BUSINESS_EVENT_SCHEMA).select(
        *POSITION_COLUMNS, "occurred_at", "emitted_at"
    )
    stage_delays = (
        distinct_records(event_times.filter(col("emitted_at").isNotNull()))
        .join(get_first_successes(attempts), POSITION_COLUMNS, "left")
        .select(
            "topic",
            micros_between("occurred_at", "emitted_at").alias("emit"),
            micros_between("emitted_at", "processed_at").alias("process"),
        )
        .unpivot("topic", ["emit", "process"], "stage", "micros")
    )
    stats = compute_distribution_stats(
        stage_delays, ["topic", "stage"], "micros", PERCENTILES
    )
    return stats.select(
        "topic",
        "stage",
        col("count").alias("record_count"),
        "negative_count",
        *_convert_stats_to_unit("s"),
    )


def compute_end_to_end_latency(
    records: DataFrame, attempts: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute write-to-process latency per group and topic. Percentiles have a rank error of up to 1/``accuracy``."""
    write_times = distinct_records(records.select(*POSITION_COLUMNS, "record_ts"))
    latencies = (
        get_first_successes(attempts, "group_id")
        .join(write_times, POSITION_COLUMNS)
        .withColumn(
            "ms", micros_between("record_ts", "processed_at") / _MICROS_PER_UNIT["ms"]
        )
        .filter(col("ms") >= 0)
    )
    approx_percentiles = percentile_approx("ms", list(PERCENTILES.values()), accuracy)
    return latencies.groupBy(*GROUP_TOPIC_COLUMNS).agg(
        count("*").alias("record_count"),
        avg("ms").alias("mean_ms"),
        F.max("ms").alias("max_ms"),
        *(
            approx_percentiles[index].alias(f"{name}_ms")
            for index, name in enumerate(PERCENTILES)
        ),
    )


def late_events(
    records: DataFrame, allowed_lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Compute each event's lateness against the maximum preceding event time in its partition, and flag late events."""
    event_times = json_values.decode(records, BUSINESS_EVENT_SCHEMA).select(
        *POSITION_COLUMNS, "occurred_at"
    )
    events = distinct_records(
        event_times.filter(col("occurred_at").isNotNull())
    ).checkpoint()
    lateness_s = greatest(seconds_between("occurred_at", "newest_before"), lit(0.0))
    return with_running_aggregates(
        events,
        PARTITION_COLUMNS,
        ["record_offset"],
        newest_before=running_max_before("occurred_at"),
    ).select(
        "topic",
        *LOG_ORDER,
        "occurred_at",
        "newest_before",
        lateness_s.alias("behind_s"),
        (lateness_s > allowed_lateness_s).alias("is_late"),
    )


def _convert_stats_to_unit(unit: str) -> list[Column]:
    return [
        (col(name) / _MICROS_PER_UNIT[unit]).alias(f"{name}_{unit}")
        for name in ["mean", *PERCENTILES, "max"]
    ]
