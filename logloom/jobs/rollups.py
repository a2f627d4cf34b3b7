"""Hourly rollups of acknowledgement latency, used to query any range of hours without scanning the raw sends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
)

from logloom.functions.times import floor_time, timestamp_literal, micros_between
from logloom.operators.skew import broadcast_if_small
from logloom.sources.keyed_table import AggregateTable
from logloom.sources.stored import BatchId

PERCENTILES = {"p50_ms": 0.5, "p99_ms": 0.99}

# A sketch retains fewer than 3 * SKETCH_SIZE values. Its rank error is below 0.14% with 99% confidence.
SKETCH_SIZE = 2048

SUMMARY_SCHEMA = """
    topic string, hour_start timestamp_ntz, send_count bigint, total_us decimal(38), max_us bigint, sketch binary
"""

_HOUR = timedelta(hours=1)
_MERGE_AGGREGATES = {
    "send_count": F.sum,
    "total_us": F.sum,
    "max_us": F.max,
    "sketch": kll_merge_agg_bigint,
}


class LatencyRollup:
    """Stores one summary per topic and send hour: exact count, sum and maximum, plus a KLL sketch for percentiles.

    Unlike percentiles, sketches can be merged, and merging them loses no accuracy.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.summaries = AggregateTable(
            spark, path, SUMMARY_SCHEMA, ["topic", "hour_start"], **_MERGE_AGGREGATES
        )

    def add(self, sends: DataFrame, batch: BatchId | None = None) -> None:
        """Merge sends from any hours into the rollup, skipping failed sends and null or negative latencies."""
        self.summaries.upsert(_summarise_by_hour(sends), batch)

    def rebuild(self, sends: DataFrame) -> None:
        """Like `add`, but overwrite all existing summaries."""
        self.summaries.replace(_summarise_by_hour(sends))

    def between(
        self,
        topic: str,
        start: datetime,
        end: datetime,
        percentiles: Mapping[str, float] = PERCENTILES,
    ) -> DataFrame:
        """Return one row of latency statistics for a topic over the hours ``[start, end)``, or none without sends."""
        if any((bound - datetime.min) % _HOUR for bound in (start, end)):
            raise ValueError("a range begins and ends on the hour")
        hour = col("hour_start")
        in_range = (
            (col("topic") == topic)
            & (hour >= timestamp_literal(start.isoformat()))
            & (hour < timestamp_literal(end.isoformat()))
        )
        return _compute_latency_stats(
            self.summaries.read().filter(in_range).groupBy("topic"), percentiles
        )

    def trailing(
        self,
        window_hours: Sequence[int],
        percentiles: Mapping[str, float] = PERCENTILES,
    ) -> DataFrame:
        """Return per-topic statistics for the ``range_hours`` before ``range_end``, the end of each hour with sends."""
        summaries_df = self.summaries.read().withColumn(
            "range_hours", explode(lit(list(window_hours)))
        )
        exploded_df = summaries_df.withColumn(
            "later", explode(sequence(lit(1), "range_hours"))
        )
        exploded_df = exploded_df.withColumn(
            "range_end", col("hour_start") + col("later") * _HOUR
        )
        range_ends_df = self.summaries.read().select(
            "topic", (col("hour_start") + _HOUR).alias("range_end")
        )
        matched_df = exploded_df.join(
            broadcast_if_small(range_ends_df), ["topic", "range_end"], "semi"
        )
        return _compute_latency_stats(
            matched_df.groupBy("topic", "range_end", "range_hours"), percentiles
        )


def _summarise_by_hour(sends: DataFrame) -> DataFrame:
    latency = micros_between("sent_at", "finished_at")
    valid_df = sends.filter(col("error_name").isNull() & (latency >= 0))
    return valid_df.groupBy(
        "topic", floor_time("sent_at", _HOUR.seconds).alias("hour_start")
    ).agg(
        count("*").alias("send_count"),
        F.sum(latency.cast("decimal(38)")).alias("total_us"),
        F.max(latency).alias("max_us"),
        kll_sketch_agg_bigint(latency, SKETCH_SIZE).alias("sketch"),
    )


def _compute_latency_stats(
    summaries: GroupedData, percentiles: Mapping[str, float]
) -> DataFrame:
    merged_df = summaries.agg(
        *(agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items())
    )
    stats_us = {
        "mean_ms": col("total_us").cast("double") / col("send_count"),
        "max_ms": col("max_us"),
    }
    for name, rank in percentiles.items():
        stats_us[name] = kll_sketch_get_quantile_bigint("sketch", lit(float(rank)))
    stats_ms_df = merged_df.withColumns(
        {name: value / 1000 for name, value in stats_us.items()}
    )
    return stats_ms_df.drop("total_us", "max_us", "sketch")
