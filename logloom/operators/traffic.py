"""Log volume, throughput and key distribution metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
    window,
    xxhash64,
)

from logloom.functions.records import byte_size, key_hash, key_partition
from logloom.functions.times import floor_time, seconds_between, to_micros
from logloom.model import PARTITION_COLUMNS, POSITION_COLUMNS
from logloom.operators.audits import succeeded
from logloom.operators.keyed import distinct_records
from logloom.operators.skew import broadcast_if_small

BYTES_PER_MB = 1 << 20

# 2^16 HyperLogLog registers give a standard error of 0.4 percent.
_SKETCH_BITS = 16


def compute_record_sizes(records: DataFrame) -> DataFrame:
    """Project records to position, timestamp and byte sizes to avoid shuffling keys and values."""
    size_columns = [
        byte_size("record_key").alias("key_bytes"),
        byte_size("record_value").alias("value_bytes"),
    ]
    return records.select(*POSITION_COLUMNS, "record_ts", *size_columns)


def compute_partition_sizes(records: DataFrame) -> DataFrame:
    """Return each partition's key and value bytes and its share of the topic's total."""
    record_bytes = col("key_bytes") + col("value_bytes")
    return (
        distinct_records(compute_record_sizes(records))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("record_count"),
            F.sum("key_bytes").alias("key_bytes"),
            F.sum("value_bytes").alias("value_bytes"),
            F.sum(record_bytes).alias("total_bytes"),
            F.max(record_bytes).alias("largest_record_bytes"),
        )
        .withColumn(
            "topic_share",
            try_divide(
                "total_bytes", F.sum("total_bytes").over(Window.partitionBy("topic"))
            ),
        )
    )


def compute_topic_throughput(records: DataFrame) -> DataFrame:
    """Return each topic's average throughput in records and megabytes per second, and its peak second."""
    per_second_df = (
        distinct_records(compute_record_sizes(records))
        .groupBy("topic", floor_time("record_ts", 1).alias("second"))
        .agg(
            count("*").alias("records"),
            F.sum("value_bytes").alias("bytes"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
    )
    span_s = seconds_between(F.min("first_ts"), F.max("last_ts"))
    return per_second_df.groupBy("topic").agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("value_bytes"),
        span_s.alias("span_s"),
        try_divide(F.sum("records"), span_s).alias("records_per_s"),
        try_divide(F.sum("bytes") / BYTES_PER_MB, span_s).alias("mb_per_s"),
        F.max("records").alias("peak_records_per_s"),
        max_by("second", struct("records", -to_micros("second"))).alias("peak_second"),
    )


def window_volumes(sizes: DataFrame, window_s: int = 60) -> DataFrame:
    """Count records and value bytes per topic in tumbling windows.

    ``sizes`` is the deduplicated output of `compute_record_sizes`. Supports streaming.
    """
    grouped = sizes.groupBy("topic", window("record_ts", f"{window_s} seconds"))
    totals_df = grouped.agg(
        count("*").alias("record_count"), F.sum("value_bytes").alias("value_bytes")
    )
    return totals_df.select("topic", _get_window_start(), "record_count", "value_bytes")


def with_volume_rates(volumes: DataFrame, window_s: int = 60) -> DataFrame:
    """Add records and megabytes per second to the output of `window_volumes`."""
    megabytes = col("value_bytes") / BYTES_PER_MB
    return volumes.withColumns(
        {
            "records_per_s": col("record_count") / window_s,
            "mb_per_s": megabytes / window_s,
        }
    )


def window_outcomes(
    attempts: DataFrame, window_s: int = 300, slide_s: int = 60
) -> DataFrame:
    """Count successes and failures per consumer group in sliding windows.

    ``attempts`` must be deduplicated. Supports streaming.
    """
    grouped = attempts.groupBy(
        "group_id", window("processed_at", f"{window_s} seconds", f"{slide_s} seconds")
    )
    totals_df = grouped.agg(
        count_if(succeeded()).alias("succeeded"), count_if(~succeeded()).alias("failed")
    )
    return totals_df.select("group_id", _get_window_start(), "succeeded", "failed")


def with_outcome_rates(outcomes: DataFrame, window_s: int = 300) -> DataFrame:
    """Add successes per second and the failure rate to the output of `window_outcomes`."""
    successes = col("succeeded")
    failures = col("failed")
    return outcomes.withColumns(
        {
            "records_per_s": successes / window_s,
            "failure_share": failures / (successes + failures),
        }
    )


def find_top_keys(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent keys per partition, with their shares of the partition and the topic."""
    key_counts_df = _count_records_per_key(
        records.filter(col("topic").isNotNull() & col("partition_no").isNotNull())
    )
    # Both uses of the counts share a scan only if their filters match, so rank null keys last instead of filtering.
    rank_order = col("record_key").isNull(), desc("record_count"), "record_key"
    key_rank = row_number().over(
        Window.partitionBy(*PARTITION_COLUMNS).orderBy(*rank_order)
    )
    # Filtering on the rank lets each task keep only its local top keys before the shuffle.
    top_keys_df = (
        key_counts_df.withColumn("key_rank", key_rank)
        .filter(col("key_rank") <= top_n)
        .dropna(subset=["record_key"])
    )
    totals_df = (
        key_counts_df.groupBy(*PARTITION_COLUMNS)
        .agg(F.sum("record_count").alias("in_partition"))
        .withColumn("in_topic", F.sum("in_partition").over(Window.partitionBy("topic")))
    )
    return top_keys_df.join(totals_df, PARTITION_COLUMNS).select(
        *PARTITION_COLUMNS,
        "key_rank",
        "record_key",
        "record_count",
        (col("record_count") / col("in_partition")).alias("partition_share"),
        (col("record_count") / col("in_topic")).alias("topic_share"),
    )


def estimate_key_cardinality(records: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct keys per topic. HLL sketches are mergeable and ignore duplicates."""
    # Hash the keys first, because the sketch would skip the empty key.
    daily_sketches_df = (
        records.dropna(subset=["record_key"])
        .groupBy("topic", to_date("record_ts").alias("record_date"))
        .agg(hll_sketch_agg(xxhash64("record_key"), _SKETCH_BITS).alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("topic").orderBy("record_date")
    )
    return daily_sketches_df.select(
        "topic",
        "record_date",
        hll_sketch_estimate("sketch").alias("distinct_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_keys_to_date"),
    )


def compute_resize_impact(
    records: DataFrame, old_count: int, new_count: int
) -> DataFrame:
    """Count the keys and records per topic that would map to a different partition under the new partition count."""
    key_counts_df = _count_records_per_key(
        records.dropna(subset=["record_key"]), ["topic"]
    ).withColumn("hash", key_hash("record_key"))
    is_moved = col("hash") % old_count != col("hash") % new_count
    return key_counts_df.groupBy("topic").agg(
        count("*").alias("distinct_keys"),
        count_if(is_moved).alias("moved_keys"),
        (count_if(is_moved) / count("*")).alias("moved_key_share"),
        F.sum("record_count").alias("keyed_records"),
        F.sum(when(is_moved, col("record_count")).otherwise(0)).alias("moved_records"),
    )


def audit_routing(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Count, per partition, records whose key hashes to another partition and keys that span multiple partitions."""
    partition_counts_df = configs.filter(col("partition_count") > 0).select(
        "topic", "partition_count"
    )
    is_misrouted = col("partition_no") != col("home")
    return (
        _count_records_per_key(records.dropna(subset=["record_key"]))
        .join(broadcast_if_small(partition_counts_df), "topic")
        .withColumn(
            "partitions_of_key",
            count("*").over(Window.partitionBy("record_key", "topic")),
        )
        .withColumn("home", key_partition("record_key", col("partition_count")))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("record_count").alias("keyed_records"),
            F.sum(when(is_misrouted, col("record_count")).otherwise(0)).alias(
                "misrouted_records"
            ),
            count("*").alias("distinct_keys"),
            count_if(col("partitions_of_key") > 1).alias("split_keys"),
        )
    )


def _get_window_start() -> Column:
    return col("window.start").cast("timestamp_ntz").alias("window_start")


def _count_records_per_key(
    records: DataFrame, group_columns: Sequence[str] = tuple(PARTITION_COLUMNS)
) -> DataFrame:
    deduplicated_df = records.select(*POSITION_COLUMNS, "record_key").distinct()
    return deduplicated_df.groupBy(*group_columns, "record_key").agg(
        count("*").alias("record_count")
    )
