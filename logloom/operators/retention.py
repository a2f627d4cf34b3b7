"""Log compaction, time-based retention, message size limits and changelog replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_multiply,
    when,
)

from logloom.functions.records import byte_size
from logloom.functions.times import micros_between
from logloom.model import (
    GROUP_TOPIC_COLUMNS,
    LOG_ORDER,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from logloom.operators.keyed import (
    distinct_records,
    get_last_per_key,
    get_last_record_per_key,
)
from logloom.operators.offsets import get_offset_ranges, get_subscriptions
from logloom.operators.reading import start_offsets
from logloom.operators.skew import broadcast_if_small

DEFAULT_RETENTION_MS = 168 * 3_600_000

TOO_LARGE = "record_too_large"


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record per key and all null-key records, with the number of records each ``superseded``."""
    # Group null-key records by position so that they are not compacted together.
    null_key_position = when(col("record_key").isNull(), struct(*LOG_ORDER))
    latest_records = get_last_record_per_key(
        records.withColumn("_alone", null_key_position),
        ["record_key", "topic", "_alone"],
    )
    return latest_records.withColumn("superseded", col("records") - 1).drop(
        "_alone", "records"
    )


def filter_compacted_topics(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the records of topics configured for compaction."""
    return records.join(
        broadcast_if_small(configs.filter(_is_compacted())), "topic", "left_semi"
    )


def replay_changelog(changelog: DataFrame) -> DataFrame:
    """Return the latest total per key of one changelog topic. A tombstone (null value) deletes the key."""
    value = col("record_value")
    valid_changes = changelog.filter(
        col("record_key").isNotNull()
        & (value.isNull() | value.rlike(r"\A-?[0-9]{1,18}\z"))
    )
    totals = valid_changes.select(
        col("record_key").alias("state_key"),
        value.try_cast("bigint").alias("total"),
        *LOG_ORDER,
    )
    return get_last_per_key(totals, ["state_key"], LOG_ORDER).filter(
        col("total").isNotNull()
    )


def with_expiry(records: DataFrame, configs: DataFrame, now: Column) -> DataFrame:
    """Add an ``expired`` flag for records older than their topic's retention period as of ``now``."""
    retention_ms = coalesce("retention_ms", lit(DEFAULT_RETENTION_MS))
    exceeds_retention = micros_between("record_ts", now) > try_multiply(
        retention_ms, lit(1000)
    )
    is_expired = coalesce(
        exceeds_retention & (retention_ms >= 0) & ~_is_compacted(), lit(False)
    )
    return records.join(broadcast_if_small(configs), "topic", "left").select(
        *records.columns, is_expired.alias("expired")
    )


def build_retention_report(
    records: DataFrame, configs: DataFrame, now: Column
) -> DataFrame:
    """Return each partition's retained and expired record counts, and its earliest offset after retention."""
    is_expired = col("expired")
    ranges = get_offset_ranges(
        with_expiry(distinct_records(records), configs, now),
        count_if(~is_expired).alias("kept"),
        count_if(is_expired).alias("expired"),
        F.min(when(~is_expired, col("record_offset"))).alias("first_kept"),
    )
    return ranges.select(
        *PARTITION_COLUMNS,
        "kept",
        "expired",
        col("earliest_offset").alias("old_earliest"),
        coalesce("first_kept", "next_offset").alias("new_earliest"),
        "next_offset",
    )


def assess_data_loss_risk(
    records: DataFrame, positions: DataFrame, configs: DataFrame, now: Column
) -> DataFrame:
    """Count unread records per group and declared topic, and how many retention would delete as of ``now``."""
    flagged_records = with_expiry(
        distinct_records(records.select(*POSITION_COLUMNS, "record_ts")), configs, now
    )
    start_positions = broadcast_if_small(start_offsets(records, positions))
    unread = flagged_records.join(start_positions, PARTITION_COLUMNS).filter(
        col("record_offset") >= col("start_offset")
    )
    counts = unread.groupBy(*GROUP_TOPIC_COLUMNS).agg(
        count("*").alias("unread_records"),
        F.min("record_ts").alias("oldest_unread_ts"),
        count_if("expired").alias("expiring_records"),
    )
    return (
        get_subscriptions(positions)
        .join(configs, "topic", "left_semi")
        .join(counts, GROUP_TOPIC_COLUMNS, "left")
        .fillna(0)
        .withColumn("at_risk", col("expiring_records") > 0)
    )


def check_sizes(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Add ``value_bytes``, the topic's ``max_message_bytes``, and an ``error`` for records that exceed the limit."""
    with_limits = records.join(
        broadcast_if_small(configs.select("topic", "max_message_bytes")),
        "topic",
        "left",
    )
    value_bytes = byte_size("record_value")
    return with_limits.withColumns(
        {
            "value_bytes": value_bytes,
            "error": when(value_bytes > col("max_message_bytes"), TOO_LARGE),
        }
    )


def _is_compacted() -> Column:
    return col("cleanup_policy").eqNullSafe("compact")
