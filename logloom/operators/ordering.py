"""Per-key record ordering: status histories, status transitions and sequence number checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from logloom.functions import json_values
from logloom.functions.records import non_empty_key
from logloom.functions.times import seconds_between
from logloom.model import BUSINESS_EVENT_SCHEMA, LOG_ORDER, SENSOR_READING_SCHEMA
from logloom.operators.keyed import get_first_per_key
from logloom.operators.running import previous_row, row_number, with_running_aggregates
from logloom.operators.skew import SLICE_COLUMN, RangeSlicer


def build_status_histories(records: DataFrame) -> DataFrame:
    """Concatenate each key's deduplicated statuses in log order (``placed>paid>...``) for one order event topic."""
    events = json_values.decode(
        records.filter(non_empty_key().isNotNull()), BUSINESS_EVENT_SCHEMA
    ).select(
        col("record_key").alias("order_key"),
        "event_id",
        when(col("event_id").isNull(), struct(*LOG_ORDER)).alias("alone"),
        *LOG_ORDER,
        "status",
    )
    events = events.filter(col("status").isNotNull())
    deduplicated = (
        get_first_per_key(events, ["order_key", "event_id", "alone"], LOG_ORDER)
        .drop("event_id", "alone")
        .checkpoint()
    )
    sliced = RangeSlicer(deduplicated, ["order_key"], LOG_ORDER).assign(deduplicated)
    partial_histories = sliced.select(
        "order_key",
        SLICE_COLUMN,
        struct(*LOG_ORDER).alias("start"),
        lit(1).alias("event_count"),
        *(
            col("status").alias(name)
            for name in ("history", "first_status", "latest_status")
        ),
    )
    # Sort and concatenate per slice first, so the final aggregation only merges a few partial results per hot key.
    return _concat_histories(
        _concat_histories(partial_histories, "order_key", SLICE_COLUMN), "order_key"
    ).drop("start")


def get_status_transitions(updates: DataFrame) -> DataFrame:
    """Return each order update with its row number in the customer's history and the order's previous status."""
    valid_updates = (
        updates.dropna(subset=["customer_id", "order_id", "status"])
        .dropDuplicates(["update_id"])
        .checkpoint()
    )
    order_keys = ["customer_id", "order_id"]
    with_previous = with_running_aggregates(
        valid_updates,
        order_keys,
        ["update_id"],
        before=previous_row("status", "occurred_at"),
    )
    return with_running_aggregates(
        with_previous, ["customer_id"], ["update_id"], history_no=row_number()
    ).select(
        "update_id",
        "customer_id",
        "order_id",
        "history_no",
        col("before.status").alias("previous_status"),
        "status",
        seconds_between("before.occurred_at", "occurred_at").alias(
            "seconds_since_previous"
        ),
    )


def check_sequence_numbers(records: DataFrame) -> DataFrame:
    """Count out-of-order, repeated and missing ``sequence`` numbers per partition and key of one topic.

    Ordering is only guaranteed within a partition, so records are never compared across partitions.
    """
    keys = ["partition_no", "record_key"]
    decoded = json_values.decode(
        records.filter(non_empty_key().isNotNull()), SENSOR_READING_SCHEMA
    )
    sequenced_records = (
        decoded.select(*keys, "record_offset", "sequence")
        .dropna()
        .distinct()
        .checkpoint()
    )
    sequence = col("sequence")
    previous_sequence = col("before.sequence")
    expected_count = F.max(sequence).cast("decimal(20, 0)") - F.min(sequence) + 1
    return (
        with_running_aggregates(
            sequenced_records, keys, ["record_offset"], before=previous_row("sequence")
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("record_count"),
            count_if(sequence < previous_sequence).alias("inversions"),
            count_if(sequence == previous_sequence).alias("repeats"),
            F.min(sequence).alias("min_sequence"),
            F.max(sequence).alias("max_sequence"),
            (expected_count - count_distinct(sequence))
            .try_cast("bigint")
            .alias("missing_sequences"),
        )
        .withColumn("in_order", col("inversions") == 0)
    )


def _concat_histories(partial_histories: DataFrame, *keys: str) -> DataFrame:
    sorted_histories = sort_array(collect_list(struct("start", "history")))
    return partial_histories.groupBy(*keys).agg(
        F.min("start").alias("start"),
        F.sum("event_count").alias("event_count"),
        array_join(sorted_histories["history"], ">").alias("history"),
        min_by("first_status", "start").alias("first_status"),
        max_by("latest_status", "start").alias("latest_status"),
    )
