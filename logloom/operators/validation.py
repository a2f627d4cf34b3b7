"""Validate order events, upcast older schema versions and deduplicate by event id."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    struct,
    when,
)

from logloom.functions.json_values import absent, decode, encode, field, parse, readable
from logloom.functions.planning import with_pushdown_barrier
from logloom.functions.records import non_empty_key
from logloom.functions.times import format_iso_utc
from logloom.model import (
    BUSINESS_EVENT_SCHEMA,
    LOG_ORDER,
    ORDER_EVENT_TYPE,
    POSITION_COLUMNS,
)
from logloom.operators.keyed import get_first_record_per_key

UNDECODABLE = "undecodable"
MISSING_FIELD = "missing_field"
INVALID_ENUM = "invalid_enum"
INVALID_VALUE = "invalid_value"
UNKNOWN_VERSION = "unknown_version"

# Required fields and allowed statuses for order events.
REQUIRED_FIELDS = [
    "event_id",
    "occurred_at",
    "data.order_id",
    "data.status",
    "data.amount",
]
ORDER_STATUSES = [
    "created",
    "placed",
    "paid",
    "packed",
    "shipped",
    "delivered",
    "cancelled",
]

KNOWN_VERSIONS = [1, 2, 3]


def check_order_events(records: DataFrame) -> DataFrame:
    """Add ``event_id`` and ``error``, the first failed validation rule or null if valid. Supports streaming."""
    has_valid_values = (
        field("event_id").isNotNull()
        & field("data.order_id").isNotNull()
        & field("occurred_at", "timestamp_ntz").isNotNull()
        & (field("data.amount", "double") >= 0)
    )
    error = (
        when(~readable(), UNDECODABLE)
        .when(reduce(operator.or_, map(absent, REQUIRED_FIELDS)), MISSING_FIELD)
        .when(_violates_rule(field("data.status").isin(ORDER_STATUSES)), INVALID_ENUM)
        .when(_violates_rule(has_valid_values), INVALID_VALUE)
    )
    validated_df = parse(records).select(
        *records.columns, field("event_id").alias("event_id"), error.alias("error")
    )
    return with_pushdown_barrier(validated_df, "error")


def upcast_order_events(records: DataFrame) -> DataFrame:
    """Add ``event``, upcast to the current schema, and ``error`` for undecodable values or unknown versions.

    Version 2 added source, emitted_at and currency, which are filled with defaults for older events. Version 3
    encodes the amount as a string. An event without a version is treated as version 1.
    """
    version = coalesce(field("event_version", "bigint"), lit(1))
    amount_from_string = regexp_extract(
        field("data.amount"), r"\A-?[0-9]+(\.[0-9]+)?\z", 0
    ).try_cast("double")
    event = struct(
        version.try_cast("int").alias("from_version"),
        field("event_id").alias("event_id"),
        field("occurred_at", "timestamp_ntz").alias("occurred_at"),
        coalesce(field("emitted_at", "timestamp_ntz"), "record_ts").alias("emitted_at"),
        coalesce(field("source"), lit("unknown")).alias("source"),
        field("data.order_id").alias("order_id"),
        field("data.customer_id").alias("customer_id"),
        field("data.status").alias("status"),
        coalesce(
            field("data.amount", "double"), when(version == 3, amount_from_string)
        ).alias("amount"),
        coalesce(field("data.currency"), lit("USD")).alias("currency"),
    )
    error = when(~readable(), UNDECODABLE).when(
        ~version.isin(KNOWN_VERSIONS), UNKNOWN_VERSION
    )
    return parse(records).select(
        *records.columns, event.alias("event"), error.alias("error")
    )


def check_after_upcasting(records: DataFrame) -> DataFrame:
    """Upcast events of any known version, then apply `check_order_events`. Values are re-encoded as version 2."""
    data = struct(
        *(
            f"event.{name}"
            for name in ("order_id", "customer_id", "status", "amount", "currency")
        )
    )
    v2_value = encode(
        "event.event_id",
        lit(ORDER_EVENT_TYPE).alias("event_type"),
        lit(2).alias("event_version"),
        "event.source",
        *(
            format_iso_utc(f"event.{name}").alias(name)
            for name in ("occurred_at", "emitted_at")
        ),
        data.alias("data"),
    )
    upcast_df = upcast_order_events(records).withColumnRenamed("error", "upcast_error")
    validated_df = check_order_events(
        with_pushdown_barrier(
            upcast_df.withColumn("record_value", v2_value), "record_value"
        )
    )
    return validated_df.select(
        *records.columns, coalesce("upcast_error", "error").alias("error")
    )


def order_states(records: DataFrame) -> DataFrame:
    """Add ``sink_key``, the order fields to store, and ``error`` for undecodable values. Supports streaming.

    A record without a key uses its log position as the sink key, which is equally stable across redeliveries.
    """
    return decode(records, BUSINESS_EVENT_SCHEMA).select(
        *records.columns,
        coalesce(non_empty_key(), concat_ws("-", *POSITION_COLUMNS)).alias("sink_key"),
        "event_id",
        "event_type",
        "order_id",
        "customer_id",
        "status",
        "amount",
        when(~col("readable"), UNDECODABLE).alias("error"),
    )


def with_event_id(records: DataFrame) -> DataFrame:
    """Add the producer-assigned ``event_id``, or null if the value has none. Supports streaming."""
    return parse(records).select(*records.columns, field("event_id").alias("event_id"))


def deduplicate_events(records: DataFrame) -> DataFrame:
    """Keep the first record per topic and event id, plus all records without an id, and add ``duplicates_dropped``."""
    # Key records without an event id by position so that they are not treated as duplicates of each other.
    fallback_key = when(col("event_id").isNull(), struct(*LOG_ORDER))
    events_df = with_event_id(records).checkpoint()
    deduplicated_df = get_first_record_per_key(
        events_df.withColumn("_alone", fallback_key), ["event_id", "topic", "_alone"]
    )
    return deduplicated_df.withColumn("duplicates_dropped", col("records") - 1).drop(
        "_alone", "records"
    )


def _violates_rule(rule: Column) -> Column:
    """Return true if ``rule`` is false or null, so that a null field counts as a violation."""
    return ~rule.eqNullSafe(True)
