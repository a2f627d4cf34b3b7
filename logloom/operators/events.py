"""Build records from order updates, customers and text lines, and generate test load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    get,
    instr,
    lit,
    pmod,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from logloom.functions.emails import email_token, masked_email
from logloom.functions.json_values import encode
from logloom.functions.numbers import finite_or_null, round_to_cents
from logloom.functions.times import iso_text, format_iso_utc, now
from logloom.model import ORDER_EVENT_TYPE

SENSORS = ["sensor-A", "sensor-B", "sensor-C"]
ORDER_LIFECYCLE = ["created", "paid", "packed", "shipped"]

PUBLIC_CUSTOMER_SCHEMA = """
    event_type string,
    data struct<
        customer_id: bigint, email_masked: string, email_token: string, country: string, created_at: timestamp_ntz
    >
"""


def order_events(updates: DataFrame) -> DataFrame:
    """Add a versioned event to each order update, keyed by order id to preserve per-order ordering."""
    data = struct(
        "order_id",
        "customer_id",
        "status",
        round_to_cents(col("amount")).alias("amount"),
    )
    event = encode(
        concat(lit("evt-"), "update_id").alias("event_id"),
        lit(ORDER_EVENT_TYPE).alias("event_type"),
        lit(1).alias("event_version"),
        format_iso_utc("occurred_at").alias("occurred_at"),
        data.alias("data"),
    )
    return updates.withColumns({"record_key": col("order_id"), "record_value": event})


def customer_orders(updates: DataFrame) -> DataFrame:
    """Add a record to each order update, keyed by customer id to preserve per-customer ordering."""
    value = encode(
        "customer_id",
        "order_id",
        finite_or_null(col("amount")).alias("amount"),
        "status",
    )
    return updates.withColumns(
        {"record_key": col("customer_id"), "record_value": value}
    )


def public_customers(customers: DataFrame, secret: str = "") -> DataFrame:
    """Build a `PUBLIC_CUSTOMER_SCHEMA` event per customer ``id``, omitting the name and raw email address."""
    data = struct(
        col("id").alias("customer_id"),
        masked_email("email").alias("email_masked"),
        email_token("email", secret).alias("email_token"),
        "country",
        iso_text("created_at").alias("created_at"),
    )
    event = encode(lit("CustomerCreated").alias("event_type"), data.alias("data"))
    return customers.select(
        "id", col("id").cast("string").alias("record_key"), event.alias("record_value")
    )


def parse_keyed_lines(lines: DataFrame, separator: str = ":") -> DataFrame:
    """Split each ``line_text`` into key and value at the first separator; the value is null if there is none."""
    separator_pos = instr("line_text", separator)
    value = when(separator_pos > 0, substr("line_text", separator_pos + len(separator)))
    return lines.withColumns(
        {
            "record_key": substring_index("line_text", separator, 1),
            "record_value": value,
        }
    )


def sensor_load(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``count`` readings with an increasing ``sequence``, assigned round-robin to the `SENSORS`."""
    sequence = col("sequence")
    sensor = get(lit(SENSORS), (sequence % len(SENSORS)).cast("int"))
    reading = encode(
        sensor.alias("sensor_id"),
        (20 + sequence / 10).alias("reading"),
        lit("celsius").alias("unit"),
        sequence,
    )
    return (
        spark.range(count)
        .toDF("sequence")
        .withColumns({"record_key": sensor, "record_value": reading})
    )


def generate_order_updates(
    spark: SparkSession, count: int, num_customers: int = 1000
) -> DataFrame:
    """Generate ``count`` order updates, moving one order at a time through the `ORDER_LIFECYCLE`."""
    update_id = col("id")
    order_number = floor(update_id / len(ORDER_LIFECYCLE))
    return spark.range(count).select(
        update_id.alias("update_id"),
        concat(lit("ORD-"), order_number).alias("order_id"),
        concat(lit("C"), order_number % num_customers).alias("customer_id"),
        get(lit(ORDER_LIFECYCLE), (update_id % len(ORDER_LIFECYCLE)).cast("int")).alias(
            "status"
        ),
        (pmod(xxhash64(order_number), 50_000) / 100).alias("amount"),
        now().alias("occurred_at"),
    )


def probes(
    spark: SparkSession, run_id: str, count: int, key_count: int = 3
) -> DataFrame:
    """Generate ``count`` health-check events with ids unique to this run."""
    sequence = col("sequence")
    event_id = concat(lit(f"{run_id}-"), sequence).alias("event_id")
    event_type = lit("MonitoringProbe").alias("event_type")
    return (
        spark.range(count)
        .toDF("sequence")
        .select(
            sequence,
            event_id,
            concat(lit("probe-"), sequence % key_count).alias("record_key"),
            encode(
                event_id,
                event_type,
                format_iso_utc(now()).alias("emitted_at"),
                sequence,
            ).alias("record_value"),
        )
    )
