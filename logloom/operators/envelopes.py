"""Serialize table rows into JSON envelopes, and parse envelopes into row changes and index writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from logloom.functions import json_values
from logloom.functions.times import format_iso_utc, now
from logloom.model import (
    LOG_ORDER,
    ORDER_FIELDS,
    ROW_ENVELOPE_SCHEMA,
    ROW_TIMESTAMP_FIELDS,
)
from logloom.operators.skew import salted_join

SNAPSHOT = "snapshot_or_insert"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def envelope(
    table: str,
    schema: StructType,
    operation: Column | str = SNAPSHOT,
    source: str = "mysql",
) -> Column:
    """Serialize the columns of ``schema`` into a JSON envelope with the source, table, operation and emit time.

    Raises ``TypeError`` if a column cannot be serialized to JSON.
    """
    return json_values.encode(
        lit(source).alias("source"),
        lit(table).alias("table"),
        lit(operation).alias("operation"),
        format_iso_utc(now()).alias("emitted_at"),
        struct(*json_values.to_json_compatible_columns(schema)).alias("data"),
    )


def parse_published_rows(records: DataFrame) -> DataFrame:
    """Extract each envelope's log position and operation, and its payload's ``row_id`` and ``updated_at``."""
    return json_values.decode(records, ROW_ENVELOPE_SCHEMA).select(
        "topic", *LOG_ORDER, "operation", col("id").alias("row_id"), "updated_at"
    )


def parse_row_changes(records: DataFrame) -> DataFrame:
    """Parse envelopes that have an order id and a known operation into order fields and a ``deleted`` flag."""
    decoded = json_values.decode(records, ROW_ENVELOPE_SCHEMA)
    operation = col("operation")
    changes = decoded.filter(
        col("id").isNotNull() & operation.isin(SNAPSHOT, INSERT, UPDATE, DELETE)
    )
    return changes.select(
        *LOG_ORDER,
        "id",
        *ORDER_FIELDS,
        *ROW_TIMESTAMP_FIELDS,
        (operation == DELETE).alias("deleted"),
    )


def parse_order_rows(records: DataFrame) -> DataFrame:
    """Extract the order and log position from each envelope that has an order id."""
    orders = json_values.decode(records, ROW_ENVELOPE_SCHEMA).select(
        *LOG_ORDER, col("id").alias("order_id"), "operation", *ORDER_FIELDS
    )
    return orders.filter(col("order_id").isNotNull())


def enrich_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_name`` and ``country`` to the output of `parse_order_rows`; both are null if unmatched."""
    customer_lookup = customers.select(
        col("id").alias("customer_id"), col("name").alias("customer_name"), "country"
    )
    enriched = salted_join(
        orders, customer_lookup, ["customer_id"], identity=LOG_ORDER, how="left"
    )
    return enriched.select(*orders.columns, "customer_name", "country")
