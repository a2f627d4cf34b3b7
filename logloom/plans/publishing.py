"""Queries that publish rows to a stored log and return the resulting records."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, lower, when, zeroifnull

from logloom.functions import json_values
from logloom.functions.codecs import INTEGER, RAW, TEXT
from logloom.functions.records import header_text
from logloom.jobs.poller import TablePoller
from logloom.jobs.producer import ROW_ID_HEADER, Producer
from logloom.jobs.typed_topics import MirroredTopics, TopicFormat
from logloom.model import CONTENT_COLUMNS, LOG_ORDER, SENSOR_READING_SCHEMA
from logloom.operators.envelopes import parse_published_rows
from logloom.operators.events import PUBLIC_CUSTOMER_SCHEMA
from logloom.operators.keyed import distinct_records, union_all
from logloom.operators.running import row_number, with_running_aggregates
from logloom.session import new_work_folder
from logloom.sources.log import StoredLog
from logloom.sources.tables import SOURCE_TABLES, Tables
from logloom.streaming.flows import COUNTER_INPUT, ENRICHER_INPUT

logger = logging.getLogger(__name__)

TOKEN_SECRET = "spark.logloom.token.secret"


def publish_source_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Poll both source tables once, and publish each row to a stored log as a keyed JSON envelope."""
    tables = Tables(spark, data_dir)
    poller = TablePoller(_open_log(spark, folder))
    poller.poll_new_rows(tables.source_tables())
    return poller.log.read().select("topic", "record_key", *LOG_ORDER, "record_value")


def poll_new_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recover the ID high-water marks from the existing log, and append only the source rows with higher IDs."""
    tables = Tables(spark, data_dir)
    poller = TablePoller(_open_log(spark, folder))
    poller.take_over(tables.records(*SOURCE_TABLES))
    previous_marks = poller.id_marks()
    previous_commit = poller.log.last_commit()
    poller.poll_new_rows(tables.source_tables())
    return poller.log.read_after(previous_commit).select(
        "topic",
        col("record_key").cast("bigint").alias("row_id"),
        zeroifnull(_high_water_mark_for_topic(previous_marks, "bigint")).alias(
            "old_mark"
        ),
        _high_water_mark_for_topic(poller.id_marks(), "bigint").alias("new_mark"),
        *LOG_ORDER,
    )


def poll_changed_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recover the timestamp high-water marks from the existing log, and publish the source rows changed since then."""
    tables = Tables(spark, data_dir)
    existing_records = tables.records(*SOURCE_TABLES)
    poller = TablePoller(_open_log(spark, folder))
    poller.take_over(existing_records)
    previous_marks = poller.time_marks()
    previous_commit = poller.log.last_commit()
    poller.poll_changed_rows(tables.source_tables(), existing_records)
    published = parse_published_rows(poller.log.read_after(previous_commit)).select(
        "topic", "row_id", "updated_at", "operation"
    )
    numbered = with_running_aggregates(
        published.checkpoint(),
        ["topic"],
        ["updated_at", "row_id"],
        publish_no=row_number(),
    )
    return numbered.withColumns(
        {
            "old_mark": _high_water_mark_for_topic(previous_marks, "timestamp_ntz"),
            "new_mark": _high_water_mark_for_topic(
                poller.time_marks(), "timestamp_ntz"
            ),
        }
    )


def publish_order_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish each order update once as a versioned event keyed by order, and decode the stored events."""
    updates = Tables(spark, data_dir).read("order_updates")
    producer = Producer(_open_log(spark, folder), "order-events")
    producer.send_order_events(updates)
    return json_values.parse(producer.log.read()).select(
        json_values.field("event_id").alias("event_id"),
        "record_key",
        *LOG_ORDER,
        json_values.field("event_type").alias("event_type"),
        json_values.field("event_version", "bigint").cast("int").alias("event_version"),
        json_values.field("occurred_at").alias("occurred_at"),
        json_values.field("data.customer_id").alias("customer_id"),
        json_values.field("data.status").alias("status"),
        json_values.field("data.amount", "double").alias("amount"),
    )


def publish_keyed_orders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish order updates keyed by customer, and return each with its assigned partition and offset."""
    updates = Tables(spark, data_dir).read("order_updates")
    producer = Producer(_open_log(spark, folder), "customer-orders")
    producer.send_customer_orders(updates)
    return producer.log.read().select(
        _row_id_from_header("update_id"), "record_key", *LOG_ORDER, "record_value"
    )


def publish_unkeyed_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish console lines without keys, distributed round-robin across partitions."""
    lines = Tables(spark, data_dir).lines("console")
    producer = Producer(_open_log(spark, folder), "plain-lines")
    producer.send_plain_lines(lines)
    return producer.log.read().select(
        _row_id_from_header("line_id"), *LOG_ORDER, *CONTENT_COLUMNS
    )


def publish_console_lines(
    spark: SparkSession,
    data_dir: str,
    topic: str = "console-input",
    folder: str | None = None,
) -> DataFrame:
    """Append ``key:value`` console lines to a stored copy of an existing topic, continuing from its end offsets."""
    tables = Tables(spark, data_dir)
    log = _open_log(spark, folder)
    if not log.last_commit():
        log.store(distinct_records(tables.records(topic)))
    previous_commit = log.last_commit()
    Producer(log, topic).send_keyed_lines(tables.lines("console"))
    return log.read_after(previous_commit).select(
        _row_id_from_header("line_id"), "record_key", "record_value", *LOG_ORDER
    )


def publish_sensor_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish one synthetic sensor reading per row of the existing log to a gzip-compressed topic."""
    record_count = Tables(spark, data_dir).records().count()
    producer = Producer(_open_log(spark, folder), "sensor-load", compression="gzip")
    producer.send_sensor_load(record_count)
    return json_values.decode(producer.log.read(), SENSOR_READING_SCHEMA).select(
        col("sequence").alias("sequence_no"), "sensor_id", "reading", "unit", *LOG_ORDER
    )


def fan_out_sentences(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Number the incoming sentences and publish each to the enricher and word counter input topics."""
    lines = Tables(spark, data_dir).lines("sentences")
    producer = Producer(_open_log(spark, folder), ENRICHER_INPUT, COUNTER_INPUT)
    producer.send_sentences(lines)
    return producer.log.read().select("topic", "record_key", *LOG_ORDER, "record_value")


def publish_masked_customers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish customer events with names dropped and emails masked. ``spark.logloom.token.secret`` is the tokenization key."""
    customers = Tables(spark, data_dir).read("src_customers")
    producer = Producer(_open_log(spark, folder), "public-customers")
    secret = spark.conf.get(TOKEN_SECRET, "")
    if not secret:
        logger.warning(
            "%s is not set, so a guessed address can be checked against its token",
            TOKEN_SECRET,
        )
    producer.send_public_customers(customers, secret)
    return json_values.decode(producer.log.read(), PUBLIC_CUSTOMER_SCHEMA).select(
        "customer_id",
        "event_type",
        "email_masked",
        "email_token",
        "country",
        "created_at",
    )


def binary_records_end_to_end(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish lines as text, amounts as integers and header values as raw bytes, and read them back from a mirror."""
    tables = Tables(spark, data_dir)
    lines = tables.read("text_lines").select("line_id", "line_text", "line_id")
    amounts = tables.read("src_orders").select("id", col("amount") * 100, "id")
    header_values = (
        tables.records()
        .select(explode("headers.value").alias("key"))
        .dropna()
        .distinct()
    )
    rows_by_topic = {
        "lines": lines.toDF("key", "value", "sequence"),
        "amounts": amounts.toDF("key", "value", "sequence"),
        "raw": header_values.withColumn("value", col("key")),
    }
    formats = {
        "lines": TopicFormat(INTEGER, TEXT),
        "amounts": TopicFormat(INTEGER, INTEGER),
        "raw": TopicFormat(RAW, RAW),
    }
    decoded = MirroredTopics(
        spark, folder or new_work_folder(spark, "binary-records"), formats
    ).round_trip(rows_by_topic)
    renamed_dfs = [
        decoded["lines"].withColumnsRenamed({"key": "row_id", "value": "line_text"}),
        decoded["amounts"].withColumnsRenamed({"key": "row_id", "value": "cents"}),
        decoded["raw"],
    ]
    key_hex, value_hex = (
        lower(F.hex(f"record_{field}")).alias(f"{field}_hex")
        for field in TopicFormat._fields
    )
    return union_all(renamed_dfs).select(
        "topic", key_hex, "partition_no", value_hex, "row_id", "line_text", "cents"
    )


def _open_log(spark: SparkSession, folder: str | None) -> StoredLog:
    return StoredLog(spark, f"{folder or new_work_folder(spark, 'publish')}/log")


def _row_id_from_header(name: str) -> Column:
    return header_text(ROW_ID_HEADER).cast("bigint").alias(name)


def _high_water_mark_for_topic(
    marks: Mapping[str, int | str], data_type: str
) -> Column:
    when_exprs = [when(col("topic") == topic, mark) for topic, mark in marks.items()]
    return coalesce(*when_exprs, lit(None)).cast(data_type)
