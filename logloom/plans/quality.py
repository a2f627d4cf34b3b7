"""Queries for event validation, deduplication, enrichment and schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from logloom.functions.json_values import decode
from logloom.jobs.copies import DeadLetterRouter
from logloom.model import (
    BUSINESS_EVENT_SCHEMA,
    CONTENT_COLUMNS,
    LOG_ORDER,
    POSITION_COLUMNS,
)
from logloom.operators import evolution, validation
from logloom.operators.keyed import distinct_records, union_all
from logloom.session import new_work_folder
from logloom.sources.dead_letters import DeadLetterQueue
from logloom.sources.tables import Tables
from logloom.streaming.consumers import audit_events
from logloom.streaming.curation import OrderEnricher, OrderEventCurator
from logloom.streaming.runner import RunOptions

ORDER_EVENTS = "order-events"

# Topics whose payloads contain an event ID.
EVENT_TOPICS = (ORDER_EVENTS, "payments", "probes")


def dead_letter_split(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store valid order events as accepted, route invalid ones to the dead-letter queue, and return both."""
    events = Tables(spark, data_dir).records(ORDER_EVENTS)
    router = DeadLetterRouter(
        spark, folder or new_work_folder(spark, "validation"), "order-validator"
    )
    router.sort(events, validation.check_order_events)
    accepted = router.accepted.read().withColumn("destination", lit("accepted"))
    rejected = router.dead_letters.read().withColumn("destination", lit("dead_letter"))
    return union_all([accepted, rejected]).select(
        *POSITION_COLUMNS, "record_key", "record_value", "destination", "error"
    )


def redrive_dead_letters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Revalidate dead-lettered order events with support for newer event versions, and flag the recovered ones."""
    events = Tables(spark, data_dir).records(ORDER_EVENTS)
    router = DeadLetterRouter(
        spark, folder or new_work_folder(spark, "redrive"), "order-validator"
    )
    router.dead_letters.add(validation.check_order_events(events))
    router.redrive(validation.check_after_upcasting)
    recovered = decode(router.recovered.read(), BUSINESS_EVENT_SCHEMA).select(
        *POSITION_COLUMNS, "event_id", "amount"
    )
    dead_letters = router.dead_letters.read().select(*POSITION_COLUMNS, "error")
    return dead_letters.join(recovered, POSITION_COLUMNS, "left").withColumn(
        "recovered", col("event_id").isNotNull()
    )


def curate_order_events_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream valid, deduplicated order events into a curated topic, and return them along with the dead letters."""
    events = Tables(spark, data_dir, options.batch_size).record_stream(ORDER_EVENTS)
    curator = OrderEventCurator(spark, folder or new_work_folder(spark, "curator"))
    curator.run(events, options)
    curated = curator.curated.read().withColumns(
        {"destination": lit("curated"), "entry_key": col("event_id")}
    )
    rejected = curator.dead_letters.read().withColumns(
        {"destination": lit("dead_letter"), "entry_key": concat_ws("-", *LOG_ORDER)}
    )
    return union_all([curated, rejected]).select(
        "destination", "entry_key", "error", "record_value"
    )


def enrich_orders_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream order envelopes into an output topic, enriching each with the customer's name and country."""
    tables = Tables(spark, data_dir, options.batch_size)
    enricher = OrderEnricher(
        spark,
        folder or new_work_folder(spark, "order-enricher"),
        tables.read("src_customers"),
    )
    enricher.run(tables.record_stream("orders"), options)
    return enricher.read()


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that producers resent, keeping the first record of each and all other records."""
    deduplicated = validation.deduplicate_events(
        Tables(spark, data_dir).records(*EVENT_TOPICS).drop("headers")
    )
    return deduplicated.select(
        *POSITION_COLUMNS, "event_id", *CONTENT_COLUMNS, "duplicates_dropped"
    )


def dedupe_events_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream events into an audit table, storing each event exactly once."""
    events = Tables(spark, data_dir, options.batch_size).record_stream(*EVENT_TOPICS)
    return audit_events(
        events, folder or new_work_folder(spark, "event-audit"), options
    )


def upcast_order_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upcast order events of all known versions to the current schema, and route the rest to the dead-letter queue."""
    events = Tables(spark, data_dir).records(ORDER_EVENTS)
    upcast_events = validation.upcast_order_events(events)
    DeadLetterQueue(
        spark, folder or new_work_folder(spark, "upcast-dead-letters"), "order-upcaster"
    ).keep_only(upcast_events)
    return distinct_records(upcast_events.filter(col("error").isNull())).select(
        *LOG_ORDER, "event.*"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON fields and types observed for each topic and event version."""
    return evolution.profile_fields(Tables(spark, data_dir).records())


def schema_compatibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field changes between consecutive event versions, flagging those that would break consumers."""
    return evolution.detect_schema_changes(Tables(spark, data_dir).records())
