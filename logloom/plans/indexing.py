"""Queries that write records to keyed stores and audit propagation from source tables to search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logloom.model import LOG_ORDER
from logloom.operators import indexing, propagation
from logloom.operators.source_rows import get_inserted_rows
from logloom.session import new_work_folder
from logloom.sources.documents import DocumentStore
from logloom.sources.keyed_table import KeyedTable
from logloom.sources.tables import SOURCE_TABLES, Tables
from logloom.streaming.flows import IndexPipeline
from logloom.streaming.limits import Limits
from logloom.streaming.runner import RunOptions
from logloom.streaming.sinks import (
    INDEX_SCHEMA,
    IndexSink,
    OrdersReplica,
    OrderStateSink,
)
from logloom.streaming.watches import PropagationMonitor


def index_sink_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Stream the source table topics into the existing search indexes, and return the updated indexes."""
    tables = Tables(spark, data_dir, options.batch_size)
    sink = IndexSink(spark, folder or new_work_folder(spark, "index-sink"))
    sink.start_from(tables.read("index_documents"))
    sink.run(tables.record_stream(*SOURCE_TABLES), options, limits)
    return sink.indexes.read()


def tables_to_index_end_to_end(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the tables -> log -> indexes pipeline, reset the high-water marks and rerun it.

    Indexing is idempotent, so each row still has exactly one document.
    """
    sources = Tables(spark, data_dir).source_tables()
    pipeline = IndexPipeline(spark, folder or new_work_folder(spark, "index-flow"))
    pipeline.run(sources)
    pipeline.poller.forget_marks()
    return indexing.decode_documents(pipeline.run(sources))


def replay_rebuild_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the indexes from all retained records, without reading or updating any consumer group's offsets."""
    records = Tables(spark, data_dir).records(*SOURCE_TABLES)
    path = folder or new_work_folder(spark, "rebuilt-indexes")
    indexes = KeyedTable(
        spark,
        path,
        f"{INDEX_SCHEMA}, writes bigint",
        indexing.DOCUMENT_KEY_COLUMNS,
        LOG_ORDER,
        ["index_name"],
    )
    indexes.replace(indexing.rebuild_documents(records))
    return indexes.read().drop(*LOG_ORDER)


def order_state_sink_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Stream order events into a keyed store that holds each order's latest event."""
    events = Tables(spark, data_dir, options.batch_size).record_stream("order-events")
    sink = OrderStateSink(spark, folder or new_work_folder(spark, "order-state"))
    sink.run(events, options, limits)
    return sink.orders.read()


def apply_row_changes_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream inserts, updates and deletes into a typed replica of the orders table."""
    changes = Tables(spark, data_dir, options.batch_size).record_stream("orders")
    replica = OrdersReplica(spark, folder or new_work_folder(spark, "orders-replica"))
    replica.run(changes, options)
    return replica.read()


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the upsert outcome of each record in the source table topics as created, updated or rejected."""
    tables = Tables(spark, data_dir)
    return indexing.classify_writes(
        tables.records(*SOURCE_TABLES), tables.read("index_documents")
    )


def lookup_documents(
    spark: SparkSession,
    data_dir: str,
    group_id: str = "index-sink",
    folder: str | None = None,
) -> DataFrame:
    """Load the indexes into a document store, and look up by id the documents whose records failed in ``group_id``."""
    tables = Tables(spark, data_dir)
    store = DocumentStore(spark, folder or new_work_folder(spark, "documents"))
    store.replace(tables.read("index_documents"))
    attempts = tables.read("consumer_attempts").filter(col("group_id") == group_id)
    return store.answer(
        indexing.find_documents_with_failures(tables.records(*SOURCE_TABLES), attempts)
    )


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the indexes with the source tables and classify each document as current, stale, missing or orphaned."""
    tables = Tables(spark, data_dir)
    return indexing.detect_index_drift(
        tables.source_tables(), tables.read("index_documents")
    )


def flow_status_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, log records and documents for each source table, and report the differences."""
    tables = Tables(spark, data_dir)
    return propagation.count_rows_per_stage(
        tables.source_tables(), tables.records(), tables.read("index_documents")
    )


def track_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source row's lag in seconds to the log and the index, with a one-minute timeout."""
    tables = Tables(spark, data_dir)
    stage_events = propagation.get_stage_events(
        tables.records(), tables.read("index_documents"), *SOURCE_TABLES
    )
    return propagation.compute_arrival_lags(
        propagation.with_arrival_times(
            get_inserted_rows(tables.source_tables()), stage_events
        )
    )


def track_propagation_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream new orders, log records and index documents, and report the stages each order reached within a minute."""
    tables = Tables(spark, data_dir, options.batch_size)
    monitor = PropagationMonitor(spark, folder or new_work_folder(spark, "propagation"))
    monitor.run(
        get_inserted_rows({"orders": tables.stream("src_orders")}),
        propagation.get_stage_events(
            tables.record_stream(), tables.stream("index_documents"), "orders"
        ),
        options,
    )
    return (
        monitor.outcomes.read()
        .drop("source_table")
        .withColumnRenamed("row_id", "order_id")
    )
