"""Queries that audit producer activity, consumer activity and event ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.model import GROUP_POSITION_COLUMNS
from logloom.operators import audits, ordering
from logloom.operators.offsets import get_current_positions
from logloom.operators.reading import filter_by_topics
from logloom.session import new_work_folder
from logloom.sources.keyed_table import KeyedTable
from logloom.sources.tables import Tables
from logloom.streaming.lifecycle import SHOP_ORDER_LIFECYCLE, Lifecycle, OrderTracker
from logloom.streaming.runner import RunOptions


def producer_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sent, delivered, failed and pending counts, elapsed time and throughput per producer run and profile."""
    return audits.producer_runs(Tables(spark, data_dir).read("producer_sends"))


def reconcile_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sent or stored event id as matched, duplicated, missing, unexpected or not written."""
    tables = Tables(spark, data_dir)
    return audits.reconcile_events(tables.read("producer_sends"), tables.records())


def acknowledged_loss_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the acknowledged sends that are intact, damaged, expired or lost in the log, per producer profile."""
    tables = Tables(spark, data_dir)
    return audits.audit_acknowledged_sends(
        tables.read("producer_sends"), tables.records()
    )


def probe_round_trip(
    spark: SparkSession, data_dir: str, topic: str = "probes"
) -> DataFrame:
    """Check, per health probe run, whether every acknowledged probe was consumed within ten seconds."""
    tables = Tables(spark, data_dir)
    sends, attempts = (
        filter_by_topics(tables.read(name), topic)
        for name in ("producer_sends", "consumer_attempts")
    )
    return audits.evaluate_probe_runs(sends, tables.records(topic), attempts)


def group_consumption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each consumer group's load was distributed across its consumers and their partitions."""
    return audits.summarize_consumption(
        Tables(spark, data_dir).read("consumer_attempts")
    )


def partition_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's ownership intervals per group and partition, with the duration of each handover."""
    return audits.get_ownership_intervals(
        Tables(spark, data_dir).read("consumer_attempts")
    )


def poison_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write records that a group failed to process three times to a dead-letter table, and return that table."""
    tables = Tables(spark, data_dir)
    poison_df = audits.find_poison_records(
        tables.read("consumer_attempts"), tables.records()
    )
    dead_letter_table = KeyedTable(
        spark,
        folder or new_work_folder(spark, "poison-dead-letters"),
        poison_df.schema,
        GROUP_POSITION_COLUMNS,
    )
    dead_letter_table.replace(poison_df)
    return dead_letter_table.read()


def replay_from_failed_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each group's replay offset for partitions with unresolved failures, and count the records to reprocess."""
    tables = Tables(spark, data_dir)
    return audits.find_replay_offsets(
        tables.read("consumer_attempts"), tables.records()
    )


def delivery_guarantee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the delivery guarantee that each group actually achieved for its committed records."""
    tables = Tables(spark, data_dir)
    positions = get_current_positions(tables.read("offset_commits"))
    return audits.infer_delivery_guarantees(
        tables.records(), tables.read("consumer_attempts"), positions
    )


def commit_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether groups commit offsets after processing, and measure the delay from processing to commit."""
    tables = Tables(spark, data_dir)
    return audits.audit_commit_timing(
        tables.read("consumer_attempts"), tables.read("offset_commits")
    )


def trace_records_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics and time range covered by each trace id in the record headers."""
    return audits.summarize_traces(Tables(spark, data_dir).records())


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history in log order, with its first and latest status."""
    return ordering.build_status_histories(
        Tables(spark, data_dir).records("order-events")
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order update with its sequence number in the customer's history and the order's previous status."""
    return ordering.get_status_transitions(
        Tables(spark, data_dir).read("order_updates")
    )


def sequence_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sensor's readings are stored in send order within each partition."""
    return ordering.check_sequence_numbers(
        Tables(spark, data_dir).records("sensor-readings")
    )


def order_lifecycle_stream(
    spark: SparkSession,
    data_dir: str,
    lifecycle: Lifecycle = SHOP_ORDER_LIFECYCLE,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream order updates and return the invalid ones, plus each order's last accepted update and its outcome."""
    updates = Tables(spark, data_dir, options.batch_size).stream("order_updates")
    tracker = OrderTracker(
        spark, folder or new_work_folder(spark, "order-tracker"), lifecycle
    )
    tracker.run(updates, options)
    return tracker.read()
