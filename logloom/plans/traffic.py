"""Queries on volume, throughput and key distribution."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import traffic
from logloom.operators.heavy_hitters import HOT_KEY_SHARE, find_heavy_hitters
from logloom.session import new_work_folder
from logloom.sources.tables import Tables
from logloom.streaming.runner import RunOptions
from logloom.streaming.watches import monitor_processing_rates, monitor_topic_throughput


def partition_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's size in bytes and its share of the topic."""
    return traffic.compute_partition_sizes(Tables(spark, data_dir).records())


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's average throughput in records and megabytes per second, and its peak second."""
    return traffic.compute_topic_throughput(Tables(spark, data_dir).records())


def windowed_throughput_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream the log into a table of record and byte counts per topic and one-minute window."""
    records = Tables(spark, data_dir, options.batch_size).record_stream()
    return monitor_topic_throughput(
        records, folder or new_work_folder(spark, "topic-throughput"), options
    )


def sliding_throughput_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream consumer attempts into a table of throughput and failure rates over sliding five-minute windows."""
    attempts = Tables(spark, data_dir, options.batch_size).stream("consumer_attempts")
    return monitor_processing_rates(
        attempts, folder or new_work_folder(spark, "processing-rates"), options
    )


def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keys by record count in each partition."""
    return traffic.find_top_keys(Tables(spark, data_dir).records())


def hot_keys(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] = (),
    share: Fraction | float = HOT_KEY_SHARE,
) -> DataFrame:
    """Find keys that exceed ``share`` (default: 0.1%) of their topic's rows or bytes, in ``topics`` (default: all)."""
    return find_heavy_hitters(Tables(spark, data_dir).records(*topics), share)


def key_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct key counts per topic."""
    return traffic.estimate_key_cardinality(Tables(spark, data_dir).records())


def resize_remap(
    spark: SparkSession, data_dir: str, old_count: int = 3, new_count: int = 6
) -> DataFrame:
    """Count the keys and records per topic that would move in a resize from ``old_count`` to ``new_count`` partitions."""
    return traffic.compute_resize_impact(
        Tables(spark, data_dir).records(), old_count, new_count
    )


def partition_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per partition, the records not placed by their key hash and the keys split across partitions."""
    tables = Tables(spark, data_dir)
    return traffic.audit_routing(tables.records(), tables.read("topic_configs"))
