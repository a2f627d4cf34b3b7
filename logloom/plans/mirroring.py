"""Cross-cluster queries. ``topic_records`` holds the primary cluster's log and ``remote_records`` holds the other logs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logloom.functions.times import timestamp_literal
from logloom.jobs.backfill import MirrorRepair
from logloom.jobs.positions import GroupPositions
from logloom.model import CONTENT_COLUMNS
from logloom.operators import mirroring
from logloom.operators.reading import filter_by_topics
from logloom.plans import REPORT_TIME
from logloom.session import new_work_folder
from logloom.sources.log import StoredLog
from logloom.sources.tables import Tables
from logloom.streaming.failover import FailoverDrill
from logloom.streaming.mirror import TopicMirror
from logloom.streaming.runner import RunOptions

logger = logging.getLogger(__name__)


def mirror_topics_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream the business topics to an empty standby, and return its records with their source and target offsets."""
    records = Tables(spark, data_dir, options.batch_size).record_stream()
    mirror = TopicMirror(spark, folder or new_work_folder(spark, "mirror"))
    mirror.run(records, options)
    return mirror.target.read().select(
        col("topic").alias("target_topic"),
        "partition_no",
        "source_offset",
        col("record_offset").alias("target_offset"),
        *CONTENT_COLUMNS,
    )


def mirror_loop_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin cluster, replication loop flag and forwarding decision for each topic in each cluster."""
    return mirroring.evaluate_forwarding(_read_all_clusters(Tables(spark, data_dir)))


def hub_union(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every cluster's local business topics to a central log, prefixing each topic with its cluster name."""
    records = mirroring.build_hub_records(_read_all_clusters(Tables(spark, data_dir)))
    hub_log = StoredLog(
        spark, folder or new_work_folder(spark, "hub"), "cluster_name string"
    )
    hub_log.store(hub_log.missing(records))
    return hub_log.read().select(
        col("topic").alias("hub_topic"),
        "partition_no",
        col("record_offset").alias("source_offset"),
        col("cluster_name").alias("source_cluster"),
        *CONTENT_COLUMNS,
    )


def hub_dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate payments caused by mirroring, replication loops, producer retries and dual writes."""
    return mirroring.deduplicate_payments(_read_all_clusters(Tables(spark, data_dir)))


def active_active_key_conflicts(
    spark: SparkSession, data_dir: str, topic: str = "customers"
) -> DataFrame:
    """Return the keys in ``topic`` whose latest values differ between the primary and backup clusters."""
    tables = Tables(spark, data_dir)
    return mirroring.find_key_conflicts(
        tables.records(topic), filter_by_topics(_read_backup_records(tables), topic)
    )


def translate_offsets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Translate commits on mirrored topics to standby offsets, and upsert the latest as the standby's group positions."""
    translated_commits = _read_translated_commits(Tables(spark, data_dir)).checkpoint()
    standby_positions = GroupPositions(
        spark, folder or new_work_folder(spark, "standby-positions")
    )
    standby_positions.upsert(mirroring.get_failover_positions(translated_commits))
    return translated_commits


def failover_repeated_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's resume offsets on the standby and the number of records it would reprocess on failover."""
    tables = Tables(spark, data_dir)
    return mirroring.count_failover_duplicates(
        _read_translated_commits(tables), tables.records(*mirroring.MIRRORED_TOPICS)
    )


def failover_end_to_end(
    spark: SparkSession,
    data_dir: str,
    group_id: str = "fraud-scan",
    topic: str = "payments",
    standby: str = mirroring.BACKUP,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run a failover drill, and return each payment's first delivery phase ('lost' if undelivered) and delivery count."""
    tables = Tables(spark, data_dir, options.batch_size)
    drill = FailoverDrill(
        spark, folder or new_work_folder(spark, "failover"), group_id, topic, standby
    )
    drill.cut_over(tables.read("offset_commits"), tables.read("offset_syncs"))
    drill.run(tables.record_stream(), tables.stream("remote_records"), options)
    return drill.reconcile(tables.records())


def mirror_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched, missing, duplicated and unexpected records on the standby for each mirrored partition."""
    tables = Tables(spark, data_dir)
    return mirroring.check_mirror_completeness(
        tables.records(), _read_backup_records(tables)
    )


def backfill_mirror(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] = mirroring.MIRRORED_TOPICS,
    standby: str = mirroring.BACKUP,
    folder: str | None = None,
) -> DataFrame:
    """Backfill records missing from the standby, and return them with their backfill offsets, plus any unexpected records."""
    tables = Tables(spark, data_dir)
    repair = MirrorRepair(spark, folder or new_work_folder(spark, "backfill"), standby)
    report = repair.run(tables.records(), tables.read("remote_records"), topics)
    logger.info("repair of %s: %s", standby, report)
    return repair.read()


def heartbeat_staleness(
    spark: SparkSession, data_dir: str, now: str = REPORT_TIME
) -> DataFrame:
    """Return each remote cluster's heartbeat status (alive, stale or missing) as of ``now``, and its longest gap."""
    return mirroring.check_heartbeats(
        Tables(spark, data_dir).read("remote_records"), timestamp_literal(now)
    )


def _read_all_clusters(tables: Tables) -> DataFrame:
    return mirroring.union_clusters(tables.records(), tables.read("remote_records"))


def _read_translated_commits(tables: Tables) -> DataFrame:
    commits = filter_by_topics(
        tables.read("offset_commits"), *mirroring.MIRRORED_TOPICS
    )
    return mirroring.translate_commits(commits, tables.read("offset_syncs"))


def _read_backup_records(tables: Tables) -> DataFrame:
    return tables.read("remote_records").filter(col("cluster_name") == mirroring.BACKUP)
