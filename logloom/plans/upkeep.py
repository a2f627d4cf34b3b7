"""Log maintenance queries: archiving, compaction, retention, size limits and repartitioning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from logloom.functions.times import timestamp_literal
from logloom.jobs.copies import Archive, DeadLetterRouter, repartition
from logloom.model import CONTENT_COLUMNS, LOG_ORDER, POSITION_COLUMNS
from logloom.operators import retention
from logloom.operators.keyed import distinct_records
from logloom.operators.offsets import get_current_positions
from logloom.operators.routing import SOURCE_ORDER
from logloom.plans import REPORT_TIME
from logloom.session import new_work_folder
from logloom.sources.keyed_table import KeyedTable
from logloom.sources.log import RewrittenLog
from logloom.sources.tables import Tables


def archive_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the full log using each topic's configured compression codec, and read the archive back."""
    tables = Tables(spark, data_dir)
    archive = Archive(spark, folder or new_work_folder(spark, "archive"))
    archive.add(tables.records(), tables.read("topic_configs"))
    header_count = array_size("headers").alias("header_count")
    return archive.read_with_codec().select(
        *POSITION_COLUMNS, *CONTENT_COLUMNS, header_count, "compression_type"
    )


def compact_topics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rewrite the topics configured for compaction, keeping only the latest record per key."""
    tables = Tables(spark, data_dir)
    compacted_log = RewrittenLog(
        spark, folder or new_work_folder(spark, "compacted"), "superseded bigint"
    )
    compacted_log.store(
        retention.compact(
            retention.filter_compacted_topics(
                tables.records(), tables.read("topic_configs")
            )
        )
    )
    return compacted_log.read().drop("headers")


def rebuild_state_from_changelog(
    spark: SparkSession,
    data_dir: str,
    topic: str = "tally-changelog",
    folder: str | None = None,
) -> DataFrame:
    """Restore a worker's totals by replaying its changelog topic into a persisted keyed table."""
    totals = retention.replay_changelog(Tables(spark, data_dir).records(topic))
    state_table = KeyedTable(
        spark,
        folder or new_work_folder(spark, "restored-state"),
        totals.schema,
        ["state_key"],
        LOG_ORDER,
    )
    state_table.replace(totals)
    return state_table.read()


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    now: str = REPORT_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Rewrite the log without the records expired as of ``now``, and report each partition's new earliest offset."""
    tables = Tables(spark, data_dir)
    records = tables.records()
    configs = tables.read("topic_configs")
    retained_records = retention.with_expiry(
        records, configs, timestamp_literal(now)
    ).filter(~col("expired"))
    RewrittenLog(spark, folder or new_work_folder(spark, "retained")).store(
        distinct_records(retained_records)
    )
    return retention.build_retention_report(records, configs, timestamp_literal(now))


def retention_loss_risk(
    spark: SparkSession, data_dir: str, now: str = REPORT_TIME
) -> DataFrame:
    """Flag the consumer groups that would lose unread records if retention were applied at ``now``."""
    tables = Tables(spark, data_dir)
    positions = get_current_positions(tables.read("offset_commits"))
    return retention.assess_data_loss_risk(
        tables.records(),
        positions,
        tables.read("topic_configs"),
        timestamp_literal(now),
    )


def enforce_size_limit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the records within their topic's size limit, then dead-letter and return the oversized ones."""
    tables = Tables(spark, data_dir)
    check_sizes = partial(retention.check_sizes, configs=tables.read("topic_configs"))
    router = DeadLetterRouter(
        spark, folder or new_work_folder(spark, "size-limit"), "size-limiter"
    )
    router.sort(tables.records(), check_sizes)
    return check_sizes(router.dead_letters.read()).select(
        *POSITION_COLUMNS, "record_key", "value_bytes", "max_message_bytes"
    )


def repartition_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = "sensor-readings",
    partition_count: int = 6,
    folder: str | None = None,
) -> DataFrame:
    """Copy a topic into ``partition_count`` partitions, and return each record's old and new partition and offset."""
    records = Tables(spark, data_dir).records(topic)
    target_log = repartition(
        records, folder or new_work_folder(spark, "repartitioned"), partition_count
    )
    repartitioned = target_log.read().select(
        *SOURCE_ORDER, *LOG_ORDER, *CONTENT_COLUMNS
    )
    return repartitioned.withColumnsRenamed(
        {"partition_no": "new_partition", "record_offset": "new_offset"}
    )
