"""Multi-cluster replication: mirroring, hub aggregation, failover and active-active conflict detection.

A mirrored topic is named ``<origin cluster>.<topic>``. Functions that take ``cluster_records`` expect a
``cluster_name`` column, as returned by `union_clusters`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    least,
    lit,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    zeroifnull,
)

from logloom.functions import json_values
from logloom.functions.records import non_empty_key
from logloom.functions.times import seconds_between
from logloom.model import (
    BUSINESS_EVENT_SCHEMA,
    GROUP_PARTITION_COLUMNS,
    LOG_ORDER,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from logloom.operators.keyed import (
    distinct_records,
    get_first_per_key,
    get_last_per_key,
    union_all,
)
from logloom.operators.offsets import NO_POSITION, get_valid_committed_offset
from logloom.operators.reading import filter_by_topics
from logloom.operators.running import running_max_before, with_running_aggregates
from logloom.operators.skew import broadcast_if_small

PRIMARY = "primary"
BACKUP = "backup"

# Only these business topics may be replicated to other clusters.
MIRRORED_TOPICS = ("orders", "payments", "customers")

HEARTBEAT_TOPIC = "heartbeats"
STALE_AFTER_S = 60


def get_mirrored_topic_name(cluster: Column | str) -> Column:
    """Return ``topic`` prefixed with the name of the ``cluster`` it is mirrored from."""
    return concat(lit(cluster), lit("."), "topic")


def get_original_topic_name(cluster: str, column: str = "topic") -> Column:
    """Strip the cluster prefix added by `get_mirrored_topic_name`."""
    return substr(column, lit(len(cluster) + 2))


def union_clusters(
    local: DataFrame, remote: DataFrame, local_name: str = PRIMARY
) -> DataFrame:
    """Union the local and remote logs, dropping remote rows that carry the local cluster name."""
    return local.withColumn("cluster_name", lit(local_name)).unionByName(
        remote.filter(col("cluster_name") != local_name)
    )


def build_hub_records(
    cluster_records: DataFrame, topics: Sequence[str] = MIRRORED_TOPICS
) -> DataFrame:
    """Return each cluster's own business topics under their mirrored names, preserving partitions and offsets."""
    return filter_by_topics(cluster_records, *topics).withColumn(
        "topic", get_mirrored_topic_name(col("cluster_name"))
    )


def evaluate_forwarding(
    cluster_records: DataFrame,
    topics: Sequence[str] = MIRRORED_TOPICS,
    local_name: str = PRIMARY,
) -> DataFrame:
    """Return the origin cluster, replication loop flag and forwarding decision for each cluster and topic.

    A topic prefixed with a cluster name is already a mirror. Forwarding it again can create a replication loop.
    """
    counts = (
        distinct_records(cluster_records, "cluster_name")
        .groupBy("cluster_name", "topic")
        .agg(count("*").alias("record_count"))
        .checkpoint()
    )
    aliases = counts.agg(array_append(collect_set("cluster_name"), local_name)).scalar()
    parts = split("topic", r"\.")
    is_hop = transform(
        parts,
        lambda part, index: array_contains("aliases", part) & (index < size(parts) - 1),
    )
    hops = col("hops")
    route = concat(array("cluster_name"), F.slice(parts, 1, hops))
    is_allowed = col("topic").isin(*topics)
    decision = (
        when(hops > 0, "already mirrored")
        .when(is_allowed, "forward")
        .otherwise("not allowed")
    )
    return (
        counts.withColumn("aliases", aliases)
        .withColumn("hops", (array_position(is_hop, False) - 1).cast("int"))
        .select(
            *counts.columns,
            "hops",
            array_join(F.slice(parts, hops + 1, size(parts)), ".").alias("base_topic"),
            element_at(route, -1).alias("origin_cluster"),
            (size(array_distinct(route)) < size(route)).alias("looped"),
            decision.alias("decision"),
        )
    )


def deduplicate_payments(
    cluster_records: DataFrame, topic: str = "payments"
) -> DataFrame:
    """Deduplicate payment events across clusters and mirrors, preferring the oldest non-mirrored record."""
    is_original = col("topic") == topic
    decoded = json_values.decode(
        cluster_records.filter(is_original | col("topic").endswith(f".{topic}")),
        BUSINESS_EVENT_SCHEMA,
    )
    detail_columns = ["order_id", "customer_id", "amount"]
    payments = decoded.select(
        "event_id",
        (~is_original).alias("is_mirror"),
        "record_ts",
        "cluster_name",
        *POSITION_COLUMNS,
        *detail_columns,
    )
    return get_first_per_key(
        payments.dropna(subset=["event_id"]).distinct(),
        ["event_id"],
        ["is_mirror", "record_ts", "cluster_name", *POSITION_COLUMNS],
        record_count=count("*"),
        cluster_count=size(collect_set("cluster_name")).cast("bigint"),
    ).select(
        "event_id",
        "cluster_name",
        "topic",
        "record_ts",
        *detail_columns,
        "record_count",
        "cluster_count",
    )


def find_key_conflicts(primary: DataFrame, backup: DataFrame) -> DataFrame:
    """Return the keys of one topic whose latest values differ between two active clusters, and which side is newer."""

    def get_latest_values(records: DataFrame, side: str) -> DataFrame:
        keyed = records.filter(non_empty_key().isNotNull()).select(
            "record_key", *LOG_ORDER, "record_value", "record_ts"
        )
        return get_last_per_key(keyed, ["record_key"], LOG_ORDER).select(
            "record_key",
            col("record_value").alias(f"{side}_value"),
            col("record_ts").alias(f"{side}_ts"),
        )

    return (
        get_latest_values(primary, PRIMARY)
        .join(get_latest_values(backup, BACKUP), "record_key")
        .filter(~col("primary_value").eqNullSafe(col("backup_value")))
        .withColumn(
            "newer_side",
            when(col("backup_ts") > col("primary_ts"), BACKUP).otherwise(PRIMARY),
        )
    )


def translate_commits(
    commits: DataFrame, syncs: DataFrame, origin: str = PRIMARY
) -> DataFrame:
    """Translate each commit to a standby offset using the nearest offset sync at or before it.

    A group resuming there may reprocess records but never skips any. The as-of join is implemented by sorting
    commits and offset syncs into one sequence, which avoids joining each commit to every earlier sync.
    """
    sync_points = syncs.groupBy(*PARTITION_COLUMNS, "source_offset").agg(
        F.min("target_offset").alias("target_offset")
    )
    sync_points = sync_points.withColumns(
        {"at": col("source_offset"), "sync": struct("source_offset", "target_offset")}
    )
    combined = union_all(
        [sync_points, commits.withColumn("at", col("committed_offset"))]
    )
    # Offset syncs have a null commit_id, so they sort before commits at the same offset.
    matched = with_running_aggregates(
        combined,
        PARTITION_COLUMNS,
        ["at", "commit_id"],
        nearest=running_max_before("sync"),
    )
    nearest_sync = when(col("committed_offset") >= 0, col("nearest"))
    latest_commits = commits.groupBy(*GROUP_PARTITION_COLUMNS).agg(
        F.max("commit_id").alias("current_id")
    )
    return matched.join(
        broadcast_if_small(latest_commits), GROUP_PARTITION_COLUMNS
    ).select(
        "commit_id",
        "group_id",
        get_mirrored_topic_name(origin).alias("target_topic"),
        "partition_no",
        "committed_offset",
        nearest_sync["source_offset"].alias("synced_source_offset"),
        nearest_sync["target_offset"].alias("target_offset"),
        (col("commit_id") == col("current_id")).alias("is_current"),
    )


def get_failover_positions(translated_commits: DataFrame) -> DataFrame:
    """Return each group's resume offsets on the standby, given the output of `translate_commits`.

    A commit with no offset sync maps to `NO_POSITION`, which overwrites the translation of any earlier, higher commit.
    """
    resume_offset = coalesce("target_offset", lit(NO_POSITION))
    latest_commits = translated_commits.filter("is_current").select(
        "group_id", "target_topic", "partition_no", resume_offset
    )
    return latest_commits.toDF(*GROUP_PARTITION_COLUMNS, "committed_offset")


def count_failover_duplicates(
    translated_commits: DataFrame, source: DataFrame, origin: str = PRIMARY
) -> DataFrame:
    """Count the ``source`` records each group would reprocess after a failover, given `translate_commits` output.

    These are the records from the synced offset up to the committed offset. Without an offset sync, the group
    restarts from the beginning of the partition.
    """
    topic = get_original_topic_name(origin, "target_topic")
    latest_commits = broadcast_if_small(
        translated_commits.filter("is_current").withColumn("topic", topic)
    )
    offset = col("record_offset")
    is_reprocessed = (offset >= coalesce("synced_source_offset", offset)) & (
        offset < get_valid_committed_offset()
    )
    duplicate_counts = (
        source.join(latest_commits, PARTITION_COLUMNS)
        .filter(is_reprocessed)
        .groupBy(*GROUP_PARTITION_COLUMNS)
        .agg(count_distinct(offset).alias("records_repeated"))
    )
    return latest_commits.join(
        duplicate_counts, GROUP_PARTITION_COLUMNS, "left"
    ).select(
        *GROUP_PARTITION_COLUMNS,
        "committed_offset",
        col("target_offset").alias("resume_offset"),
        zeroifnull("records_repeated").alias("records_repeated"),
    )


def check_mirror_completeness(
    source: DataFrame,
    target: DataFrame,
    topics: Sequence[str] = MIRRORED_TOPICS,
    origin: str = PRIMARY,
) -> DataFrame:
    """Compare each partition with its mirror by content, since offsets differ between clusters."""

    def select_comparison_columns(records: DataFrame, is_source: bool) -> DataFrame:
        # Compare SHA-256 digests to avoid shuffling the full values.
        digest = unhex(sha2("record_value", 256)).alias("digest")
        return records.select(
            *POSITION_COLUMNS,
            "record_key",
            digest,
            "record_ts",
            lit(is_source).alias("is_source"),
        )

    mirrored = filter_by_topics(target, *(f"{origin}.{topic}" for topic in topics))
    unprefixed = mirrored.withColumn("topic", get_original_topic_name(origin))
    content_counts = (
        union_all(
            [
                select_comparison_columns(filter_by_topics(source, *topics), True),
                select_comparison_columns(unprefixed, False),
            ]
        )
        .distinct()
        .groupBy(*PARTITION_COLUMNS, "record_key", "digest", "record_ts")
        .agg(
            count_if("is_source").alias("in_source"),
            count_if(~col("is_source")).alias("in_target"),
        )
    )
    source_count = col("in_source")
    target_count = col("in_target")
    matched_count = least(source_count, target_count)
    return content_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum(source_count).alias("source_records"),
        F.sum(target_count).alias("target_records"),
        F.sum(matched_count).alias("matched"),
        F.sum(source_count - matched_count).alias("missing"),
        F.sum(when(source_count > 0, target_count - matched_count).otherwise(0)).alias(
            "duplicated"
        ),
        F.sum(when(source_count == 0, target_count).otherwise(0)).alias("unexpected"),
        F.min(when(source_count > target_count, col("record_ts"))).alias(
            "oldest_missing_ts"
        ),
    )


def check_heartbeats(
    cluster_records: DataFrame, now: Column, stale_after_s: int = STALE_AFTER_S
) -> DataFrame:
    """Return each cluster's heartbeat status ('alive', 'stale' or 'missing') as of ``now``, and its longest gap."""
    heartbeats = distinct_records(
        filter_by_topics(cluster_records, HEARTBEAT_TOPIC).filter(
            col("record_ts") <= now
        ),
        "cluster_name",
    )
    heartbeat_stats = (
        with_running_aggregates(
            heartbeats,
            ["cluster_name"],
            ["record_ts", *LOG_ORDER],
            before=running_max_before("record_ts"),
        )
        .groupBy("cluster_name")
        .agg(
            count("*").alias("heartbeat_count"),
            F.max("record_ts").alias("last_heartbeat"),
            seconds_between(F.max("record_ts"), now).alias("age_s"),
            F.max(seconds_between("before", "record_ts")).alias("longest_gap_s"),
        )
    )
    age = col("age_s")
    status = (
        when(age.isNull(), "missing")
        .when(age <= stale_after_s, "alive")
        .otherwise("stale")
    )
    cluster_names = cluster_records.select("cluster_name").distinct()
    return (
        cluster_names.join(heartbeat_stats, "cluster_name", "left")
        .fillna(0, ["heartbeat_count"])
        .withColumn("status", status)
    )
