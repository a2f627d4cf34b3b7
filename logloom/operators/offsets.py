"""Partition offset ranges, consumer group positions and offset resets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from logloom.model import (
    GROUP_PARTITION_COLUMNS,
    GROUP_TOPIC_COLUMNS,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from logloom.operators.keyed import distinct_records, union_all
from logloom.operators.skew import broadcast_if_small

EARLIEST = "earliest"
LATEST = "latest"

NO_POSITION = -1

OffsetResetStrategy = Literal["earliest", "latest"]


class Reset(NamedTuple):
    """A request to reset a consumer group to the earliest or latest offsets of a topic."""

    group_id: str
    topic: str
    to: OffsetResetStrategy


def get_offset_ranges(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``earliest_offset``, ``next_offset`` and any extra ``aggregates`` for each non-empty partition."""
    return records.groupBy(*PARTITION_COLUMNS).agg(
        F.min("record_offset").alias("earliest_offset"),
        (F.max("record_offset") + 1).alias("next_offset"),
        *aggregates,
    )


def get_declared_partitions(configs: DataFrame) -> DataFrame:
    """Return one row per topic and partition declared in the topic configs."""
    partition_numbers = sequence(lit(0), col("partition_count") - 1)
    return configs.filter(col("partition_count") > 0).select(
        "topic", explode(partition_numbers).alias("partition_no")
    )


def get_declared_offset_ranges(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the offset range of each declared partition. Empty partitions start and end at 0."""
    ranges = get_declared_partitions(configs).join(
        get_offset_ranges(records), PARTITION_COLUMNS, "left"
    )
    return ranges.fillna(0, ["earliest_offset", "next_offset"])


def summarize_log_state(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Return each partition's offset range and the number of records actually stored in it."""
    partition_stats = get_offset_ranges(
        distinct_records(records), count("*").alias("stored_records")
    )
    available = col("next_offset") - col("earliest_offset")
    return (
        partition_stats.join(
            get_declared_partitions(configs), PARTITION_COLUMNS, "full"
        )
        .fillna(0)
        .select(
            *PARTITION_COLUMNS,
            "earliest_offset",
            "next_offset",
            available.alias("available"),
            "stored_records",
            (available - col("stored_records")).alias("missing_offsets"),
        )
    )


def summarize_topics(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the partition end offsets and their sum for each declared topic."""
    ranges = get_declared_partitions(configs).join(
        get_offset_ranges(records), PARTITION_COLUMNS, "left"
    )
    sorted_end_offsets = sort_array(
        collect_list(struct("partition_no", zeroifnull("next_offset").alias("end")))
    )
    topic_stats = ranges.groupBy("topic").agg(
        array_join(sorted_end_offsets["end"].cast("array<string>"), ",").alias(
            "end_offsets"
        ),
        F.sum("next_offset").alias("total_end_offsets"),
        count_if(col("next_offset").isNull()).alias("empty_partitions"),
    )
    topics = configs.select(
        "topic", col("topic").startswith("_").alias("is_system"), "partition_count"
    )
    return topics.join(topic_stats, "topic", "left").fillna(
        {"end_offsets": "", "total_end_offsets": 0, "empty_partitions": 0}
    )


def get_current_positions(commits: DataFrame) -> DataFrame:
    """Return each group's latest ``committed_offset`` per partition, even if an earlier commit was higher."""
    return commits.groupBy(*GROUP_PARTITION_COLUMNS).agg(
        max_by("committed_offset", "commit_id").alias("committed_offset")
    )


def filter_positions(
    positions: DataFrame, group_id: str | None, topic: str | None
) -> DataFrame:
    """Filter positions by group, topic or both. If both are given, the pair is included even without a commit."""
    filters = {
        name: value
        for name, value in zip(GROUP_TOPIC_COLUMNS, (group_id, topic))
        if value is not None
    }
    for name, value in filters.items():
        positions = positions.filter(col(name) == value)
    if len(filters) < len(GROUP_TOPIC_COLUMNS):
        return positions
    placeholder = positions.sparkSession.range(1).select(
        *(lit(value).alias(name) for name, value in filters.items())
    )
    return union_all([positions, placeholder])


def get_valid_committed_offset() -> Column:
    """Return the committed offset, or null if it is negative (the sentinel for no position)."""
    return when(col("committed_offset") >= 0, col("committed_offset"))


def get_subscriptions(positions: DataFrame) -> DataFrame:
    """Return each group's subscribed topics, defined as those it has ever committed an offset for."""
    return positions.select(*GROUP_TOPIC_COLUMNS).distinct()


def get_group_partitions(positions: DataFrame, partitions: DataFrame) -> DataFrame:
    """Join ``partitions`` to each group subscribed to their topic, adding its `get_valid_committed_offset`."""
    assignments = (
        get_subscriptions(positions)
        .join(partitions, "topic")
        .join(positions, GROUP_PARTITION_COLUMNS, "left")
    )
    return assignments.withColumn("committed_offset", get_valid_committed_offset())


def plan_offset_resets(
    records: DataFrame, positions: DataFrame, configs: DataFrame
) -> DataFrame:
    """Preview resetting each group to earliest and to latest: the new offset and the records replayed or skipped."""
    assignments = broadcast_if_small(
        get_group_partitions(positions, get_declared_offset_ranges(records, configs))
    )
    was_read = col("record_offset") < coalesce("committed_offset", "earliest_offset")
    progress = (
        distinct_records(records.select(*POSITION_COLUMNS))
        .join(assignments, PARTITION_COLUMNS)
        .groupBy(*GROUP_PARTITION_COLUMNS)
        .agg(count_if(was_read).alias("read"), count_if(~was_read).alias("unread"))
    )
    is_rewind = col("reset_to") == EARLIEST
    return (
        assignments.join(progress, GROUP_PARTITION_COLUMNS, "left")
        .withColumn("reset_to", explode(lit([EARLIEST, LATEST])))
        .select(
            *GROUP_PARTITION_COLUMNS,
            "reset_to",
            col("committed_offset").alias("current_offset"),
            col("next_offset").alias("log_end_offset"),
            when(is_rewind, get_boundary_offset(EARLIEST))
            .otherwise(get_boundary_offset(LATEST))
            .alias("new_offset"),
            zeroifnull(when(is_rewind, col("read"))).alias("records_replayed"),
            zeroifnull(when(~is_rewind, col("unread"))).alias("records_skipped"),
        )
    )


def compute_reset_positions(
    records: DataFrame, configs: DataFrame, resets: Sequence[Reset]
) -> DataFrame:
    """Return the new ``committed_offset`` for every declared partition of each reset's topic."""
    ranges = get_declared_offset_ranges(
        records.filter(col("topic").isin([reset.topic for reset in resets])), configs
    )
    return union_all(
        ranges.filter(col("topic") == reset.topic).select(
            lit(reset.group_id).alias("group_id"),
            *PARTITION_COLUMNS,
            get_boundary_offset(reset.to).alias("committed_offset"),
        )
        for reset in resets
    )


def get_boundary_offset(strategy: OffsetResetStrategy) -> Column:
    """Return the `get_offset_ranges` column that corresponds to the reset strategy."""
    if strategy not in (EARLIEST, LATEST):
        raise ValueError(f"expected {EARLIEST!r} or {LATEST!r}, not {strategy!r}")
    return col("earliest_offset" if strategy == EARLIEST else "next_offset")
