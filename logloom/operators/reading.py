"""Select the records a consumer reads, by topic, partition, offset or consumer group position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, greatest, lit, size, when

from logloom.functions import json_values
from logloom.functions.records import non_empty_key
from logloom.model import (
    CONTENT_COLUMNS,
    GROUP_PARTITION_COLUMNS,
    GROUP_POSITION_COLUMNS,
    LOG_ORDER,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    SENSOR_READING_SCHEMA,
)
from logloom.operators.keyed import distinct_records
from logloom.operators.offsets import (
    EARLIEST,
    OffsetResetStrategy,
    get_boundary_offset,
    get_group_partitions,
    get_offset_ranges,
)
from logloom.operators.running import row_number, with_running_aggregates
from logloom.operators.skew import broadcast_if_small

DEFAULT_POLL_SIZE = 500


def filter_by_topics(records: DataFrame, *topics: str) -> DataFrame:
    """Return the rows of the given topics. Supports streaming."""
    return records.filter(col("topic").isin(*topics))


def split_into_increments(
    records: DataFrame, cutoff_times: Sequence[Column]
) -> list[DataFrame]:
    """Split the log at ascending ``cutoff_times`` into an initial batch, one increment per later cutoff, and the rest.

    Each partition is split just before its first record with a timestamp at or after the cutoff.
    """
    offset = col("record_offset")
    cutoff_offsets = array(
        *(
            F.min(when(col("record_ts") >= cutoff_time, offset))
            for cutoff_time in cutoff_times
        )
    ).alias("cuts")
    with_cutoffs = records.join(
        broadcast_if_small(records.groupBy(*PARTITION_COLUMNS).agg(cutoff_offsets)),
        PARTITION_COLUMNS,
    )
    increment_index = size(
        F.filter("cuts", lambda cutoff_offset: cutoff_offset <= offset)
    )
    return [
        with_cutoffs.filter(increment_index == index).select(*records.columns)
        for index in range(len(cutoff_times) + 1)
    ]


def filter_by_topic_pattern(records: DataFrame, pattern: str) -> DataFrame:
    """Return the rows whose topic name fully matches a regular expression, including topics created later."""
    return records.filter(col("topic").rlike(rf"(?s)\A(?:{pattern})\z"))


def read_partitions(
    records: DataFrame,
    topic: str,
    partitions: Sequence[int] | None = None,
    start: OffsetResetStrategy | int = EARLIEST,
    limit: int | None = None,
) -> DataFrame:
    """Read partitions (all by default) from the earliest, latest or a given offset, without a consumer group.

    An offset below a partition's earliest offset is clamped to it. Records are deduplicated and include their
    partition's ``start_offset`` and ``available``, the total offsets from start to end across the selected partitions.
    With a ``limit``, only the first ``limit`` records in log order are returned, numbered from 1 in ``read_no``.
    """
    selected = filter_by_topics(records, topic)
    if partitions is not None:
        selected = selected.filter(col("partition_no").isin(list(partitions)))
    ranges = get_offset_ranges(selected)
    if isinstance(start, int):
        start_positions = ranges.withColumn(
            "start_offset", greatest("earliest_offset", lit(start))
        )
        selected = selected.filter(col("record_offset") >= start)
    else:
        start_positions = ranges.withColumn("start_offset", get_boundary_offset(start))
    remaining = greatest(col("next_offset") - col("start_offset"), lit(0))
    available = F.sum(remaining).over(Window.partitionBy("topic"))
    bounds = start_positions.select(
        *PARTITION_COLUMNS, "start_offset", available.alias("available")
    )
    fetched = selected.join(broadcast_if_small(bounds), PARTITION_COLUMNS).filter(
        col("record_offset") >= col("start_offset")
    )
    if limit is not None:
        fetched = fetched.join(
            broadcast_if_small(_get_first_positions(fetched, limit)), POSITION_COLUMNS
        )
    return distinct_records(fetched).withColumn("record_key", non_empty_key())


def start_offsets(
    records: DataFrame,
    positions: DataFrame,
    auto_offset_reset: OffsetResetStrategy = EARLIEST,
) -> DataFrame:
    """Return the ``start_offset`` to resume from and the ``next_offset`` for each group and non-empty partition."""
    assignments = get_group_partitions(positions, get_offset_ranges(records))
    start_offset = coalesce("committed_offset", get_boundary_offset(auto_offset_reset))
    return assignments.select(
        *GROUP_PARTITION_COLUMNS, start_offset.alias("start_offset"), "next_offset"
    )


def get_backlog(records: DataFrame, start_positions: DataFrame) -> DataFrame:
    """Return each group's unread records, given the output of `start_offsets`."""
    joined = records.select(*POSITION_COLUMNS, *CONTENT_COLUMNS).join(
        broadcast_if_small(start_positions), PARTITION_COLUMNS
    )
    unread = joined.filter(col("record_offset") >= col("start_offset"))
    return distinct_records(
        unread.select(*GROUP_POSITION_COLUMNS, *CONTENT_COLUMNS), "group_id"
    )


def assign_poll_numbers(
    backlog: DataFrame, poll_size: int = DEFAULT_POLL_SIZE
) -> DataFrame:
    """Add ``poll_no`` to `get_backlog` output: the poll that delivers each record, from 1 per group and partition."""
    numbered = with_running_aggregates(
        backlog, GROUP_PARTITION_COLUMNS, ["record_offset"], place=row_number()
    )
    return numbered.select(
        *GROUP_POSITION_COLUMNS,
        ceil(col("place") / poll_size).alias("poll_no"),
        *CONTENT_COLUMNS,
    )


def sensor_readings(records: DataFrame) -> DataFrame:
    """Decode sensor records into typed columns. A malformed field becomes null without affecting the others."""
    return json_values.decode(records, SENSOR_READING_SCHEMA).select(
        *LOG_ORDER,
        non_empty_key().alias("record_key"),
        "record_ts",
        "readable",
        "sensor_id",
        "reading",
        "unit",
        col("sequence").alias("sequence_no"),
    )


def _get_first_positions(records: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` positions in log order, using only position columns to avoid shuffling unread values."""
    read_no = (
        F.row_number()
        .over(Window.partitionBy("topic").orderBy(*LOG_ORDER))
        .cast("bigint")
    )
    return (
        records.select(*POSITION_COLUMNS)
        .distinct()
        .orderBy(*LOG_ORDER)
        .limit(limit)
        .withColumn("read_no", read_no)
    )
