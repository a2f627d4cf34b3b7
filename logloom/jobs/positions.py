"""Committed consumer group offsets, and the consume and reset operations that update them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from logloom.model import GROUP_PARTITION_COLUMNS, PARTITION_COLUMNS
from logloom.operators.offsets import (
    EARLIEST,
    OffsetResetStrategy,
    Reset,
    get_current_positions,
    get_offset_ranges,
    compute_reset_positions,
)
from logloom.operators.reading import (
    DEFAULT_POLL_SIZE,
    get_backlog,
    assign_poll_numbers,
    start_offsets,
)
from logloom.sources.keyed_table import KeyedTable
from logloom.sources.stored import BatchId

POSITION_SCHEMA = (
    "group_id string, topic string, partition_no int, committed_offset bigint"
)

DELIVERY_SCHEMA = """
    group_id string, topic string, partition_no int, record_offset bigint, poll_no bigint,
    record_key string, record_value string
"""


class GroupPositions(KeyedTable):
    """Stores the next offset to read for each consumer group and partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, POSITION_SCHEMA, keys=GROUP_PARTITION_COLUMNS)

    def start_from(self, commits: DataFrame) -> None:
        """Initialize the table from a commit history. Does nothing if the table already exists."""
        if not self.exists():
            self.upsert(get_current_positions(commits))

    def consume(
        self,
        records: DataFrame,
        deliver: Callable[[DataFrame], None],
        reset_strategy: OffsetResetStrategy = EARLIEST,
        poll_size: int = DEFAULT_POLL_SIZE,
    ) -> None:
        """Pass every group's backlog to ``deliver``, and commit the new offsets only if it succeeds.

        ``reset_strategy`` sets where a group starts in a partition with no committed offset. A negative offset counts
        as uncommitted, so a partition whose offsets are all below -1 cannot be marked as consumed.
        """
        start_offsets_df = start_offsets(
            records, self.read(), reset_strategy
        ).checkpoint()
        deliver(assign_poll_numbers(get_backlog(records, start_offsets_df), poll_size))
        self.upsert(
            start_offsets_df.withColumn(
                "committed_offset", greatest("start_offset", "next_offset")
            )
        )

    def advance(
        self, group_id: str, written_records: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Advance a group's offsets past ``written_records``. Late records never move an offset backwards."""
        end_offsets_df = get_offset_ranges(written_records).select(
            lit(group_id), *PARTITION_COLUMNS, "next_offset"
        )
        group_offsets_df = (
            self.read().filter(col("group_id") == group_id).union(end_offsets_df)
        )
        self.upsert(
            group_offsets_df.groupBy(*GROUP_PARTITION_COLUMNS).agg(
                F.max("committed_offset").alias("committed_offset")
            ),
            batch,
        )

    def reset(
        self,
        records: DataFrame,
        configs: DataFrame,
        resets: Sequence[Reset],
        execute: bool,
    ) -> DataFrame:
        """Return all offsets after ``resets``, with their ``previous_offset``. Dry run unless ``execute`` is true."""
        before_df = self.read().withColumnRenamed("committed_offset", "previous_offset")
        targets_df = compute_reset_positions(records, configs, resets).checkpoint()
        if execute:
            self.upsert(targets_df)
            after_df = self.read()
        else:
            after_df = (
                self.read()
                .join(targets_df, GROUP_PARTITION_COLUMNS, "left_anti")
                .unionByName(targets_df)
            )
        reset_flags_df = targets_df.select(
            *GROUP_PARTITION_COLUMNS, lit(True).alias("was_reset")
        )
        return (
            after_df.join(before_df, GROUP_PARTITION_COLUMNS, "left")
            .join(reset_flags_df, GROUP_PARTITION_COLUMNS, "left")
            .fillna(False)
        )
