"""Consumers that append each record or event to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from logloom.jobs.positions import GroupPositions
from logloom.model import (
    CONTENT_COLUMNS,
    LOG_ORDER,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from logloom.operators.offsets import (
    EARLIEST,
    LATEST,
    OffsetResetStrategy,
    get_boundary_offset,
    get_offset_ranges,
)
from logloom.operators.reading import (
    filter_by_topic_pattern,
    filter_by_topics,
    sensor_readings,
)
from logloom.operators.skew import MAX_BROADCAST_ROWS
from logloom.operators.validation import with_event_id
from logloom.operators.words import ENRICHED_TOPIC, SNAPSHOT_TOPIC, monitor_lines
from logloom.sources.stored import BatchId, CompactedTable, StoredTable
from logloom.streaming.once import (
    Transform,
    run_deduplicated_by_identity,
    find_unseen_records,
)
from logloom.streaming.runner import RunOptions, run_batches

AUDIT_SCHEMA = "topic string, event_id string, partition_no int, record_offset bigint, record_value string"

DELIVERED_SCHEMA = """
    topic string, partition_no int, record_offset bigint, run_no int,
    record_key string, record_value string, record_ts timestamp_ntz
"""


class StartOffsets:
    """A consumer's starting offsets, persisted in ``folder``. ``start`` only takes effect on the first run.

    With `LATEST`, these are the end offsets of ``log_df`` at that time. New partitions are read from the beginning.
    """

    def __init__(
        self, folder: str, log_df: DataFrame, start: OffsetResetStrategy
    ) -> None:
        offsets_df = get_offset_ranges(log_df).select(
            *PARTITION_COLUMNS, get_boundary_offset(start).alias("start_offset")
        )
        table = StoredTable(
            log_df.sparkSession, f"{folder}/start_offsets", offsets_df.schema
        )
        if not table.last_commit():
            table.append(offsets_df.filter(lit(start == LATEST)))
        self.offsets = table.read()

    def skip_history(self, records: DataFrame) -> DataFrame:
        """Drop records before the starting offsets, including redelivered duplicates. Also works on streams."""
        offsets_df = (
            broadcast(self.offsets)
            if self.offsets.count() <= MAX_BROADCAST_ROWS
            else self.offsets
        )
        offset = col("record_offset")
        filtered_df = records.join(offsets_df, PARTITION_COLUMNS, "left").filter(
            offset >= coalesce("start_offset", offset)
        )
        return filtered_df.select(*records.columns)


class GroupConsumer:
    """One run of a consumer group subscribed to ``topics`` of a growing log, by default all non-system topics.

    Instantiating it joins the group. A new group resolves ``start`` against the current ``log_df`` and persists the
    offsets immediately. Later runs resume from the group's offsets, so no records are missed during downtime.
    """

    def __init__(
        self,
        folder: str,
        log_df: DataFrame,
        group_id: str,
        topics: Sequence[str] | None = None,
        start: OffsetResetStrategy = EARLIEST,
    ) -> None:
        self.folder = f"{folder}/{group_id}"
        self.group_id = group_id
        self._topics = topics
        self.delivered = CompactedTable(
            log_df.sparkSession, f"{self.folder}/delivered", DELIVERED_SCHEMA
        )
        self.positions = GroupPositions(log_df.sparkSession, f"{self.folder}/positions")
        self._start = StartOffsets(self.folder, self._chosen(log_df), start)
        if not self.positions.exists():
            position_columns = {
                "group_id": lit(group_id),
                "committed_offset": col("start_offset"),
            }
            self.positions.upsert(self._start.offsets.withColumns(position_columns))
        self.run_no = self.delivered.marks().get("runs", 0) + 1
        self.delivered.set_marks({"runs": self.run_no})

    def run(self, records: DataFrame, options: RunOptions = RunOptions()) -> None:
        """Append new records from the log stream to `delivered`, tagged with this run's ``run_no``."""
        subscribed_df = self._chosen(records).select(
            *POSITION_COLUMNS, *CONTENT_COLUMNS
        )
        run_batches(
            self._start.skip_history(subscribed_df), self._deliver, self.folder, options
        )

    def _chosen(self, records: DataFrame) -> DataFrame:
        return (
            filter_by_topics(records, *self._topics)
            if self._topics
            else records.filter(~col("topic").startswith("_"))
        )

    def _deliver(self, records: DataFrame, batch: BatchId) -> None:
        unseen = find_unseen_records(self.delivered, records)
        self.delivered.append(
            unseen.rows.withColumn("run_no", lit(self.run_no)), batch, unseen.marks
        )
        self.positions.advance(self.group_id, records, batch)


def subscribe(
    records: DataFrame,
    folder: str,
    topics: Sequence[str] | None = None,
    pattern: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Consume the given ``topics``, or all topics matching ``pattern``, into a table."""
    if (topics is None) == (pattern is None):
        raise ValueError("give either topics or a pattern")
    subscribed_df = (
        filter_by_topics(records, *topics)
        if pattern is None
        else filter_by_topic_pattern(records, pattern)
    )
    return _collect_to_table(subscribed_df, lambda df: df, folder, options)


def consume_sensor_readings(
    records: DataFrame, folder: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Decode one topic's sensor records into typed columns and append them to a table."""
    return _collect_to_table(records, sensor_readings, folder, options, LOG_ORDER)


def audit_events(
    records: DataFrame, folder: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Consume events into an audit table, deduplicated by topic and event id no matter how late a duplicate arrives."""
    events_df = (
        with_event_id(records)
        .dropna(subset=["event_id"])
        .select("topic", "event_id", *LOG_ORDER, "record_value")
    )
    audit_table = CompactedTable(records.sparkSession, f"{folder}/rows", AUDIT_SCHEMA)
    run_deduplicated_by_identity(
        events_df,
        ["event_id", "topic"],
        lambda new_df, _, batch: audit_table.append(new_df, batch),
        folder,
        options,
    )
    return audit_table.read()


def monitor_outputs(
    records: DataFrame,
    folder: str,
    options: RunOptions = RunOptions(),
    show: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Store a one-line summary of each text worker output record. ``show`` is called with new rows only."""
    return _collect_to_table(
        filter_by_topics(records, ENRICHED_TOPIC, SNAPSHOT_TOPIC),
        monitor_lines,
        folder,
        options,
        show=show,
    )


def _collect_to_table(
    records: DataFrame,
    decode: Transform,
    folder: str,
    options: RunOptions,
    position_columns: Sequence[str] = tuple(POSITION_COLUMNS),
    show: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    raw_df = records.select(*POSITION_COLUMNS, *CONTENT_COLUMNS)
    table = CompactedTable(
        records.sparkSession, f"{folder}/rows", decode(raw_df).schema
    )

    def append_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if table.holds(batch):
            return
        unseen = find_unseen_records(table, batch_df, position_columns)
        decoded_df = decode(unseen.rows)
        if show:
            show(decoded_df)
        table.append(decoded_df, batch, unseen.marks)

    run_batches(raw_df, append_batch, folder, options)
    return table.read()
