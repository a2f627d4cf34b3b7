"""Deduplicate a stream's records or events, no matter how late the duplicates arrive.

Records mostly arrive in offset order, so a table tracks only a high-water mark (the next offset) per partition,
committed atomically with its rows. A batch is checked against previously seen offsets only if it goes below that
mark, and only from its lowest offset onward. State never expires, so late records are never dropped and old
duplicates are always detected.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, create_map, explode, lit

from logloom.model import LOG_ORDER, POSITION_COLUMNS
from logloom.operators.keyed import get_first_per_key, union_all
from logloom.operators.running import previous_row, running_sum, with_running_aggregates
from logloom.sources.keyed_table import AggregateTable
from logloom.sources.stored import BatchId, StoredTable
from logloom.streaming.progress import CommitProgress
from logloom.streaming.runner import BatchHandler, RunOptions, run_batches

Transform = Callable[[DataFrame], DataFrame]

NEXT_OFFSETS = "next_offsets"

_MAX_FILTER_RANGES = 64
_MAX_OFFSET = 2**63 - 1
_TIMES_SEEN = "_times_seen"


class UnseenRecords(NamedTuple):
    """The ``rows`` not yet in a table and the high-water ``marks`` to commit with them.

    ``reaches_back`` is true if the batch has offsets below a high-water mark, so some may already be in the table.
    """

    rows: DataFrame
    marks: dict[str, Any]
    reaches_back: bool


class _OffsetRange(NamedTuple):
    partition: tuple
    first: int
    last: int


def find_unseen_records(
    table: StoredTable,
    df: DataFrame,
    position_cols: Sequence[str] = tuple(POSITION_COLUMNS),
    stored_as: Sequence[str] | None = None,
) -> UnseenRecords:
    """Return the rows of ``df`` whose position is not in ``table``, deduplicated by position.

    ``position_cols`` lists the partition columns followed by the offset column. ``stored_as`` gives their names in
    the table if they differ. Collects one row per log partition in the batch to the driver.
    """
    stored_as = stored_as or position_cols

    def read_seen_positions(overlapping_ranges: Sequence[_OffsetRange]) -> DataFrame:
        return (
            table.read()
            .filter(_build_range_filter(overlapping_ranges, stored_as))
            .select(*stored_as)
            .toDF(*position_cols)
        )

    return _filter_unseen(df, position_cols, table.marks(), read_seen_positions)


def advance_marks(
    marks: Mapping[str, Any], next_offsets: Mapping[tuple, int]
) -> dict[str, Any]:
    """Return the high-water marks advanced to the given per-partition ``next_offsets``. Marks never decrease."""
    current = _get_next_offsets(marks)
    advanced = {
        partition: max(end, current.get(partition, end))
        for partition, end in next_offsets.items()
    }
    return {
        NEXT_OFFSETS: [
            [*partition, end] for partition, end in (current | advanced).items()
        ]
    }


class SeenOffsets:
    """Tracks a consumer's processed positions as offset ranges. ``template_df`` has only the position columns.

    A range is stored as two *edges*: +1 at its first offset and -1 after its last. The edges of adjacent ranges
    cancel out, so ranges are merged by summing, and a partition without gaps collapses to a single range regardless
    of arrival order.
    """

    def __init__(self, path: str, template_df: DataFrame) -> None:
        *self._partition, self._offset = self._position = template_df.columns
        schema = template_df.withColumn("edge", lit(0).cast("bigint")).schema
        self._edges = _RangeEdgeTable(
            template_df.sparkSession, path, schema, self._position, edge=F.sum
        )

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether this micro-batch has already been recorded."""
        return self._edges.holds(batch_id)

    def unseen(self, df: DataFrame) -> UnseenRecords:
        """Like `find_unseen_records`. An offset has been seen if the edges above it have a nonzero sum."""

        def read_seen_positions(
            overlapping_ranges: Sequence[_OffsetRange],
        ) -> DataFrame:
            candidates_df = df.filter(
                _build_range_filter(overlapping_ranges, self._position)
            ).select(*self._position, lit(0).alias("edge"))
            unbounded_ranges = [
                r._replace(last=_MAX_OFFSET) for r in overlapping_ranges
            ]
            combined_df = (
                self._edges.read()
                .filter(_build_range_filter(unbounded_ranges, self._position))
                .unionByName(candidates_df.distinct())
            )
            sort_keys = {
                "_fall": bitwise_not(self._offset),
                "_is_edge": col("edge") != 0,
            }
            keyed_df = combined_df.withColumns(sort_keys).checkpoint()
            summed_df = with_running_aggregates(
                keyed_df, self._partition, list(sort_keys), above=running_sum("edge")
            )
            return summed_df.filter("NOT _is_edge AND above != 0").select(
                *self._position
            )

        return _filter_unseen(
            df, self._position, self._edges.marks(), read_seen_positions
        )

    def add(self, df: DataFrame, batch_id: BatchId, marks: Mapping[str, Any]) -> None:
        """Record the positions of rows returned by `unseen`, along with their high-water marks."""
        offset = col(self._offset)
        edges = explode(create_map(offset, lit(1), offset + 1, lit(-1))).alias(
            self._offset, "edge"
        )
        self._edges.upsert(df.select(*self._partition, edges), batch_id, marks)

    def ranges(self) -> DataFrame:
        """Return each partition's maximal contiguous ranges, from ``first_offset`` to ``next_offset`` (exclusive)."""
        edges_df = with_running_aggregates(
            self._edges.read(),
            self._partition,
            [self._offset],
            start=previous_row(self._offset),
        )
        bounds = col("start")[self._offset].alias("first_offset"), col(
            self._offset
        ).alias("next_offset")
        return edges_df.filter(col("edge") < 0).select(*self._partition, *bounds)


class _RangeEdgeTable(AggregateTable):
    def _merged(self, layers: DataFrame) -> DataFrame:
        return super()._merged(layers).filter(col("edge") != 0)


def run_deduplicated_by_offset(
    stream: DataFrame,
    handler: BatchHandler,
    folder: str,
    options: RunOptions = RunOptions(),
    position_cols: Sequence[str] = tuple(POSITION_COLUMNS),
    prepare: Transform | None = None,
    on_commit: Callable[[CommitProgress], None] | None = None,
) -> None:
    """Call `run_batches` with deduplication by offset, for handlers whose output does not track input positions.

    The handler receives each batch's new records, transformed by ``prepare`` and checkpointed. Batches with no new
    records are skipped. Positions are added to `SeenOffsets` after the handler returns.
    """
    seen_offsets = SeenOffsets(f"{folder}/seen_offsets", stream.select(*position_cols))

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if seen_offsets.holds(batch_id):
            return
        unseen = seen_offsets.unseen(batch_df)
        checkpointed_df = (
            prepare(unseen.rows) if prepare else unseen.rows
        ).checkpoint()
        if not (unseen.reaches_back and checkpointed_df.isEmpty()):
            handler(checkpointed_df, batch_id)
            seen_offsets.add(checkpointed_df, batch_id, unseen.marks)

    run_batches(stream, process_batch, folder, options, on_commit=on_commit)


def run_deduplicated_by_identity(
    events: DataFrame,
    key_cols: Sequence[str],
    handler: Callable[[DataFrame, DataFrame, BatchId], None],
    folder: str,
    options: RunOptions = RunOptions(),
    dedup_condition: Column | None = None,
) -> None:
    """Call `run_batches` with the first record of each key in ``key_cols`` not seen in an earlier batch.

    Records for which ``dedup_condition`` is false are passed as the handler's second argument and do not mark their
    key as seen. Spark's state store counts the records per key, and a key is new if all of them are in the current
    batch. A batch therefore looks up only its own keys, and unlike with ``dropDuplicates``, hot keys are partially
    aggregated before the shuffle.
    """
    flagged_df = events.withColumn(
        "_counts", lit(True) if dedup_condition is None else dedup_condition
    )
    key_counts_df = (
        flagged_df.filter("_counts")
        .groupBy(*key_cols)
        .agg(count("*").alias(_TIMES_SEEN))
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        is_excluded = col("_counts").eqNullSafe(False)
        is_new = count("_counts") == F.max(_TIMES_SEEN)
        first_per_key_df = get_first_per_key(
            batch_df.filter(~is_excluded),
            key_cols,
            [_TIMES_SEEN, *LOG_ORDER],
            _is_new=is_new,
        )
        handler(
            first_per_key_df.filter("_is_new").select(events.columns),
            batch_df.filter(is_excluded).select(events.columns),
            batch_id,
        )

    run_batches(
        union_all([flagged_df, key_counts_df]),
        process_batch,
        folder,
        options,
        output_mode="update",
        pin=True,
    )


def _filter_unseen(
    df: DataFrame,
    position_cols: Sequence[str],
    marks: Mapping[str, Any],
    read_seen_positions: Callable[[Sequence[_OffsetRange]], DataFrame],
) -> UnseenRecords:
    """Drop duplicate and already seen rows. ``read_seen_positions`` must cover at least the ranges passed to it."""
    next_offsets = _get_next_offsets(marks)
    batch_ranges = _stretches(df, position_cols)
    ranges_below_mark = (
        r for r in batch_ranges if r.first < next_offsets.get(r.partition, r.first)
    )
    overlapping_ranges = [
        r._replace(last=min(r.last, next_offsets[r.partition] - 1))
        for r in ranges_below_mark
    ]
    # Put the offset first: it is the most selective column, so Spark's sort comparisons short-circuit sooner.
    dedup_keys = [*reversed(position_cols)]
    deduplicated_df = df.dropDuplicates(dedup_keys)
    if overlapping_ranges:
        deduplicated_df = deduplicated_df.join(
            read_seen_positions(overlapping_ranges), dedup_keys, "left_anti"
        ).select(*df.columns)
    return UnseenRecords(
        deduplicated_df,
        advance_marks(marks, {r.partition: r.last + 1 for r in batch_ranges}),
        bool(overlapping_ranges),
    )


def _get_next_offsets(marks: Mapping[str, Any]) -> dict[tuple, int]:
    return {tuple(partition): end for *partition, end in marks.get(NEXT_OFFSETS, [])}


def _stretches(df: DataFrame, position_cols: Sequence[str]) -> list[_OffsetRange]:
    *partition_cols, offset_col = position_cols
    offset_bounds = (
        df.groupBy(*partition_cols).agg(F.min(offset_col), F.max(offset_col)).collect()
    )
    return [
        _OffsetRange(tuple(partition), first, last)
        for *partition, first, last in offset_bounds
    ]


def _build_range_filter(
    offset_ranges: Sequence[_OffsetRange], position_cols: Sequence[str]
) -> Column:
    """Build a predicate on the offset ranges that can be pushed down to Parquet.

    More than `_MAX_FILTER_RANGES` ranges are merged into one, which only makes the filter less selective.
    """
    *partition_cols, offset_col = map(col, position_cols)
    if len(offset_ranges) > _MAX_FILTER_RANGES:
        return offset_col.between(
            min(r.first for r in offset_ranges), max(r.last for r in offset_ranges)
        )

    def is_in_range(r: _OffsetRange) -> Column:
        return reduce(
            operator.and_,
            map(operator.eq, partition_cols, r.partition),
            offset_col.between(r.first, r.last),
        )

    return reduce(operator.or_, map(is_in_range, offset_ranges))
