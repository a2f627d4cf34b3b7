"""Split a backlog into size-limited batches to avoid overloading a destination."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from logloom.functions.records import byte_size
from logloom.model import PARTITION_COLUMNS, POSITION_COLUMNS
from logloom.operators.reading import DEFAULT_POLL_SIZE
from logloom.operators.running import row_number, running_sum, with_running_aggregates

_FAN_OUT = 16
_MAX_RECORDS_IN_ONE_TASK = 200_000
_MAX_BYTES_IN_ONE_TASK = 32 << 20


@dataclass(frozen=True)
class Throttle:
    """Maximum record count and value bytes per batch. A record larger than ``max_bytes`` gets its own batch."""

    max_records: int = DEFAULT_POLL_SIZE
    max_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.max_records < 1:
            raise ValueError("a batch must have room for at least one record")


def iter_throttled_batches(
    records: DataFrame, throttle: Throttle
) -> Iterator[DataFrame]:
    """Yield all ``records`` as consecutive, non-empty batches in log order. The input must be deduplicated."""
    return (
        batch for batch, _ in iter_throttled_batches_with_offsets(records, throttle)
    )


def iter_throttled_batches_with_offsets(
    records: DataFrame, throttle: Throttle
) -> Iterator[tuple[DataFrame, dict[tuple, int]]]:
    """Yield each batch of `iter_throttled_batches` with the next offset of every partition in that batch.

    Boundaries and offsets are computed for a chunk of batches at once, so the only per-batch cost is processing it.
    """
    running_totals = {
        "_number": row_number(),
        "_bytes": running_sum(byte_size("record_value")),
    }
    row_num = col("_number")
    for chunk_df, boundaries in _stretches(
        with_running_aggregates(records, [], POSITION_COLUMNS, **running_totals),
        throttle,
    ):
        batch_start = array_max(
            F.filter(array(*map(lit, boundaries)), lambda boundary: boundary < row_num)
        )
        next_offsets = defaultdict(dict)
        for lower, *partition, upper in (
            chunk_df.groupBy(batch_start, *PARTITION_COLUMNS)
            .agg(F.max("record_offset"))
            .collect()
        ):
            next_offsets[lower][tuple(partition)] = upper + 1
        for lower, upper in pairwise(boundaries):
            yield chunk_df.filter(row_num.between(lower + 1, upper)).drop(
                *running_totals
            ), next_offsets[lower]


def _stretches(
    numbered_df: DataFrame, throttle: Throttle
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Yield checkpointed chunks with their boundaries: the row number before the chunk, then each batch's last one.

    Every batch is a filter over its chunk, so large chunks are split recursively to limit repeated scans.
    """
    chunk_df = numbered_df.checkpoint()
    row_num = col("_number")
    cumulative_bytes = col("_bytes")
    bounds = (
        F.min(row_num) - 1,
        F.max(row_num),
        F.min(cumulative_bytes - byte_size("record_value")),
        F.max(cumulative_bytes),
    )
    rows_before, last_row, bytes_before, last_byte = chunk_df.agg(
        *map(zeroifnull, bounds)
    ).first()
    max_bytes = last_byte if throttle.max_bytes is None else throttle.max_bytes
    estimated_batches = max(
        (last_row - rows_before) / throttle.max_records,
        min((last_byte - bytes_before) / max(max_bytes, 1), last_row - rows_before),
    )
    if (
        last_row - rows_before <= _MAX_RECORDS_IN_ONE_TASK
        and last_byte - bytes_before <= _MAX_BYTES_IN_ONE_TASK
    ):
        chunk_df = chunk_df.coalesce(1)
    if estimated_batches > _FAN_OUT:
        chunk_size = math.ceil(
            (last_row - rows_before)
            / min(_FAN_OUT, math.ceil(estimated_batches / _FAN_OUT))
        )
        for start in range(rows_before, last_row, chunk_size):
            yield from _stretches(
                chunk_df.filter(row_num.between(start + 1, start + chunk_size)),
                throttle,
            )
    elif rows_before < last_row:
        find_boundaries = (
            _find_boundaries_single_pass
            if last_row - rows_before <= _MAX_RECORDS_IN_ONE_TASK
            else _find_boundaries_iteratively
        )
        yield chunk_df, [
            rows_before,
            *find_boundaries(
                chunk_df,
                rows_before,
                bytes_before,
                Throttle(throttle.max_records, max_bytes),
            ),
        ]


def _find_boundaries_single_pass(
    stretch: DataFrame, done: int, bytes_done: int, throttle: Throttle
) -> list[int]:
    def update_boundaries(acc: Column, record: Column) -> Column:
        """Extend the open batch or start a new one. ``acc`` holds the closed boundaries, then the latest record."""
        fits_open_batch = (F.size(acc) > 1) & _fits_in_batch(
            record, try_element_at(acc, lit(-2)), throttle
        )
        return array_append(
            F.slice(acc, 1, F.size(acc) - fits_open_batch.cast("int")), record
        )

    sorted_records = sort_array(collect_list(struct("_number", "_bytes")))
    return stretch.agg(
        aggregate(
            sorted_records, array(_build_boundary(done, bytes_done)), update_boundaries
        )["_number"]
    ).first()[0][1:]


def _find_boundaries_iteratively(
    stretch: DataFrame, done: int, bytes_done: int, throttle: Throttle
) -> Iterator[int]:
    """Find one boundary per pass. Used for batches so large that scanning two numeric columns is negligible."""
    record = struct("_number", "_bytes")
    while True:
        in_batch = _fits_in_batch(
            record, _build_boundary(done, bytes_done), throttle
        ) | (col("_number") == done + 1)
        batch_end = (
            stretch.filter((col("_number") > done) & in_batch)
            .agg(F.max(record))
            .first()[0]
        )
        if batch_end is None:
            return
        done, bytes_done = batch_end
        yield done


def _fits_in_batch(record: Column, start: Column, throttle: Throttle) -> Column:
    record_count = record["_number"] - start["_number"]
    byte_count = record["_bytes"] - start["_bytes"]
    return (record_count <= throttle.max_records) & (byte_count <= throttle.max_bytes)


def _build_boundary(number: int, size: int) -> Column:
    return struct(lit(number), lit(size)).cast(
        "struct<_number: bigint, _bytes: bigint>"
    )
