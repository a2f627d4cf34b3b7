"""Consume an exact number of records, then stop or inject a failure to test recovery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logloom.model import POSITION_COLUMNS
from logloom.operators.running import row_number, with_running_aggregates
from logloom.operators.throttling import Throttle, iter_throttled_batches
from logloom.sources.stored import BatchId, StoredTable
from logloom.streaming.once import Transform, run_deduplicated_by_offset
from logloom.streaming.runner import RunOptions


@dataclass(frozen=True)
class Limits:
    """Record limits per run and per write. Duplicates do not count toward them."""

    max_records: int | None = None
    """Stop after this many records. The next run resumes at the following record."""
    fail_after: int | None = None
    """Fail after writing this many records, before committing. The next run reprocesses the whole micro-batch."""
    per_write: Throttle | None = None
    """Split each micro-batch, in log order, into writes of at most this size."""


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash when `Limits.fail_after` is reached."""


class _LimitReached(Exception):
    """Stops the stream without committing a batch that may have unprocessed records. Spark logs it as an error."""


def consume(
    records: DataFrame,
    write_fn: Callable[[DataFrame], None],
    folder: str,
    options: RunOptions = RunOptions(),
    limits: Limits = Limits(),
    prepare: Transform | None = None,
) -> int:
    """Pass a stream's records to ``write_fn`` at least once and return the number consumed in this run.

    ``prepare`` adds columns to the records. Its result is materialized once, however often ``write_fn`` reads it.
    """
    consumer = _LimitedConsumer(
        write_fn,
        limits,
        StoredTable(records.sparkSession, f"{folder}/stops", records.schema),
    )
    try:
        run_deduplicated_by_offset(
            records, consumer.handle, folder, options, prepare=prepare
        )
    except StreamingQueryException:
        if not consumer.stopped:
            raise
    return consumer.consumed


@dataclass
class _LimitedConsumer:
    """Enforces `Limits`. Spark only commits whole batches, so progress within a batch is saved in ``stops``."""

    write: Callable[[DataFrame], None]
    limits: Limits
    stops: StoredTable
    consumed: int = 0
    stopped: bool = False

    def handle(self, records: DataFrame, batch_id: BatchId) -> None:
        last_stop = self.stops.marks()
        start = last_stop["done"] if last_stop.get("batch") == list(batch_id) else 0
        record_count = records.count()
        active_limits = [
            limit
            for limit in (self.limits.max_records, self.limits.fail_after)
            if limit is not None
        ]
        end = min(
            [record_count, *(start + limit - self.consumed for limit in active_limits)]
        )
        if start < end:
            pending_df = (
                records
                if end - start == record_count
                else _slice_records(records, start, end)
            )
            for chunk_df in (
                iter_throttled_batches(pending_df, self.limits.per_write)
                if self.limits.per_write
                else [pending_df]
            ):
                self.write(chunk_df)
        self.consumed += end - start
        if self.consumed == self.limits.fail_after:
            raise InjectedFailure(
                f"crash drill after {self.consumed} records, before the commit"
            )
        if self.consumed == self.limits.max_records:
            self.stops.set_marks({"batch": batch_id, "done": end})
            self.stopped = True
            raise _LimitReached(f"stopping after {self.consumed} records, as asked")


def _slice_records(records: DataFrame, start: int, end: int) -> DataFrame:
    numbered_df = with_running_aggregates(
        records, [], POSITION_COLUMNS, _number=row_number()
    )
    return (
        numbered_df.filter(col("_number").between(start + 1, end))
        .drop("_number")
        .checkpoint()
    )
