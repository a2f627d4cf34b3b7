"""A keyed state table, updated by applying an arbitrary Python function to ordered events, with timers.

Unlike an aggregation, a state machine needs its events in order, and its timers need a single clock. Two streams
therefore run in lockstep. The first deduplicates events and stamps each with the *clock*: the running maximum of the
event time in stream order. The second applies the events to Spark's state store, using that clock as its watermark.
It never sees a late event, and its output does not depend on batch boundaries or restarts.

Passing a group to Python costs as much as processing hundreds of events, so keys are hashed into *buckets*. Each
bucket is one group and one state store row, which contains the bucket's keys that currently have state.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import Any, NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructType

from logloom.functions.planning import create_local_df
from logloom.functions.times import MICROSECOND_FORMAT, to_micros
from logloom.operators.skew import SLICE_COLUMN, RangeSlicer
from logloom.sources.folders import BatchSize
from logloom.sources.stored import BatchId, CompactedTable, StoredTable
from logloom.streaming.once import run_deduplicated_by_offset
from logloom.streaming.runner import RunOptions, in_step
from logloom.streaming.state import NO_BATCH, ManagedState

MAX_EVENTS_PER_KEY = 500_000
BUCKETS = 4096

_MAIN_LANE = -1
_BUCKETS_PER_SIDE_LANE = 16
_KEY_TEXT, _BUCKET = "_key_text", "_bucket"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": MICROSECOND_FORMAT,
    "timestampNTZFormat": MICROSECOND_FORMAT,
    "timeZone": "UTC",
}
_MIN_TIMESTAMP = -(2**63)

# Spark timers must be after 1970, and pandas timestamps end in 2262. Outside this range, state expires lazily on the
# key's next event.
_FIRST_TICK, _LAST_TICK = 10**6, 9 * 10**15


class KeyState(NamedTuple):
    """A key's ``state``, which expires once the clock passes its optional ``deadline``."""

    state: tuple
    deadline: int | None = None


class KeyProcessor(Protocol):
    """Per-key logic of a `StatefulTable`, serialized to the executors. Times are in epoch microseconds."""

    state_schema: str
    output_schema: str

    def update(
        self, key_state: KeyState | None, event: Any
    ) -> tuple[KeyState | None, Sequence[tuple]]:
        """Return the new state and the rows to emit for an event, which has the stream's columns plus ``clock``."""

    def expire(self, state: tuple) -> Sequence[tuple]:
        """Return the rows to emit when a state passes its deadline. The state is then removed."""

    def resets(self) -> Column:
        """Return a predicate that is true only for events that clear a key's state, whatever its previous value."""


class StatefulTable:
    """Applies ``processor`` to the events of each ``key`` and appends the emitted rows to `outputs`, exactly once.

    The integer column ``order`` identifies an event and defines the processing order; an event that arrives after
    higher-numbered ones is processed on arrival. ``time`` is the non-null event time column.

    Hot keys are split: events between two resets of a key need no prior state, so they run in a separate *lane*. The
    rest must be processed sequentially and are sent to the state store in rounds of about ``max_events_per_key``,
    which also limits the events a whole bucket receives per round.

    A batch rewrites every bucket it touches, so ``buckets`` should be at least 1/1000 of the number of keys that have
    state at any one time. The bucket count is fixed when the table is first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        processor: KeyProcessor,
        key: str,
        order: str,
        time: str,
        max_events_per_key: int = MAX_EVENTS_PER_KEY,
        buckets: int = BUCKETS,
    ) -> None:
        self.folder = folder
        self.outputs = CompactedTable(
            spark, f"{folder}/outputs", processor.output_schema
        )
        self._spark, self._logic = spark, processor
        self._key = key
        self._order = order
        self._time = time
        self._max_events_per_key = max_events_per_key
        self._held_schema = StructType.fromDDL(
            f"{processor.state_schema}, deadline bigint"
        )
        self._buckets = self._marks().get("buckets", buckets)

    def run(self, events_df: DataFrame, options: RunOptions = RunOptions()) -> None:
        """Consume a stream of events."""
        events_df = events_df.withColumn(self._time, to_micros(self._time))
        stamp_columns = {"clock": lit(0).cast("bigint"), "lane": lit(_MAIN_LANE)}
        staging_table = StoredTable(
            self._spark,
            f"{self.folder}/stamped",
            events_df.withColumns(stamp_columns).schema,
        )
        clamped_clock = timestamp_micros(
            least(greatest("clock", lit(_FIRST_TICK)), lit(_LAST_TICK))
        )
        # A batch must read whole commits, because the files within a commit are unordered.
        watermarked_df = (
            staging_table.read_stream(BatchSize(None))
            .withColumn("tick", clamped_clock)
            .withWatermark("tick", "1 millisecond")
        )
        # Pass integers as strings: a single null would make pandas convert a bucket's column to lossy floats.
        integer_columns = {
            field.name
            for field in events_df.schema
            if isinstance(field.dataType, IntegralType)
        }
        string_casts = {
            name: col(name).cast("string")
            for name in integer_columns - {self._order, self._time}
        }
        grouped = (
            self._with_bucket(watermarked_df)
            .withColumns(string_casts)
            .groupBy(_BUCKET, "lane")
        )
        updater = _StateUpdater(
            self._logic,
            [*events_df.columns, "clock"],
            set(string_casts),
            self._order,
            self.outputs.schema.names,
        )
        state_schema = (
            StructType()
            .add("keys", ArrayType(StringType()))
            .add("held", ArrayType(self._held_schema))
        )
        output_df = grouped.applyInPandasWithState(
            updater.to_bucket,
            self.outputs.schema,
            state_schema,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        with in_step(
            output_df, self.outputs.append, f"{self.folder}/state"
        ) as process_pending:
            process_pending()
            run_deduplicated_by_offset(
                events_df,
                partial(self._stamp, staging_table, process_pending),
                self.folder,
                options,
                [self._order],
            )

    def read(self) -> DataFrame:
        """Return the state and ``deadline`` of every key that has state.

        Timers have millisecond resolution, so a state can be flagged ``expired`` just before its timer fires.
        """
        state_store = ManagedState(self._spark, f"{self.folder}/state")
        if state_store.last_batch() == NO_BATCH:
            state_df = self._spark.createDataFrame([], self._held_schema)
        else:
            state_df = state_store.read().select(inline("value.groupState.held"))
        is_expired = col("deadline") < self._marks().get("clock", _MIN_TIMESTAMP)
        return state_df.withColumn("expired", is_expired.eqNullSafe(True))

    def _marks(self) -> dict[str, Any]:
        return StoredTable(
            self._spark, f"{self.folder}/stamped", "clock bigint"
        ).marks()

    def _with_bucket(self, events_df: DataFrame) -> DataFrame:
        key_json = to_json(struct(col(self._key).alias("key")), _JSON_TIMESTAMP_OPTIONS)
        num_buckets = when(col("lane") == _MAIN_LANE, self._buckets).otherwise(
            _BUCKETS_PER_SIDE_LANE
        )
        return events_df.withColumns(
            {_KEY_TEXT: key_json, _BUCKET: pmod(xxhash64(self._key), num_buckets)}
        )

    def _stamp(
        self,
        staging_table: StoredTable,
        process_pending: Callable[[], None],
        events_df: DataFrame,
        batch_id: BatchId,
    ) -> None:
        progress = staging_table.marks()
        order = col(self._order)
        if progress.get("batch") == list(batch_id):
            events_df = events_df.where(order > progress["last"])
        slice_window = Window.partitionBy(SLICE_COLUMN).orderBy(order)
        key_window = Window.partitionBy(SLICE_COLUMN, self._key)
        reset_order = when(self._logic.resets(), order)
        lane = when(
            (order > F.min(reset_order).over(key_window))
            & (order <= F.max(reset_order).over(key_window)),
            col(SLICE_COLUMN),
        )
        stamp_columns = {
            "clock": F.max(self._time).over(slice_window),
            "lane": lane.otherwise(_MAIN_LANE),
        }
        sliced_df = (
            RangeSlicer(events_df, [], [self._order])
            .assign(events_df)
            .withColumns(stamp_columns)
            .checkpoint()
        )

        aggregates = {
            "last": F.max(order),
            "clock": F.max("clock"),
            "load": count_if(col("lane") == _MAIN_LANE),
        }
        grouped = self._with_bucket(sliced_df).groupBy(SLICE_COLUMN, _BUCKET)
        bucket_stats_df = grouped.agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        slice_stats = sorted(
            bucket_stats_df.groupBy(SLICE_COLUMN)
            .agg(*(F.max(name).alias(name) for name in aggregates))
            .collect()
        )
        clock = progress.get("clock", _MIN_TIMESTAMP)
        for round_slices in self._rounds(slice_stats):
            *start_clocks, clock = accumulate(
                (row.clock for row in round_slices), max, initial=clock
            )
            start_clocks_df = create_local_df(
                self._spark,
                zip((row[SLICE_COLUMN] for row in round_slices), start_clocks),
                f"{SLICE_COLUMN} int, _carried bigint",
            )
            round_df = sliced_df.join(broadcast(start_clocks_df), SLICE_COLUMN)
            new_progress = {
                "batch": batch_id,
                "last": round_slices[-1].last,
                "clock": clock,
                "buckets": self._buckets,
            }
            staging_table.append(
                round_df.withColumn("clock", greatest("clock", "_carried")),
                marks=new_progress,
            )
            process_pending()

    def _rounds(self, slice_stats: Sequence[Row]) -> Iterator[list[Row]]:
        """Group consecutive slices into rounds, keeping the summed ``load`` of their largest buckets within the limit."""
        round_slices, total_load = [], 0
        for row in slice_stats:
            if round_slices and total_load + row.load > self._max_events_per_key:
                yield round_slices
                round_slices, total_load = [], 0
            round_slices.append(row)
            total_load += row.load
        if round_slices:
            yield round_slices


class _StateUpdater:
    """The executor-side part of a `StatefulTable`. ``stringified_columns`` are integer columns passed as strings."""

    def __init__(
        self,
        processor: KeyProcessor,
        columns: list[str],
        stringified_columns: set[str],
        order: str,
        output_columns: list[str],
    ) -> None:
        self._logic = processor
        self._spelled = stringified_columns
        self._order = order
        self._output_columns = output_columns
        self._event = namedtuple("Event", columns)

    def to_bucket(
        self, _: tuple, pdfs: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        states = (
            {key: KeyState(row[:-1], row[-1]) for key, row in zip(*group_state.get)}
            if group_state.exists
            else {}
        )
        events = (
            []
            if group_state.hasTimedOut
            else sorted(
                self._keyed(pdfs), key=lambda pair: getattr(pair[1], self._order)
            )
        )
        outputs = []
        for key, event in events:
            key_state = states.pop(key, None)
            if (
                key_state
                and key_state.deadline is not None
                and key_state.deadline < event.clock
            ):
                outputs += self._logic.expire(key_state.state)
                key_state = None
            key_state, emitted_rows = self._logic.update(key_state, event)
            outputs += emitted_rows
            if key_state is not None:
                states[key] = key_state

        # If these events will advance the watermark past a state's timer, expire the state now instead of storing it.
        watermark = max(
            group_state.getCurrentWatermarkMs(),
            _to_clamped_millis(events[-1][1].clock) - 1 if events else 0,
        )
        timers = {
            key: _to_clamped_millis(key_state.deadline)
            for key, key_state in states.items()
            if key_state.deadline is not None
        }
        for key in [key for key, timer in timers.items() if timer < watermark]:
            outputs += self._logic.expire(states.pop(key).state)
            del timers[key]
        if states:
            group_state.update(
                (
                    list(states),
                    [
                        _to_python_scalars((*key_state.state, key_state.deadline))
                        for key_state in states.values()
                    ],
                )
            )
            if timers:
                group_state.setTimeoutTimestamp(min(timers.values()))
        else:
            group_state.remove()
        if outputs:
            yield pd.DataFrame(outputs, columns=self._output_columns, dtype=object)

    def _keyed(self, pdfs: Iterable[pd.DataFrame]) -> Iterator[tuple[str, Any]]:
        for pdf in pdfs:
            columns = {name: pdf[name].tolist() for name in self._event._fields}
            for name in self._spelled:
                columns[name] = [
                    int(value) if isinstance(value, str) else None
                    for value in columns[name]
                ]
            yield from zip(pdf[_KEY_TEXT].tolist(), map(self._event, *columns.values()))


def _to_clamped_millis(time_us: int) -> int:
    return int(min(max(time_us, _FIRST_TICK), _LAST_TICK)) // 1000


def _to_python_scalars(values: tuple) -> tuple:
    """Convert NumPy scalars to Python values, since Spark cannot store them inside an array."""
    return tuple(
        value.item() if isinstance(value, np.generic) else value for value in values
    )
