"""Row numbers, running totals and lagged values over groups of any size.

``Window.partitionBy(topic, partition)`` would sort an entire log partition in one task. `with_running_aggregates`
gets the same results by windowing over range slices of each group and merging in the carry-over from earlier slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    struct,
)

from logloom.operators.skew import SLICE_COLUMN, RangeSlicer


@dataclass(frozen=True)
class RunningAggregate:
    """A window function decomposed into per-slice computations and a merge step."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial value within the row's own slice."""
    summary: Callable[[Sequence[str]], Column]
    """Aggregates a slice into a summary for later slices, given the order columns."""
    carry: Callable[[str], Column]
    """Combines the summaries of all earlier slices."""
    merge: Callable[[Column, Column], Column]
    """Merges ``within`` and ``carry`` into the final value. ``carry`` is null in a group's first slice."""


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return RunningAggregate(
        lambda window: F.row_number().over(window).cast("bigint"),
        lambda _: count("*"),
        F.sum,
        _add_carry,
    )


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum of ``value``, including the current row. ``value`` must not be null."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_frame_ending_at(window, 0)),
        lambda _: F.sum(value),
        F.sum,
        _add_carry,
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Return the minimum non-null ``value`` up to and including the current row."""
    return RunningAggregate(
        lambda window: F.min(value).over(_frame_ending_at(window, 0)),
        lambda _: F.min(value),
        F.min,
        least,
    )


def running_max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum non-null ``value`` of the preceding rows."""
    return RunningAggregate(
        lambda window: F.max(value).over(_frame_ending_at(window, -1)),
        lambda _: F.max(value),
        F.max,
        greatest,
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Return the previous row's ``columns`` as a struct, or null for the first row of a group."""
    row = struct(*columns)
    return RunningAggregate(
        lambda window: lag(row).over(window),
        lambda order: max_by(row, struct(*order)),
        last,
        coalesce,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add the running aggregates in ``columns``, grouped by ``keys``. Ties in ``order`` are broken arbitrarily.

    The full rows are shuffled once. Two additional passes read only the referenced columns, so checkpoint ``df``
    first if those are expensive to compute.
    """
    sliced_df = RangeSlicer(df, keys, order).assign(df)
    summaries_df = (
        sliced_df.filter(col(SLICE_COLUMN) > 0)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                aggregate.summary(order).alias(name)
                for name, aggregate in columns.items()
            )
        )
    )
    preceding_slices = _frame_ending_at(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN), -1
    )
    carry_df = summaries_df.select(
        struct(*keys, SLICE_COLUMN).alias("_into"),
        *(
            aggregate.carry(name).over(preceding_slices).alias(f"_carried_{name}")
            for name, aggregate in columns.items()
        ),
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    partial_df = sliced_df.withColumns(
        {name: aggregate.within(slice_window) for name, aggregate in columns.items()}
    )
    merged_columns = [
        aggregate.merge(col(name), col(f"_carried_{name}")).alias(name)
        for name, aggregate in columns.items()
    ]
    # Safe to broadcast: only split groups have summaries, at most two rows for each of up to MAX_SLICES boundaries.
    joined_df = partial_df.join(
        broadcast(carry_df), struct(*keys, SLICE_COLUMN) == col("_into"), "left"
    )
    return joined_df.select(*df.columns, *merged_columns)


def _frame_ending_at(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))
