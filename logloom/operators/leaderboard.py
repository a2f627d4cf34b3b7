"""Compute the exact running top-k words after every step of a long sequence, in parallel.

Counts only increase, so a word can enter the leaderboard only at a step in which it occurs. The steps are
range-partitioned into slices. Merging each slice's top words gives the initial leaderboard of the next slice, whose
lowest count prunes nearly all words. Each slice then processes its few remaining candidates independently, keeping
only the leaderboard as state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    row_number,
    split,
    struct,
    transform,
)

from logloom.operators.skew import SLICE_COLUMN, RangeSlicer

Leaderboard = list[dict[str, Any]]


def get_ranking_order() -> list[Column]:
    """Return sort expressions that rank by descending count, breaking ties by first occurrence."""
    return [-col("word_count"), col("first_seen")]


def with_running_leaderboard(
    steps: DataFrame, occurrences: DataFrame, order_by: Sequence[str], size: int
) -> DataFrame:
    """Add a ``leaders`` column to ``steps`` with the cumulative top ``size`` (word, count) pairs at each step.

    ``order_by`` uniquely identifies and sorts the steps. ``occurrences`` has those columns, a ``word``, its
    ``word_count`` increment, and ``first_seen``, an integer array used to break ties.
    """
    order_by = list(order_by)
    slicer = RangeSlicer(steps, [], order_by)
    occurrences = slicer.assign(occurrences)
    totals = _compute_slice_totals(occurrences)
    initial_leaderboards = _compute_initial_leaderboards(totals, size)

    candidates = totals.filter(
        col("word_count") >= _get_entry_threshold(initial_leaderboards, size)
    )
    running_window = Window.partitionBy("word", SLICE_COLUMN).orderBy(*order_by)
    running_counts = (
        occurrences.drop("first_seen")
        .join(candidates.drop("word_count"), ["word", SLICE_COLUMN])
        .groupBy("word", SLICE_COLUMN, "first_seen", "count_before", *order_by)
        .agg(F.sum("word_count").alias("added"))
        .withColumn(
            "word_count", col("count_before") + F.sum("added").over(running_window)
        )
    )
    updates = slicer.assign(
        steps.join(_collect_top_words(running_counts, order_by, size), order_by, "left")
    )
    sorted_updates = updates.repartition(SLICE_COLUMN).sortWithinPartitions(
        SLICE_COLUMN, *order_by
    )
    leaderboards = sorted_updates.mapInArrow(
        partial(_update_leaderboards, initial_leaderboards, size), sorted_updates.schema
    )
    entries = transform(
        "leaders",
        lambda entry: struct(entry["word"], entry["word_count"].alias("count")),
    )
    return leaderboards.select(*steps.columns, entries.alias("leaders"))


def _compute_slice_totals(occurrences: DataFrame) -> DataFrame:
    """Compute each word's cumulative count before and after each slice it occurs in, one row per word and slice."""
    running_window = Window.partitionBy("word").orderBy(SLICE_COLUMN)
    return (
        occurrences.groupBy("word", SLICE_COLUMN)
        .agg(
            F.sum("word_count").alias("added"), F.min("first_seen").alias("first_seen")
        )
        .withColumns(
            {
                "word_count": F.sum("added").over(running_window),
                "first_seen": F.min("first_seen").over(running_window),
            }
        )
        .select(
            "word",
            SLICE_COLUMN,
            "first_seen",
            "word_count",
            (col("word_count") - col("added")).alias("count_before"),
        )
        .checkpoint()
    )


def _collect_top_words(totals: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*get_ranking_order()))
    top_words = totals.withColumn("place", rank).filter(col("place") <= size)
    return top_words.groupBy(*keys).agg(
        collect_list(struct("word", "word_count", "first_seen")).alias("leaders")
    )


def _compute_initial_leaderboards(totals: DataFrame, size: int) -> list[Leaderboard]:
    """Return the leaderboard before each slice and after the last one.

    Collects at most ``size`` words per slice to the driver, and the number of slices is bounded.
    """
    rows = _collect_top_words(totals, [SLICE_COLUMN], size).collect()
    top_words_by_slice = {
        row[SLICE_COLUMN]: [entry.asDict() for entry in row.leaders] for row in rows
    }
    leaderboards: list[Leaderboard] = [[]]
    for slice_id in range(max(top_words_by_slice, default=0) + 1):
        leaderboards.append(
            _merge_leaderboard(leaderboards[-1], top_words_by_slice.get(slice_id), size)
        )
    return leaderboards


def _get_entry_threshold(openings: list[Leaderboard], size: int) -> Column:
    """Return the minimum count a word must reach by the end of a slice to be a leaderboard candidate in it."""
    thresholds = ",".join(
        str(leaderboard[-1]["word_count"] if len(leaderboard) == size else 0)
        for leaderboard in openings
    )
    return get(split(lit(thresholds), ",").cast("array<bigint>"), SLICE_COLUMN)


def _update_leaderboards(
    openings: list[Leaderboard], size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the per-step updates in ``leaders`` with the full running leaderboard."""
    current_slice, leaderboard = None, []
    for batch in batches:
        leaderboards = []
        for slice_id, updates in zip(
            batch[SLICE_COLUMN].to_pylist(), batch["leaders"].to_pylist()
        ):
            if slice_id != current_slice:
                current_slice = slice_id
                leaderboard = openings[min(slice_id, len(openings) - 1)]
            leaderboard = _merge_leaderboard(leaderboard, updates, size)
            leaderboards.append(leaderboard)
        field_index = batch.schema.get_field_index("leaders")
        yield batch.set_column(
            field_index,
            batch.field(field_index),
            pa.array(leaderboards, batch.field(field_index).type),
        )


def _merge_leaderboard(
    leaderboard: Leaderboard, updates: Leaderboard | None, size: int
) -> Leaderboard:
    if not updates:
        return leaderboard
    latest_by_word = {entry["word"]: entry for entry in (*leaderboard, *updates)}
    return sorted(
        latest_by_word.values(),
        key=lambda entry: (-entry["word_count"], entry["first_seen"]),
    )[:size]
