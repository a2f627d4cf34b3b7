"""Utilities for handling data skew in windows and joins.

A topic has only a few partitions regardless of its size, and a single hot key may hold a third of its data.
Aggregations handle this through map-side combining. Windows and joins do not, so they use the helpers here.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from logloom.functions.planning import with_pushdown_barrier
from logloom.functions.times import MICROSECOND_FORMAT
from logloom.session import get_parallelism

SLICE_COLUMN = "_slice"

MAX_SLICES = 16_384
MAX_BROADCAST_ROWS = 500_000

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 8
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": MICROSECOND_FORMAT}


class RangeSlicer:
    """Range-partitions the large groups of ``df`` into consecutive slices of roughly equal size.

    Up to `MAX_SLICES` boundaries are sampled from the data, so gaps and ties in the leading ``order`` columns do
    not matter. The boundaries are embedded in the plan as literals, so a task that is retried after an executor
    failure assigns its rows to the same slices.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        group_hash = xxhash64(*keys) if keys else lit(0)
        self._place = struct(group_hash.alias("_group"), *order)
        sort_keys_df = df.select(group_hash.alias("_group"), *order)
        self._cut_type = ArrayType(sort_keys_df.schema)
        sorted_samples = sort_array(collect_list(struct(*sort_keys_df.columns)))
        boundaries = F.filter(
            sorted_samples,
            lambda _, index: index % _SAMPLES_PER_SLICE == _SAMPLES_PER_SLICE // 2,
        )
        sample_df = _sample_by_hash(
            sort_keys_df, (_get_slice_count(df) - 1) * _SAMPLES_PER_SLICE
        )
        self._cuts = json.loads(
            sample_df.agg(to_json(boundaries, _JSON_TIMESTAMP_OPTIONS)).first()[0]
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`: a positive slice id that increases with the sort order, or 0 for unsplit groups."""
        sort_key = col("_place")
        slice_index = col(SLICE_COLUMN)
        search_df = df.withColumns({"_place": self._place, SLICE_COLUMN: lit(0)})
        # Binary search over the boundaries, with one projection per level so that it stays in generated code.
        for level in reversed(range(len(self._cuts).bit_length())):
            midpoints = _build_typed_literal(
                self._cuts[2**level - 1 :: 2 ** (level + 1)], self._cut_type
            )
            search_df = search_df.withColumn(
                SLICE_COLUMN,
                slice_index * 2
                + when(get(midpoints, slice_index) <= sort_key, 1).otherwise(0),
            )
        boundary_groups = _build_typed_literal(
            [boundary["_group"] for boundary in self._cuts], "array<bigint>"
        )
        is_split = sort_key["_group"].isin(
            get(boundary_groups, slice_index - 1), get(boundary_groups, slice_index)
        )
        sliced_df = search_df.select(
            *df.columns,
            when(is_split, slice_index + 1).otherwise(0).alias(SLICE_COLUMN),
        )
        return with_pushdown_barrier(sliced_df, SLICE_COLUMN)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``facts`` to ``lookup``, salting the hot keys of ``facts`` to spread them across tasks.

    The join keys ``on`` must have the same types on both sides, and ``identity`` must uniquely identify the fact
    rows within a key. Each hot key, including null, gets one salt per occurrence in a bounded sample, which limits
    both the number of hot keys and the replicated lookup rows. Sampling takes one pass over ``facts``, or over
    ``sample_from``: a cheaper source with the same ``on`` and ``identity``. The sample never affects the result.
    """
    join_key_hash = xxhash64(*on)
    row_hash = xxhash64(*identity)
    hashed_df = (facts if sample_from is None else sample_from).select(
        join_key_hash.alias("_key"), row_hash.alias("_row")
    )
    sample_df = _sample_by_hash(hashed_df, _get_slice_count(facts) * _SAMPLES_PER_SLICE)
    key_counts = Counter(row["_key"] for row in sample_df.select("_key").collect())
    hot_keys = [
        {"_key": key, "_salts": count}
        for key, count in key_counts.items()
        if count > _SAMPLES_PER_SLICE
    ]
    if not hot_keys:
        return facts.join(lookup, list(on), how)
    hot_keys_literal = _build_typed_literal(
        hot_keys, "array<struct<_key: bigint, _salts: bigint>>"
    )
    hot_keys_df = broadcast(
        facts.sparkSession.range(1, numPartitions=1).select(inline(hot_keys_literal))
    )
    salt_count = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys_df, join_key_hash == col("_key"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    all_salts = explode(sequence(lit(0), salt_count - 1))
    return (
        add_salt(facts, pmod(row_hash, salt_count))
        .join(add_salt(lookup, all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs fall back to a shuffle join. Spark cannot tell in advance that an aggregate such as "one row per
    partition" is tiny, and would shuffle the entire log by partition before finding out.
    """
    checkpointed_df = df.checkpoint()
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def _build_typed_literal(values: list, data_type: ArrayType | str) -> Column:
    return from_json(lit(json.dumps(values)), data_type, _JSON_TIMESTAMP_OPTIONS)


def _get_slice_count(df: DataFrame) -> int:
    return min(get_parallelism(df.sparkSession) * _SLICES_PER_TASK, MAX_SLICES)


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows in one pass. Hashing makes the sample independent of data layout."""
    row_hash = xxhash64(*df.columns)
    min_hash_columns = [min_by(column, row_hash).alias(column) for column in df.columns]
    return (
        df.groupBy(pmod(row_hash, sample_size).alias("_slot"))
        .agg(*min_hash_columns)
        .drop("_slot")
    )
