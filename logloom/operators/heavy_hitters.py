"""Find heavy hitters, the keys that exceed a given share of their topic, without counting every key.

Each task builds a weighted Misra-Gries sketch of its partition: a fixed number of counters per topic, each of which
underestimates by at most the topic's weight divided by that number. Merging the sketches preserves this error bound
for the whole log (Agarwal et al., 2012), giving a small candidate set with no false negatives. The candidates are
then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, xxhash64

from logloom.functions.records import byte_size
from logloom.operators.skew import broadcast_if_small

HOT_KEY_SHARE = Fraction(1, 1000)

_MEASURES = ("row_count", "value_bytes")
_SUMMARY_SCHEMA = (
    "topic string, key_hash bigint, weight bigint, measure string, is_total boolean"
)
_ROWS_PER_BATCH = 200_000


def find_heavy_hitters(
    records: DataFrame, share: Fraction | float = HOT_KEY_SHARE
) -> DataFrame:
    """Return the keys that exceed ``share`` of their topic's rows or value bytes, with exact counts and shares.

    Duplicates are counted, and rows with a null key count towards the totals. ``byte_share`` is null for a topic with
    no value bytes. The log is scanned twice; shuffle size depends only on ``share`` and the number of topics and tasks.
    """
    share = Fraction(str(share))
    if not 0 < share <= 1:
        raise ValueError("a share lies above 0 and is at most 1")

    def exceeds_share(weight_col: str, total_col: str, threshold: Fraction) -> Column:
        return (
            col(weight_col).cast("decimal(38)") * threshold.denominator
            > col(total_col).cast("decimal(38)") * threshold.numerator
        )

    # This number of counters limits the underestimate to half the share.
    sketches = build_frequency_sketches(
        records, counters=math.ceil(2 / share)
    ).checkpoint()
    total_exprs = (
        F.sum(when(col("measure") == name, col("weight"))).alias(f"all_{name}")
        for name in _MEASURES
    )
    totals = broadcast_if_small(
        sketches.where("is_total").groupBy("topic").agg(*total_exprs)
    )
    estimates = (
        sketches.where("NOT is_total")
        .groupBy("topic", "key_hash")
        .pivot("measure", _MEASURES)
        .sum("weight")
    )
    exceeds_rows, exceeds_bytes = (
        exceeds_share(name, f"all_{name}", share / 2) for name in _MEASURES
    )
    candidate_keys = broadcast_if_small(
        estimates.join(totals, "topic")
        .where(exceeds_rows | exceeds_bytes)
        .select("topic", "key_hash")
    )

    candidate_rows = (
        _compute_key_weights(records)
        .where("is_keyed")
        .join(candidate_keys, ["topic", "key_hash"], "semi")
    )
    exact_counts = candidate_rows.groupBy("topic", "record_key").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    exceeds_rows, exceeds_bytes = (
        exceeds_share(name, f"all_{name}", share) for name in _MEASURES
    )
    row_share, byte_share = (try_divide(name, f"all_{name}") for name in _MEASURES)
    heavy_hitters = exact_counts.join(totals, "topic").where(
        exceeds_rows | exceeds_bytes
    )
    return heavy_hitters.select(
        *exact_counts.columns,
        row_share.alias("row_share"),
        byte_share.alias("byte_share"),
    )


def build_frequency_sketches(records: DataFrame, counters: int) -> DataFrame:
    """Build a sketch per task, topic and measure: an ``is_total`` row and up to ``counters`` key weight estimates."""
    return (
        _compute_key_weights(records)
        .drop("record_key")
        .mapInPandas(partial(_sketch_partition, counters), _SUMMARY_SCHEMA)
    )


def _compute_key_weights(records: DataFrame) -> DataFrame:
    key = col("record_key")
    weights = lit(1).cast("bigint").alias("row_count"), byte_size("record_value").alias(
        "value_bytes"
    )
    return records.select(
        "topic",
        key,
        xxhash64(key).alias("key_hash"),
        key.isNotNull().alias("is_keyed"),
        *weights,
    )


def _sketch_partition(
    counters: int, chunks: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    totals, sketches = None, dict.fromkeys(_MEASURES)
    for batch in _rebatch_chunks(chunks):
        totals = (
            pd.concat([totals, batch.set_index("topic")[list(_MEASURES)]])
            .groupby("topic")
            .sum()
        )
        batch_weights = (
            batch[batch["is_keyed"]]
            .groupby(["topic", "key_hash"], sort=False)[list(_MEASURES)]
            .sum()
        )
        sketches = {
            name: _prune_counters(pd.concat([sketch, batch_weights[name]]), counters)
            for name, sketch in sketches.items()
        }
    for name in _MEASURES if totals is not None else ():
        yield totals[name].reset_index(name="weight").assign(
            key_hash=0, measure=name, is_total=True
        )
        yield sketches[name].reset_index(name="weight").assign(
            measure=name, is_total=False
        )


def _prune_counters(weights: pd.Series, counters: int) -> pd.Series:
    """Sum weights by key, subtract each topic's largest weight outside its top ``counters``, and keep positive ones."""
    merged = (
        weights.groupby(["topic", "key_hash"], sort=False)
        .sum()
        .sort_values(ascending=False)
    )
    is_over_capacity = (
        merged.groupby("topic", sort=False).cumcount().to_numpy() >= counters
    )
    decremented = (
        merged
        - (merged * is_over_capacity)
        .groupby("topic", sort=False)
        .transform("max")
        .to_numpy()
    )
    return decremented[decremented > 0]


def _rebatch_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= _ROWS_PER_BATCH:
            yield pd.concat(buffer, ignore_index=True)
            buffer = []
    if buffer:
        yield pd.concat(buffer, ignore_index=True)
