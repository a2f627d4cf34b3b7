"""Find the records that differ between a mirror and its source without shuffling the ones that match.

Mirroring changes offsets but preserves timestamps, so both logs are bucketed into the same time ranges (the
``stretch`` column). Each side computes a digest per range, partially aggregated before any shuffle. As in a Merkle
tree comparison, ranges with matching digests are pruned and the rest are subdivided until they are small. Only the
records in those leaf ranges are compared individually.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    octet_length,
    sha2,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from logloom.functions.times import from_micros, to_micros
from logloom.model import PARTITION_COLUMNS, POSITION_COLUMNS
from logloom.operators.keyed import distinct_records, union_all
from logloom.operators.running import running_sum, with_running_aggregates
from logloom.operators.skew import broadcast_if_small

MISSING, UNEXPECTED = "missing", "unexpected"

ROWS_PER_LEAF = 16

# Each level's time ranges span 2 ** n microseconds: about 18 minutes, 17 seconds, 0.25 seconds, and so on.
_LEVELS = (30, 24, 18, 12, 6, 0)
_RANGE_KEY_COLUMNS = [*PARTITION_COLUMNS, "stretch"]
_SOURCE_FLAG_COLUMN = "is_source"


class ReconciliationResult(NamedTuple):
    """The DataFrames described in `reconcile`, and the number of records ``compared`` individually."""

    differences: DataFrame
    stretches: DataFrame
    compared: int


def reconcile(
    source: DataFrame, target: DataFrame, rows_per_leaf: int = ROWS_PER_LEAF
) -> ReconciliationResult:
    """Compare two logs with the same schema and topic names by content (key, value and timestamp) per partition.

    ``differences`` holds full records with a ``verdict``. If the same content occurs t times in the target, its
    source records after the first t are `MISSING`; target records whose content is not in the source are
    `UNEXPECTED`. Duplicate rows at the same offset count once.
    ``stretches`` holds the leaf ranges whose digests differ, with source and target row counts. Duplicate rows and
    records redelivered by the mirror also cause digest mismatches, and are only ruled out in the final step.
    """
    combined = source.withColumn(_SOURCE_FLAG_COLUMN, lit(True)).unionByName(
        target.withColumn(_SOURCE_FLAG_COLUMN, lit(False))
    )
    content = concat(
        _encode_for_hashing("record_key"),
        _encode_for_hashing("record_value"),
        _encode_for_hashing(to_micros("record_ts").cast("string")),
    )
    fingerprints = {
        "micros": to_micros("record_ts"),
        "hash": xxhash64(content),
        "content": sha2(content, 256),
    }
    remaining = combined.withColumn("micros", fingerprints["micros"]).withColumn(
        "hash", fingerprints["hash"]
    )
    leaf_ranges = []
    candidates = []
    for shift in _LEVELS:
        bucketed = remaining.withColumn("stretch", shiftright("micros", shift))
        is_small = (greatest("source_rows", "target_rows") <= rows_per_leaf) | lit(
            shift == 0
        )
        is_leaf = is_small | (least("source_rows", "target_rows") == 0)
        mismatched_ranges = broadcast_if_small(
            _find_mismatched_ranges(bucketed).withColumn("is_leaf", is_leaf)
        )
        range_records = bucketed.join(mismatched_ranges, _RANGE_KEY_COLUMNS)
        if shift == _LEVELS[0]:
            range_records = range_records.withColumn("content", fingerprints["content"])
        range_records = range_records.select(
            _SOURCE_FLAG_COLUMN, *POSITION_COLUMNS, *fingerprints, "is_leaf"
        ).checkpoint()

        start, end = (
            from_micros(shiftleft(col("stretch") + step, shift)) for step in (0, 1)
        )
        bounds = start.alias("stretch_start"), end.alias("stretch_end")
        leaf_ranges.append(
            mismatched_ranges.filter("is_leaf").select(
                *PARTITION_COLUMNS, *bounds, "source_rows", "target_rows"
            )
        )
        candidates.append(
            range_records.filter("is_leaf").select(
                _SOURCE_FLAG_COLUMN, *POSITION_COLUMNS, "content"
            )
        )
        remaining = range_records.filter("NOT is_leaf").drop("is_leaf")
        if mismatched_ranges.filter("NOT is_leaf").isEmpty():
            break

    compared_records = union_all(candidates).distinct().checkpoint()
    verdicts = broadcast_if_small(_classify_records(compared_records))
    differences = distinct_records(
        combined.join(verdicts, [_SOURCE_FLAG_COLUMN, *POSITION_COLUMNS]),
        _SOURCE_FLAG_COLUMN,
    ).select("verdict", *source.columns)
    return ReconciliationResult(
        differences, union_all(leaf_ranges), compared_records.count()
    )


def _encode_for_hashing(value: Column | str) -> Column:
    """Encode a value as length-prefixed bytes, so concatenation is unambiguous and null differs from empty."""
    length_prefix = concat(octet_length(value).cast("string"), lit(":")).cast("binary")
    return coalesce(concat(length_prefix, coalesce(value).cast("binary")), lit(b"-"))


def _find_mismatched_ranges(records: DataFrame) -> DataFrame:
    """Return the time ranges in which the target's contents may differ from the source's.

    Equal digests and row counts imply a match, unless a duplicate target row is masking a lost record.
    To detect that, distinct offsets are also counted, using 64-bit bitmaps.
    """
    offset = col("record_offset")
    is_source = col(_SOURCE_FLAG_COLUMN)
    offset_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )
    bitmap_stats = records.groupBy(
        *_RANGE_KEY_COLUMNS, _SOURCE_FLAG_COLUMN, shiftright(offset, 6)
    ).agg(
        count("*").alias("rows"),
        bit_count(bit_or(offset_bit)).alias("records"),
        F.sum(col("hash").cast("decimal(38)")).alias("digest"),
    )
    range_stats = bitmap_stats.groupBy(*_RANGE_KEY_COLUMNS).agg(
        F.sum(when(is_source, col("rows")).otherwise(0)).alias("source_rows"),
        F.sum(when(is_source, 0).otherwise(col("rows"))).alias("target_rows"),
        F.sum(when(is_source, 0).otherwise(col("records"))).alias("target_records"),
        F.sum(when(is_source, col("digest")).otherwise(-col("digest"))).alias(
            "imbalance"
        ),
    )
    mismatch_condition = (
        "imbalance != 0 OR source_rows != target_rows OR target_records != target_rows"
    )
    return range_stats.filter(mismatch_condition).drop("target_records", "imbalance")


def _classify_records(records: DataFrame) -> DataFrame:
    """Label records `MISSING` or `UNEXPECTED` using running counts per content hash, and drop the rest.

    Each hash's rows are ordered as: a marker row if the source has that content, target records, source records.
    """
    content_keys = [*PARTITION_COLUMNS, "content"]
    source_markers = (
        records.filter(_SOURCE_FLAG_COLUMN).select(*content_keys).distinct()
    )
    is_source = col(_SOURCE_FLAG_COLUMN)
    running_aggregates = {
        "in_source": running_sum(is_source.isNull().cast("int")),
        "surplus": running_sum(when(is_source, 1).when(~is_source, -1).otherwise(0)),
    }
    with_counts = with_running_aggregates(
        union_all([records, source_markers]),
        content_keys,
        [_SOURCE_FLAG_COLUMN, "record_offset"],
        **running_aggregates,
    )
    verdict = when(is_source & (col("surplus") > 0), MISSING).when(
        col("in_source") == 0, UNEXPECTED
    )
    return with_counts.select(
        _SOURCE_FLAG_COLUMN, *POSITION_COLUMNS, verdict.alias("verdict")
    ).dropna()
