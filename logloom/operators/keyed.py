"""Deduplication and union helpers. Aggregations are used instead of windows so that hot keys combine map-side."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when

from logloom.model import LOG_ORDER, POSITION_COLUMNS


def distinct_records(records: DataFrame, *scope_cols: str) -> DataFrame:
    """Deduplicate records by log position and any additional ``scope_cols``, such as the cluster."""
    # Put the offset first: it is the most selective column, so Spark's sort comparisons finish sooner.
    return records.dropDuplicates([*reversed(POSITION_COLUMNS), *scope_cols])


def deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate consumer attempts by ``attempt_id``."""
    return attempts.dropDuplicates(["attempt_id"])


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), with ``aggregations`` over all of the key's rows."""
    return _select_row_per_key(max_by, df, keys, struct(*order_by), aggregations)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Return each key's first row by ``order_by`` (nulls first), with ``aggregations`` over all of the key's rows."""
    return _select_row_per_key(min_by, df, keys, struct(*order_by), aggregations)


def get_last_record_per_key(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's last record in log order, with a ``records`` count. A key must not span topics."""
    return _select_record_per_key(max_by, records, keys)


def get_first_record_per_key(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's first record in log order, with a ``records`` count. A key must not span topics."""
    return _select_record_per_key(min_by, records, keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_record_per_key(
    select_fn: Callable[[Column, Column], Column],
    records: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Select one record per key by log order and count the key's distinct records.

    Duplicates cannot affect the selection, so only positions are deduplicated and values are shuffled just once.
    ``records`` is scanned twice, so checkpoint it first if the keys are parsed from JSON.
    """
    positions = (
        records.select(*reversed(LOG_ORDER), *keys)
        .distinct()
        .withColumn("_counts", lit(True))
    )
    sort_key = when(col("_counts").isNull(), struct(*LOG_ORDER))
    combined = union_all([records, positions])
    return _select_row_per_key(
        select_fn, combined, keys, sort_key, {"records": count("_counts")}
    ).drop("_counts")


def _select_row_per_key(
    select_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    aggregations: dict[str, Column],
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    selected = df.groupBy(*keys).agg(
        select_fn(non_key_struct, sort_key).alias("_row"), *agg_exprs
    )
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns),
        *aggregations,
    )
