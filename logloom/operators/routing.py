"""Assign partitions and offsets to new records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, map_from_arrays
from pyspark.sql.types import BinaryType

from logloom.functions.records import bytes_hash, key_hash, key_partition
from logloom.model import DEFAULT_PARTITION_COUNT, LOG_ORDER, PARTITION_COLUMNS
from logloom.operators.running import row_number, with_running_aggregates

# A derived record stores the partition and offset of its source record in these columns.
SOURCE_POSITION_SCHEMA = "source_partition int, source_offset bigint"
SOURCE_ORDER = ["source_partition", "source_offset"]


def with_source_position(records: DataFrame) -> DataFrame:
    """Store each record's position in the source columns for republishing, leaving ``partition_no`` unchanged."""
    return records.withColumn(
        "source_partition", col("partition_no")
    ).withColumnRenamed("record_offset", "source_offset")


def restore_source_position(derived_records: DataFrame) -> DataFrame:
    """Replace each record's partition and offset with those stored by `with_source_position`."""
    return derived_records.drop(*LOG_ORDER).withColumnsRenamed(
        dict(zip(SOURCE_ORDER, LOG_ORDER))
    )


def route_by_key(
    records: DataFrame, partition_count: int = DEFAULT_PARTITION_COUNT
) -> DataFrame:
    """Set ``partition_no`` by hashing ``record_key`` (string or binary), so that equal keys share a partition."""
    hash_fn = (
        bytes_hash
        if records.schema["record_key"].dataType == BinaryType()
        else key_hash
    )
    return records.withColumn("partition_no", hash_fn("record_key") % partition_count)


def route_by_known_keys(
    records: DataFrame,
    keys: Sequence[str],
    partition_count: int = DEFAULT_PARTITION_COUNT,
) -> DataFrame:
    """Route like `route_by_key`, hashing each key only once. Every record's key must be in the small set ``keys``."""
    partition_exprs = (key_partition(lit(key), partition_count) for key in keys)
    partitions = (
        records.sparkSession.range(1, numPartitions=1).select(*partition_exprs).first()
    )
    partition_by_key = map_from_arrays(lit(list(keys)), lit(list(partitions)))
    return records.withColumn("partition_no", partition_by_key[col("record_key")])


def route_round_robin(
    records: DataFrame,
    order: Sequence[str],
    partition_count: int = DEFAULT_PARTITION_COUNT,
    start_index: int = 0,
) -> DataFrame:
    """Assign each topic's records to partitions round-robin, in ``order``.

    ``start_index`` is the number of records already routed. The record at index 0 goes to partition 0.
    """
    numbered_df = with_running_aggregates(records, ["topic"], order, _turn=row_number())
    record_index = col("_turn") + (start_index - 1)
    return numbered_df.withColumn(
        "partition_no", (record_index % partition_count).cast("int")
    ).drop("_turn")


def route(
    records: DataFrame,
    order: Sequence[str],
    partition_count: int = DEFAULT_PARTITION_COUNT,
) -> DataFrame:
    """Route records with a key (including the empty key) by hash, and records with a null key round-robin."""
    has_null_key = col("record_key").isNull()
    keyed_df = route_by_key(records.filter(~has_null_key), partition_count)
    # Without the checkpoint, every pass of offset assignment would recompute the round-robin routing.
    return keyed_df.unionByName(
        route_round_robin(
            records.filter(has_null_key), order, partition_count
        ).checkpoint()
    )


def fan_out(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return one copy of every record for each of ``topics``."""
    return records.withColumn("topic", explode(lit(list(topics))))


def assign_offsets(
    records: DataFrame, order: Sequence[str], end_offsets: DataFrame | None = None
) -> DataFrame:
    """Assign consecutive offsets per partition in ``order``, starting at ``next_offset`` in ``end_offsets`` or at 0."""
    numbered_df = with_running_aggregates(
        records, PARTITION_COLUMNS, order, _number=row_number()
    )
    start_offset = lit(0)
    if end_offsets is not None:
        numbered_df = numbered_df.join(end_offsets, PARTITION_COLUMNS, "left")
        start_offset = coalesce("next_offset", start_offset)
    return numbered_df.withColumn(
        "record_offset", start_offset + col("_number") - 1
    ).drop("_number", "next_offset")
