"""Streaming SHA-256 digests for texts that are too large to concatenate in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from logloom.llm.frames import prepare_session

EMPTY_SHA256 = hashlib.sha256().hexdigest()

_ROWS_PER_BATCH = 10_000


def ordered_sha256_by_key(
    df: DataFrame, key_col: str, order_col: str, value_col: str, separator: str
) -> DataFrame:
    """Return each key with the hex ``sha256`` of its values, concatenated in ``order_col`` order.

    Values must not be null. SHA-256 is sequential, so all values for a key go through a single task, where they are
    sorted on disk and hashed as a stream. Combining many items into each value keeps that task short.
    """
    sorted_df = (
        df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .select(key_col, col(value_col).cast("binary"))
    )
    schema = df.select(key_col, lit("").alias("sha256")).schema
    prepare_session(df.sparkSession)
    return sorted_df.mapInArrow(
        partial(_compute_digests, to_arrow_schema(schema), separator.encode()), schema
    )


def _compute_digests(
    schema: pa.Schema, separator: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hash_group(group: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(group)[1])
        for _, value in group:
            hasher.update(separator + value)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
    )
    digests = (
        dict(zip(schema.names, (key, hash_group(group))))
        for key, group in groupby(rows, itemgetter(0))
    )
    for digest_batch in batched(digests, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(digest_batch), schema)
