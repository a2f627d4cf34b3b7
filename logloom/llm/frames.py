"""DataFrame helpers for applying operators to corpus texts and joining the results back to the input rows.

Results never require ``doc_id`` to be non-null or unique, and intermediate columns never collide with the caller's.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.llm.arrays import CHUNK_BYTES, chunks, list_chunks
from logloom.operators.skew import salted_join
from logloom.session import configure

DOC_KEY = "doc_key"
TEXT_HASH = "text_hash"

MAX_BROADCAST_SETTING = "spark.logloom.llm.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000

_MIN_ROWS_PER_TASK = 10_000
_GC_HEAP_THRESHOLD = 0.55
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply `configure` to the session and lower the Arrow batch size, unless it has been set explicitly."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    return configure(spark)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def text_hash() -> Column:
    """Return a 64-bit hash of the ``text`` column."""
    return xxhash64(coalesce("text", lit(""))).alias(TEXT_HASH)


def doc_key() -> Column:
    """Return a composite key of the id, which may be null or non-unique, and the text hash. Duplicates share a key."""
    return struct(col("doc_id").alias("doc_id"), text_hash()).alias(DOC_KEY)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Embed a few rows as a literal in the query plan, so that reading them does not start a Python worker."""
    rows_literal = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, so that it survives executor loss."""
    prepare_session(df.sparkSession)
    return df.checkpoint()


def packed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and coalesce it based on its row count, regardless of how many tasks wrote it."""
    return _checkpoint_and_measure(df, lit(1))[0]


def _checkpoint_and_measure(df: DataFrame, weight: Column) -> tuple[DataFrame, int]:
    checkpointed_df = checkpoint_df(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size = checkpointed_df.coalesce(parallelism).agg(F.sum(weight)).first()[0] or 0
    _release_unused_broadcasts(df.sparkSession)
    return checkpointed_df.coalesce(max(parallelism, size // _MIN_ROWS_PER_TASK)), size


def _release_unused_broadcasts(spark: SparkSession) -> None:
    """Trigger GC on a large heap. Spark frees unused broadcasts only after GC, and the JVM tends to grow instead."""
    runtime = spark._jvm.Runtime.getRuntime()
    if runtime.totalMemory() > _GC_HEAP_THRESHOLD * runtime.maxMemory():
        runtime.gc()


class LookupTable:
    """A checkpointed table for joining to larger DataFrames.

    It is broadcast if its measured ``size`` is at most `MAX_BROADCAST_SETTING`. Otherwise a salted shuffle join
    spreads skewed keys across tasks. ``weight`` gives each row's size as an equivalent number of narrow rows.
    """

    def __init__(self, df: DataFrame, key: str, weight: Column | None = None) -> None:
        self.rows, self.size = _checkpoint_and_measure(
            df, lit(1) if weight is None else weight
        )
        self._key = key

    def onto(self, fact_df: DataFrame, salt_col: str, how: str = "inner") -> DataFrame:
        """Inner- or left-join ``fact_df`` to this table. Its ``salt_col`` distinguishes rows with the same join key."""
        max_broadcast_rows = int(
            fact_df.sparkSession.conf.get(
                MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
            )
        )
        if self.size <= max_broadcast_rows:
            return fact_df.join(F.broadcast(self.rows), self._key, how)
        return salted_join(fact_df, self.rows, [self._key], [salt_col], how)


def with_struct_fields(docs_df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add its fields to ``docs_df``, replacing columns of the same name."""
    return _replace_columns(docs_df, docs_df.select("*", inline(F.array(struct_col))))


def join_doc_results(
    docs_df: DataFrame, results: LookupTable, **columns: Column
) -> DataFrame:
    """Left-join ``results`` to ``docs_df`` and add ``columns``, replacing columns of the same name.

    ``results`` must have at most one row per `doc_key` or per `text_hash`. The expressions can reference its columns
    (null for unmatched rows), both keys, and ``text``. Salting cannot separate exact duplicate rows; adaptive query
    execution splits them if there are very many.
    """
    input_cols = _positional_column_names(docs_df)
    keyed_df = docs_df.select("*", doc_key(), text_hash(), "text").toDF(
        *input_cols, DOC_KEY, TEXT_HASH, "text"
    )
    joined_df = results.onto(keyed_df, DOC_KEY, "left")
    return _replace_columns(
        docs_df,
        joined_df.select(
            *input_cols, *(column.alias(name) for name, column in columns.items())
        ),
    )


def _replace_columns(docs_df: DataFrame, extended_df: DataFrame) -> DataFrame:
    """Restore the original column names, dropping any original column that has the same name as a new one.

    ``extended_df`` must contain the columns of ``docs_df``, under any names, followed by the new columns.
    """
    original_cols = docs_df.columns
    positional_cols = _positional_column_names(extended_df)
    new_cols = extended_df.columns[len(original_cols) :]
    replaced_cols = {name.lower() for name in new_cols}
    renames = [
        pair
        for pair in zip(positional_cols, original_cols)
        if pair[1].lower() not in replaced_cols
    ] + list(zip(positional_cols[len(original_cols) :], new_cols))
    return extended_df.toDF(*positional_cols).select(
        *(col(source).alias(name) for source, name in renames)
    )


def _positional_column_names(df: DataFrame) -> list[str]:
    return [f"column_{i}" for i in range(len(df.columns))]


def apply_text_udf(
    func: Callable[[pa.Array], Mapping[str, Any]], schema: str, text: Column
) -> Column:
    """Compute a struct column with ``func``, which maps an array of non-null texts to one array per field.

    ``func`` receives about `CHUNK_BYTES` per call, so memory use depends only on that and on the longest text.
    """
    return _apply_chunked_udf(func, schema, chunks, [text])


def apply_list_udf(
    func: Callable[..., Mapping[str, Any]],
    schema: str,
    list_col: Column,
    *other_cols: Column,
) -> Column:
    """Like `apply_text_udf`, for a non-null ``list_col`` and any additional columns.

    ``func`` receives a few thousand list elements per call.
    """
    return _apply_chunked_udf(func, schema, list_chunks, [list_col, *other_cols])


def _apply_chunked_udf(
    func: Callable[..., Mapping[str, Any]],
    schema: str,
    chunker: Callable[[pa.Array], Iterator[slice]],
    columns: Sequence[Column],
) -> Column:
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunker(arrays[0]):
                result = func(*(array[chunk] for array in arrays))
                yield pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )
        # Python workers are reused across tasks, so return unused Arrow memory to the OS.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(*columns)


class BroadcastModel:
    """A broadcast model that each Python worker unpickles once and caches for later tasks."""

    def __init__(self, broadcast: Broadcast) -> None:
        self._holder = broadcast

    @property
    def value(self) -> Any:
        """The model, deserialized on first access."""
        cache = self._holder.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache.pop("pickled"))
        return cache["model"]


def share(spark: SparkSession, model: Any) -> BroadcastModel:
    """Broadcast a model of bounded size, together with its code, once to each executor."""
    return BroadcastModel(
        prepare_session(spark).sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(model)}
        )
    )
