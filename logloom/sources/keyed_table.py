"""A stored table with one row per key, used as an idempotent sink for redelivered records."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from logloom.operators.keyed import get_last_per_key
from logloom.sources.stored import COMMIT, BatchId, StoredTable, get_covering_spans

# Part of the storage format: a table must be read with the same value it was written with.
LAYERS_PER_MERGE = 8

_FIRST_LAYER = "first_layer"


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``version`` per key; on ties, the last write wins.

    With the log position as the version, the result is unaffected by redelivery or arrival order. The cost of an
    upsert is proportional to its input: the rows are written as a new layer, and `read` merges the layers. Every
    `LAYERS_PER_MERGE`-th upsert compacts the recent layers into its own, and compacted layers are merged the same
    way, so the layer count and write amplification grow only logarithmically with the number of upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self._table = StoredTable(spark, path, schema, partition_by)
        self._columns = self._table.schema.names
        self._keys = list(keys)
        self._version = [*version, COMMIT]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._table.last_commit() > 0

    def holds(self, batch: BatchId) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._table.holds(batch)

    def marks(self) -> dict[str, Any]:
        """Return the latest value of each commit metadata entry (mark)."""
        return self._table.marks()

    def last_batch(self, stream: str) -> int | None:
        """Return the ID of the latest micro-batch committed for a stream."""
        return self.marks().get(stream)

    def upsert(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Insert rows with new keys, and update existing keys where the incoming version is equal or higher."""
        commit = self._table.last_commit() + 1
        layer_df = self._as_layer(df)
        layers_to_compact = sorted(
            set(self._live_layers()) - set(_get_layer_commits(commit))
        )
        if layers_to_compact:
            layer_df = layer_df.unionByName(self._read_layers(layers_to_compact))
        if not self.holds(batch):
            self._store(layer_df, batch, marks or {})

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, dropping any keys that it does not contain."""
        self._store(
            self._as_layer(df), None, {_FIRST_LAYER: self._table.last_commit() + 1}
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        layers = self._live_layers()
        df = self._read_layers(layers)
        return (self._merged(df) if len(layers) > 1 else df).select(*self._columns)

    def superseded_folders(self) -> list[str]:
        """Return the directories of compacted or overwritten layers, which are safe to clean up."""
        superseded = set(range(1, self._table.last_commit())) - set(self._live_layers())
        return [self._table.commit_path(commit) for commit in sorted(superseded)]

    def _merged(self, layers_df: DataFrame) -> DataFrame:
        return get_last_per_key(layers_df, self._keys, self._version)

    def _as_layer(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self._columns, lit(self._table.last_commit() + 1).alias(COMMIT)
        )

    def _read_layers(self, commits: Sequence[int]) -> DataFrame:
        return self._table.read_commits(commits).select(*self._columns, COMMIT)

    def _store(
        self, layers_df: DataFrame, batch: BatchId | None, marks: Mapping[str, Any]
    ) -> None:
        self._table.append(self._merged(layers_df), batch, marks)

    def _live_layers(self) -> list[int]:
        first_layer = self._table.marks().get(_FIRST_LAYER, 0)
        return [
            layer
            for layer in _get_layer_commits(self._table.last_commit())
            if layer >= first_layer
        ]


class AggregateTable(KeyedTable):
    """A keyed table in which an upsert aggregates into a key's row instead of replacing it.

    ``totals`` maps each non-key column to an aggregate function that can be reapplied to partial results, such as
    ``sum`` or ``min``. Upserts should pass their micro-batch ID so that a replayed batch is not counted twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        **totals: Callable[[str], Column],
    ) -> None:
        super().__init__(spark, path, schema, keys)
        self._totals = totals

    def _merged(self, layers_df: DataFrame) -> DataFrame:
        return layers_df.groupBy(*self._keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self._totals.items())
        )


def _get_layer_commits(commit: int) -> list[int]:
    """Return the commits whose layers make up the table snapshot as of ``commit``."""
    return [span.last for span in get_covering_spans(commit, LAYERS_PER_MERGE)]
