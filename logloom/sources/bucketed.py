"""Hash-bucketed keyed tables that support key lookups without a full table scan."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from logloom.operators.skew import broadcast_if_small
from logloom.sources.keyed_table import KeyedTable, AggregateTable
from logloom.sources.stored import COMMIT, BatchId, StoredTable

ROWS_PER_BUCKET = 1 << 17

_HASH = "key_hash"
_BUCKET = "bucket"
_BUCKET_BITS = "bucket_bits"
_HASH_BITS = 63
_MAX_LISTED_HASHES = 1_000

# Within a bucket, the Bloom filter rules out missing keys and the page index locates the remaining ones.
_PARQUET_OPTIONS = {
    f"parquet.bloom.filter.enabled#{_HASH}": "true",
    f"parquet.bloom.filter.fpp#{_HASH}": "0.0001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    f"parquet.bloom.filter.candidates.number#{_HASH}": "10",
    "parquet.page.row.count.limit": "2048",
}


class BucketedTable(KeyedTable):
    """A keyed table whose layers are partitioned into buckets by key hash prefix and sorted by key hash.

    Each layer's bucket count is sized to target `ROWS_PER_BUCKET` rows per bucket, so a small upsert writes one file.
    Looking up a key reads at most one bucket per layer, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, keys, version)
        storage_schema = (
            StructType([*self._table.schema]).add(_HASH, "long").add(_BUCKET, "long")
        )
        self._table = StoredTable(
            spark, path, storage_schema, [_BUCKET], _PARQUET_OPTIONS
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys``. Equivalent to a semi-join with `read`, but with bucket pruning."""
        return self._merged(self._versions_of(keys)).select(*self._columns)

    def after_upsert(self, df: DataFrame) -> DataFrame:
        """Return the rows that an `upsert` of ``df`` would produce for its keys, without writing them."""
        return self._merged(
            self._as_layer(df).unionByName(self._versions_of(df))
        ).select(*self._columns)

    def _versions_of(self, keys: DataFrame) -> DataFrame:
        lookup_keys_df = broadcast_if_small(keys.select(*self._typed_keys()).distinct())
        hashes_df = lookup_keys_df.select(self._hash().alias(_HASH))
        hashes = [value for (value,) in hashes_df.take(_MAX_LISTED_HASHES + 1)]
        if len(hashes) <= _MAX_LISTED_HASHES:
            stored_df = self._table.read_folders(
                self._buckets_of(hashes, _HASH_BITS)
            ).filter(col(_HASH).isin(hashes))
        else:
            # Collects at most one hash prefix per bucket of the largest layer.
            max_bits = max(self._bucket_bits().values(), default=0)
            prefix_rows = (
                hashes_df.select(shiftright(_HASH, _HASH_BITS - max_bits))
                .distinct()
                .collect()
            )
            stored_df = self._table.read_folders(
                self._buckets_of([value for (value,) in prefix_rows], max_bits)
            )
        return stored_df.join(lookup_keys_df, self._keys, "semi").select(
            *self._columns, COMMIT
        )

    def _buckets_of(
        self, hash_prefixes: Sequence[int], prefix_bits: int
    ) -> Iterator[tuple[int, str]]:
        """Yield the (layer, directory) pairs that cover ``hash_prefixes``, which are ``prefix_bits`` bits long."""
        for layer, layer_bits in self._bucket_bits().items():
            buckets = {prefix >> prefix_bits - layer_bits for prefix in hash_prefixes}
            if len(buckets) == 1 << layer_bits:
                yield layer, ""
            else:
                yield from ((layer, f"{_BUCKET}={bucket}") for bucket in buckets)

    def _store(
        self, layers_df: DataFrame, batch: BatchId | None, marks: Mapping[str, Any]
    ) -> None:
        bits = (layers_df.count() // ROWS_PER_BUCKET).bit_length()
        hashed_df = self._merged(layers_df).withColumn(_HASH, self._hash())
        bucketed_df = hashed_df.withColumn(
            _BUCKET, shiftright(_HASH, _HASH_BITS - bits)
        ).repartition(1 << bits, _BUCKET)
        layout = {
            _BUCKET_BITS: self._bucket_bits() | {self._table.last_commit() + 1: bits}
        }
        self._table.append(
            bucketed_df.sortWithinPartitions(_BUCKET, _HASH), batch, {**marks, **layout}
        )

    def _bucket_bits(self) -> dict[int, int]:
        bits_by_layer = self.marks().get(_BUCKET_BITS, {})
        return {layer: bits_by_layer[str(layer)] for layer in self._live_layers()}

    def _typed_keys(self) -> list[Column]:
        return [col(key).cast(self._table.schema[key].dataType) for key in self._keys]

    def _hash(self) -> Column:
        return shiftrightunsigned(xxhash64(*self._typed_keys()), 64 - _HASH_BITS)


class BucketedAggregateTable(AggregateTable, BucketedTable):
    """An `AggregateTable` bucketed by key hash."""
