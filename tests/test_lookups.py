"""Test key lookups in bucketed tables and the document store."""

import random
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logloom.sources import bucketed, keyed_table
from logloom.sources.bucketed import BucketedTable, BucketedAggregateTable
from logloom.sources.documents import DocumentStore
from tests.support import at, create_df, collect_tuples


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 100)


def get_input_files(df):
    return [unquote(urlparse(file).path) for file in df.inputFiles()]


@pytest.mark.parametrize("listed_hashes", [0, 1_000])
def test_lookup_matches_dict_across_compactions(spark, job, monkeypatch, listed_hashes):
    monkeypatch.setattr(keyed_table, "LAYERS_PER_MERGE", 2)
    monkeypatch.setattr(bucketed, "_MAX_LISTED_HASHES", listed_hashes)
    table, rng, expected = (
        BucketedTable(spark, job, "key bigint, write int", ["key"]),
        random.Random(1),
        {},
    )
    for write_no, size in enumerate([0, 700, 3, 250, 1]):
        rows = [(key, write_no) for key in rng.sample(range(1_000), size)]
        table.upsert(create_df(spark, "key int, write int", rows))
        expected |= dict(rows)
        lookup_keys = [
            None,
            -1,
            *rng.choices(range(1_000), k=8),
            *(key for key, _ in rows[:2]),
        ]
        result_df = table.lookup(create_df(spark, "key int", zip(lookup_keys)))
        assert collect_tuples(result_df) == sorted(
            (key, expected[key]) for key in expected.keys() & lookup_keys
        )
    assert collect_tuples(table.read()) == sorted(expected.items())


def test_fetch_by_id_prunes_buckets_after_upserts(spark, job):
    store = DocumentStore(spark, job)
    assert not store.contains("orders", "7")
    columns = lit("orders"), col("id").cast("string"), lit("old"), lit(None)
    store.replace(spark.range(6_000).select(*columns).toDF(*store.read().columns))
    store.upsert(
        create_df(
            spark,
            "index_documents",
            [("orders", "7", "new", at(0)), ("other", "8", "beside", None)],
        )
    )

    fetched_df = store.fetch("orders", ["7", "07", "8", "8", None])
    assert collect_tuples(
        fetched_df, "doc_id", "found", "doc_body", "first_indexed_at"
    ) == [
        (None, False, None, None),
        ("07", False, None, None),
        ("7", True, "new", at(0)),
        ("8", True, "old", None),
    ]
    assert (
        len(get_input_files(fetched_df)) <= 5
        and len(list(Path(job).rglob("*.parquet"))) == 65
    )
    bloom_filter_sql = "SELECT bool_and(bloom_filter_length < 4096) FROM parquet_metadata(?) WHERE path_in_schema = 'key_hash'"
    assert duckdb.connect().execute(
        bloom_filter_sql, [get_input_files(fetched_df)]
    ).fetchall() == [(True,)]

    assert store.contains("other", "8") and not store.contains("unknown", "8")
    assert store.fetch("orders", []).count() == 0
    assert (
        store.fetch("orders", spark.range(4_000, 7_000).toDF("doc_id"))
        .filter("found")
        .count()
        == 2_000
    )


def test_aggregates_for_updated_keys_read_only_their_buckets(spark, job):
    totals = BucketedAggregateTable(
        spark, job, "key bigint, total bigint", ["key"], total=F.sum
    )
    for _ in range(2):
        totals.upsert(spark.range(1_500).select("id", lit(1)).toDF("key", "total"))
    updated_df = totals.after_upsert(
        create_df(spark, "key bigint, total bigint", [(5, 10), (-5, 10)])
    )
    assert (
        collect_tuples(updated_df) == [(-5, 10), (5, 12)]
        and len(get_input_files(updated_df)) <= 4
    )
