"""Test the state used to deduplicate streaming records by offset and events by ID."""

import random

from logloom.sources import keyed_table
from logloom.sources.stored import BatchId, StoredTable
from logloom.streaming.once import (
    SeenOffsets,
    run_deduplicated_by_identity,
    run_deduplicated_by_offset,
)
from tests.support import create_df, record, collect_tuples

POSITION_SCHEMA = "partition_no int, record_offset bigint"


def test_contiguous_offsets_merge_into_one_range_per_partition(spark, job, arrive):
    batches = [
        [record("t", offset % 2, offset // 2) for offset in range(start, start + 2_000)]
        for start in (0, 2_000)
    ]
    stream = arrive(*batches)
    run_deduplicated_by_offset(stream, lambda *_: None, job)
    seen_offsets = SeenOffsets(
        f"{job}/seen_offsets", stream.select("topic", "partition_no", "record_offset")
    )
    assert collect_tuples(seen_offsets.ranges()) == [
        ("t", 0, 0, 2_000),
        ("t", 1, 0, 2_000),
    ]
    assert spark.read.parquet(f"{job}/seen_offsets").count() == 8


def test_offset_ranges_deduplicate_like_a_set_and_merge_when_gaps_fill(
    spark, job, monkeypatch
):
    monkeypatch.setattr(keyed_table, "LAYERS_PER_MERGE", 2)
    all_positions = [
        (partition, offset)
        for partition in range(2)
        for offset in [*range(-20, 40), 2**40]
    ]
    seen_offsets = SeenOffsets(job, create_df(spark, POSITION_SCHEMA, []))
    expected_seen = set()
    rng = random.Random(8)
    for batch_no, batch in enumerate(
        [*(rng.choices(all_positions, k=60) for _ in range(3)), all_positions]
    ):
        unseen = seen_offsets.unseen(create_df(spark, POSITION_SCHEMA, batch))
        unseen_df = unseen.rows.checkpoint()
        assert collect_tuples(unseen_df) == sorted(set(batch) - expected_seen)
        seen_offsets.add(unseen_df, BatchId("stream", batch_no), unseen.marks)
        expected_seen.update(batch)
    assert collect_tuples(seen_offsets.ranges()) == [
        (partition, *bounds)
        for partition in range(2)
        for bounds in [(-20, 40), (2**40, 2**40 + 1)]
    ]


def test_deduplicates_event_ids_without_scanning_stored_tables(
    job, arrive, monkeypatch
):
    monkeypatch.delattr(StoredTable, "_scan")
    keys_by_batch = [["b", "a", "a", *["hot"] * 500], ["hot", "c", "b", "c"]]
    batches = [
        [record("t", 0, 1_000 * batch_no + i, key) for i, key in enumerate(keys)]
        for batch_no, keys in enumerate(keys_by_batch)
    ]
    emitted_offsets = []
    run_deduplicated_by_identity(
        arrive(*batches),
        ["record_key"],
        lambda df, *_: emitted_offsets.append(collect_tuples(df, "record_offset")),
        job,
    )
    assert emitted_offsets == [[(0,), (1,), (3,)], [(1_001,)]]
