"""Tests for throttling batches by record count and byte size."""

import random
from collections import defaultdict

import pytest

from logloom.operators import throttling
from logloom.operators.throttling import (
    Throttle,
    iter_throttled_batches,
    iter_throttled_batches_with_offsets,
)
from logloom.plans.consuming import throttled_replay_stream
from logloom.plans.consuming_sql import REPLAYED_RECORDS
from logloom.sources.tables import Tables
from logloom.streaming.once import NEXT_OFFSETS
from logloom.streaming.replay import ThrottledReplay
from tests.support import (
    add_input_file,
    assert_matches_sql,
    crash_after_one_write,
    create_df,
    record,
    collect_tuples,
)


def test_replay_respects_batch_limits_and_preserves_partition_order(spark, folder):
    result_df = throttled_replay_stream(spark, str(folder))
    assert_matches_sql(result_df.drop("batch_no"), folder, REPLAYED_RECORDS)
    rows = collect_tuples(
        result_df, "topic", "partition_no", "record_offset", "value_bytes", "batch_no"
    )
    sizes_by_batch = defaultdict(list)
    batch_nos_by_partition = defaultdict(list)
    for topic, partition, _, size, batch_no in rows:
        sizes_by_batch[batch_no].append(size)
        batch_nos_by_partition[topic, partition].append(batch_no)
    max_records = (len(rows) + 2) // 3
    max_bytes = (sum(row[3] for row in rows) + 2) // 3
    assert sorted(sizes_by_batch) == list(range(1, len(sizes_by_batch) + 1))
    assert all(
        len(sizes) <= max_records and (sum(sizes) <= max_bytes or len(sizes) == 1)
        for sizes in sizes_by_batch.values()
    )
    assert all(
        batch_nos == sorted(batch_nos) for batch_nos in batch_nos_by_partition.values()
    )


def test_replay_resumes_from_next_batch_after_crash(spark, tmp_path):
    values = ["é", "ab", None, "too long to fit", "", "", ""]
    records = [
        record("t", 0, offset * 10, None, value) for offset, value in enumerate(values)
    ]
    add_input_file(
        tmp_path, "topic_records", [*records, *records, record("other", 0, 0)]
    )
    stream = Tables(spark, str(tmp_path)).record_stream()
    replay = ThrottledReplay(spark, str(tmp_path / "job"))
    with crash_after_one_write():
        replay.run(stream, ["t"], Throttle(max_records=2, max_bytes=3))
    assert replay.destination.marks()[NEXT_OFFSETS] == [["t", 0, 1]]
    replay.run(stream, ["t"], Throttle(max_records=2, max_bytes=3))
    assert [
        batch_no
        for _, batch_no in collect_tuples(
            replay.destination.read(), "record_offset", "batch_no"
        )
    ] == [1, 2, 2, 3, 4, 4, 5]
    assert replay.destination.last_commit() == 5


def test_splitting_large_backlog_preserves_offset_order(spark, monkeypatch):
    monkeypatch.setattr(throttling, "_FAN_OUT", 2)
    batches = iter_throttled_batches(
        create_df(spark, "topic_records", [record("t", 0, n) for n in range(14)]),
        Throttle(3),
    )
    offsets_by_batch = [
        [offset for (offset,) in collect_tuples(batch_df, "record_offset")]
        for batch_df in batches
    ]
    assert sum(offsets_by_batch, []) == list(range(14)) and all(
        1 <= len(offsets) <= 3 for offsets in offsets_by_batch
    )


@pytest.mark.parametrize("records_in_one_task", [0, 1_000])
def test_batches_are_filled_greedily_and_planned_without_per_batch_jobs(
    spark, monkeypatch, records_in_one_task
):
    monkeypatch.setattr(throttling, "_MAX_RECORDS_IN_ONE_TASK", records_in_one_task)
    sizes = random.Random(9).choices([0, 1, 2, 5, 12], k=30)
    expected = [[0]]
    for offset in range(1, 30):
        if len(expected[-1]) == 4 or sum(sizes[expected[-1][0] : offset + 1]) > 10:
            expected.append([])
        expected[-1].append(offset)

    records_df = create_df(
        spark,
        "topic_records",
        [record("t", n // 7, n, None, "x" * size) for n, size in enumerate(sizes)],
    )
    batches = iter_throttled_batches_with_offsets(records_df, Throttle(4, 10))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    first_batch = next(batches)
    last_job_id = max(get_job_ids())
    end_offsets_by_batch = [end_offsets for _, end_offsets in (first_batch, *batches)]
    assert end_offsets_by_batch == [
        {("t", offset // 7): offset + 1 for offset in batch} for batch in expected
    ]
    assert max(get_job_ids()) == last_job_id
