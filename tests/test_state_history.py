"""Test recording and restoring the history of a stream's state."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, unix_seconds

from logloom.sources.stored import StoredTable
from logloom.streaming.state import NO_BATCH, StateHistory, StateMismatch
from tests.support import create_df, record, collect_tuples


def test_restores_state_as_of_each_batch_after_restart_and_crash(
    spark, job, arrive, monkeypatch
):
    rng = random.Random(5)
    keys_by_batch = [rng.choices([None, *"abcdefgh"], k=size) for size in (6, 0, 9, 2)]
    batches = [[record("t", 0, 0, key) for key in keys] for keys in keys_by_batch]
    counts_df = arrive(*batches[:2]).groupBy("record_key").count()
    assert StateHistory(counts_df, ["record_key"], job).run() == 1

    def simulate_crash(*_, **__):
        raise RuntimeError("made-up crash")

    arrive(*batches[2:])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(StoredTable, "append", simulate_crash)
        StateHistory(counts_df, ["record_key"], job).run()
    history = StateHistory(counts_df, ["record_key"], job)
    assert history.run() == 3

    expected_states = list(accumulate(map(Counter, keys_by_batch), initial=Counter()))
    assert [
        dict(collect_tuples(history.as_of(batch_no))) for batch_no in range(NO_BATCH, 4)
    ] == expected_states
    expected_changes = {
        (batch_no, key, expected_states[batch_no + 1][key], False)
        for batch_no, keys in enumerate(keys_by_batch)
        for key in keys
    }
    assert Counter(collect_tuples(history.changes.read())) == Counter(expected_changes)
    with pytest.raises(ValueError, match="up to batch 3"):
        history.as_of(4)

    history.verify()
    history.changes.append(
        create_df(spark, history.changes.schema.toDDL(), [(3, "made up", 1, False)])
    )
    with pytest.raises(StateMismatch, match="1 rows"):
        history.verify()


def test_restored_state_excludes_keys_evicted_by_watermark(job, arrive):
    batches = [
        [record("t", 0, 0, seconds=seconds) for seconds in event_times]
        for event_times in ([0, 0, 5], [5, 100])
    ]
    watermarked_df = (
        arrive(*batches)
        .select(col("record_ts").cast("timestamp"))
        .withWatermark("record_ts", "10 seconds")
    )
    history = StateHistory(
        watermarked_df.groupBy("record_ts").count(), ["record_ts"], job
    )
    last_batch_no = history.run()
    history.verify()
    restored_df = history.as_of_each([0, 1, last_batch_no]).select(
        "place", unix_seconds("record_ts") % 3_600, "count"
    )
    assert collect_tuples(restored_df) == [
        (0, 0, 2),
        (0, 5, 1),
        (1, 0, 2),
        (1, 5, 2),
        (1, 100, 1),
        (2, 100, 1),
    ]
