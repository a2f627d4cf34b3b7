"""Tests that streaming queries return the same result with shuffled micro-batches and a mid-run crash."""

import random
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from logloom.plans import consuming_sql, quality_sql, words_sql
from logloom.plans.catalog import QUERIES
from logloom.sources.folders import BatchSize
from logloom.sources.tables import SCHEMAS
from logloom.streaming.runner import RunOptions
from tests.support import (
    add_input_file,
    assert_matches_sql,
    crash_after_one_write,
    run_sql,
    get_reference_sql,
)

NUM_BATCHES = 3

# Tables that each query streams in addition to topic_records.
EXTRA_STREAM_INPUTS = {
    "consumer_lag_watch_stream": ["offset_commits"],
    "failover_end_to_end": ["remote_records"],
    "sliding_throughput_stream": ["consumer_attempts"],
    "track_propagation_stream": ["src_orders", "index_documents"],
}

# These queries require each partition's records to be first delivered in offset order.
OFFSET_ORDERED_STREAMS = {"mirror_topics_stream", "drop_late_events_stream"}

# These queries are clock-driven or stop and resume on their own; their multi-batch tests live with their other tests.
SEPARATELY_TESTED_STREAMS = {
    "order_lifecycle_stream",
    "send_deadline_stream",
    "state_history_stream",
    "tail_from_latest_stream",
}

STREAMING_QUERIES = [
    name
    for name in QUERIES
    if name.endswith("_stream") and name not in SEPARATELY_TESTED_STREAMS
]

DETERMINISTIC_OUTPUT_SQL = {
    "curate_order_events_stream": quality_sql.CURATED_EVENT_KEYS,
    "dedupe_events_stream": quality_sql.AUDITED_EVENT_KEYS,
    "enrich_sentences_stream": words_sql.ENRICHED_SENTENCE_FIELDS,
    "throttled_replay_stream": consuming_sql.REPLAYED_RECORDS,
}


def split_into_batches(table, in_offset_order):
    """Split a table into shuffled or offset-ordered batches, each duplicating some rows from earlier batches."""
    rng = random.Random(3)
    indices = list(range(len(table)))
    if in_offset_order:
        table = table.sort_by("record_offset")
    else:
        rng.shuffle(indices)
    boundaries = [
        len(indices) * batch_no // NUM_BATCHES for batch_no in range(NUM_BATCHES + 1)
    ]
    return [
        table.take(indices[start:end] + rng.sample(indices[:start], start // 4))
        for start, end in pairwise(boundaries)
    ]


@pytest.mark.parametrize("name", [*STREAMING_QUERIES, "failover_end_to_end"])
def test_result_is_unaffected_by_batching_restarts_and_crash(
    spark, awkward, tmp_path, name
):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    streamed_tables = ["topic_records", *EXTRA_STREAM_INPUTS.get(name, [])]
    tables = {table: pq.read_table(awkward / f"{table}.parquet") for table in SCHEMAS}
    for table in tables.keys() - set(streamed_tables):
        add_input_file(data_dir, table, tables[table])
    batches = {
        table: split_into_batches(tables[table], name in OFFSET_ORDERED_STREAMS)
        for table in streamed_tables
    }
    one_file_per_batch = RunOptions(batch_size=BatchSize(max_bytes=1))
    run_query = partial(
        QUERIES[name],
        spark,
        str(data_dir),
        folder=str(job_dir),
        options=one_file_per_batch,
    )

    for batch_no in range(NUM_BATCHES):
        for table in streamed_tables:
            add_input_file(data_dir, table, batches[table][batch_no])
        if batch_no == 0:
            run_query()
    with crash_after_one_write():
        run_query()
    result_df = run_query()

    assert {
        len(list(commits_dir.glob("[0-9]*")))
        for commits_dir in job_dir.rglob("progress/commits")
    } == {NUM_BATCHES}
    sql = DETERMINISTIC_OUTPUT_SQL.get(name) or get_reference_sql(name)
    assert_matches_sql(result_df.select(*run_sql(awkward, sql).columns), awkward, sql)
