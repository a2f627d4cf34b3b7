"""Tests for the tables that queries persist, after an initial run and after a rerun on changed input."""

import json
from itertools import count

import pyarrow.parquet as pq
import pytest

from logloom.jobs.copies import DeadLetterRouter
from logloom.jobs.positions import GroupPositions
from logloom.model import POSITION_COLUMNS
from logloom.plans.catalog import QUERIES
from logloom.sources.dead_letters import DeadLetterQueue
from logloom.sources.log import RewrittenLog, StoredLog
from logloom.sources.tables import SCHEMAS
from logloom.streaming.failover import FailoverDrill
from tests.support import add_input_file, at, record, collect_tuples

TEN_DAYS_S = 10 * 86_400

VALID_EVENT = {
    "event_id": "e",
    "occurred_at": at(0).isoformat(),
    "data": {"order_id": "o", "status": "paid", "amount": 1},
}


def commit(commit_id, offset, group="g", topic="orders", partition=0):
    return commit_id, group, topic, partition, offset, at(0)


def sorted_offsets(spark, job):
    router = DeadLetterRouter(spark, job, "")
    rejected = collect_tuples(router.dead_letters.read(), "record_offset", "error")
    return [collect_tuples(router.accepted.read(), "record_offset"), rejected]


def rewritten_offsets(spark, job):
    return collect_tuples(RewrittenLog(spark, job).read(), "record_offset")


FIXED_SIZE_RECORDS = [
    record("t", 0, 0, None, "12345"),
    record("u", 0, 1, None, "12345"),
]
TALLY_CHANGELOG = [
    record("tally-changelog", 0, 0, "k", "5"),
    record("tally-changelog", 0, 1, "stays", "1"),
]
FAILURES = [
    (attempt_id, "g", "c", "t", 0, attempt_id % 2, at(attempt_id), "failed")
    for attempt_id in range(1, 7)
]
OFFSET_SYNCS = [("orders", 0, 40, 30, at(0))]

# Query name -> (initial input, changed input, reader for the stored output, expected output after the rerun).
INPUT_CHANGE_CASES = {
    "rebuild_state_from_changelog": (
        {"topic_records": TALLY_CHANGELOG},
        {
            "topic_records": [
                *TALLY_CHANGELOG,
                record("tally-changelog", 0, 2, "k", None),
            ]
        },
        lambda spark, job: collect_tuples(
            spark.read.parquet(f"{job}/commit_no=0000000002"), "state_key", "total"
        ),
        [("stays", 1)],
    ),
    "translate_offsets": (
        {"offset_commits": [commit(1, 50)], "offset_syncs": OFFSET_SYNCS},
        {
            "offset_commits": [commit(1, 50), commit(2, 0), commit(3, 45, "h")],
            "offset_syncs": OFFSET_SYNCS,
        },
        lambda spark, job: collect_tuples(GroupPositions(spark, job).read()),
        [("g", "primary.orders", 0, -1), ("h", "primary.orders", 0, 30)],
    ),
    "enforce_size_limit": (
        {
            "topic_records": FIXED_SIZE_RECORDS,
            "topic_configs": [{"topic": "t", "max_message_bytes": 4}],
        },
        {
            "topic_records": FIXED_SIZE_RECORDS,
            "topic_configs": [{"topic": "u", "max_message_bytes": 4}],
        },
        sorted_offsets,
        [[(0,)], [(1, "record_too_large")]],
    ),
    "dead_letter_split": (
        {
            "topic_records": [
                record("order-events", 0, 0, None, "{"),
                record("order-events", 0, 1, None, VALID_EVENT),
            ]
        },
        {
            "topic_records": [
                record("order-events", 0, 1, None, VALID_EVENT),
                record("order-events", 0, 2, None, {}),
            ]
        },
        sorted_offsets,
        [[(1,)], [(2, "missing_field")]],
    ),
    "apply_retention": (
        {"topic_records": [record("t", 0, 0), record("t", 0, 1, seconds=TEN_DAYS_S)]},
        {
            "topic_records": [record("t", 0, 0), record("t", 0, 1, seconds=TEN_DAYS_S)],
            "topic_configs": [{"topic": "t", "retention_ms": 1}],
        },
        rewritten_offsets,
        [(1,)],
    ),
    "compact_topics": (
        {
            "topic_records": [record("t", 0, 0, "k")],
            "topic_configs": [("t", 1, "compact")],
        },
        {
            "topic_records": [record("t", 0, 0, "k"), record("t", 0, 1, "k")],
            "topic_configs": [("t", 1, "compact")],
        },
        rewritten_offsets,
        [(1,)],
    ),
    "top_words_after_each_sentence": (
        {"topic_records": [record("sentences", 0, 1, None, "fig")]},
        {
            "topic_records": [
                record("sentences", 0, 1, None, "fig"),
                record("sentences", 0, 0, None, "pear"),
            ]
        },
        rewritten_offsets,
        [(0,), (1,)],
    ),
    "replay_rebuild_index": (
        {
            "topic_records": [
                record("orders", 0, 0, "expired", {}),
                record("orders", 0, 1, "1", {}),
            ]
        },
        {
            "topic_records": [
                record("orders", 0, 1, "1", {}),
                record("orders", 0, 2, "1", {}),
            ]
        },
        lambda spark, job: collect_tuples(
            spark.read.parquet(f"{job}/commit_no=0000000002"), "doc_id", "writes"
        ),
        [("1", 2)],
    ),
    "upcast_order_events": (
        {"topic_records": [record("order-events", 0, 0, None, "{")]},
        {"topic_records": [record("order-events", 0, 1, None, "{")]},
        lambda spark, job: collect_tuples(
            DeadLetterQueue(spark, job, "").read(), "record_offset"
        ),
        [(1,)],
    ),
    "poison_records": (
        {"consumer_attempts": FAILURES},
        {"consumer_attempts": [*FAILURES, (9, "g", "c", "t", 0, 0, at(0), None)]},
        lambda spark, job: collect_tuples(
            spark.read.parquet(f"{job}/commit_no=0000000002"), "record_offset"
        ),
        [(1,)],
    ),
    "archive_log": (
        {"topic_records": [record("t", 0, 5)]},
        {"topic_records": [record("t", 0, 5), record("t", 0, 1)]},
        lambda spark, job: collect_tuples(
            StoredLog(spark, job).read(), "record_offset"
        ),
        [(1,), (5,)],
    ),
    "hub_union": (
        {"topic_records": [record("orders", 0, 5)]},
        {"topic_records": [record("orders", 0, 5), record("orders", 0, 1)]},
        lambda spark, job: collect_tuples(
            StoredLog(spark, job).read(), "topic", "record_offset"
        ),
        [("primary.orders", 1), ("primary.orders", 5)],
    ),
    "repartition_topic": (
        {"topic_records": [record("sensor-readings", 0, 5, "k")]},
        {
            "topic_records": [
                record("sensor-readings", 0, offset, "k") for offset in (5, 9)
            ]
        },
        lambda spark, job: collect_tuples(
            StoredLog(spark, job).read(), "record_offset"
        ),
        [(0,), (1,)],
    ),
}


@pytest.fixture
def job(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes the given tables to a new input directory, leaving all other tables empty."""
    dir_counter = count()

    def write_tables(**rows_by_table):
        input_dir = tmp_path / f"data{next(dir_counter)}"
        for table_name in SCHEMAS:
            add_input_file(input_dir, table_name, rows_by_table.get(table_name, []))
        return str(input_dir)

    return write_tables


@pytest.mark.parametrize("name", INPUT_CHANGE_CASES)
def test_rerun_on_changed_input_matches_fresh_run(spark, tables, job, name):
    initial_input, changed_input, read_stored, expected = INPUT_CHANGE_CASES[name]
    QUERIES[name](spark, tables(**initial_input), folder=job)
    changed_dir = tables(**changed_input)
    assert collect_tuples(
        QUERIES[name](spark, changed_dir, folder=job)
    ) == collect_tuples(QUERIES[name](spark, changed_dir))
    assert read_stored(spark, job) == expected


def test_upcasting_dead_letters_undecodable_and_unknown_version_events_unmodified(
    spark, tables, job
):
    values = ["{}", "{", '{"event_version": 4}']
    records = [
        record("order-events", 0, offset, "k", value)
        for offset, value in enumerate(values)
    ]
    QUERIES["upcast_order_events"](spark, tables(topic_records=records), folder=job)
    dead_letters = collect_tuples(
        DeadLetterQueue(spark, job, "").read(), "record_offset", "record_value", "error"
    )
    assert dead_letters == [
        (1, values[1], "undecodable"),
        (2, values[2], "unknown_version"),
    ]


def test_sensor_load_is_written_with_gzip_compression(spark, tables, tmp_path, job):
    QUERIES["publish_sensor_load"](
        spark, tables(topic_records=FIXED_SIZE_RECORDS), folder=job
    )
    files = (tmp_path / "job" / "log").rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"GZIP"}


def test_enriched_orders_are_keyed_and_partitioned_by_order_id(spark, tables, job):
    envelope = {"operation": "update", "data": {"id": 21, "customer_id": 1}}
    records = [
        record("orders", partition, 0, "other", envelope) for partition in (1, 2)
    ]
    QUERIES["enrich_orders_stream"](spark, tables(topic_records=records), folder=job)
    stored_rows = collect_tuples(
        StoredLog(spark, f"{job}/log").read(),
        "record_key",
        *POSITION_COLUMNS,
        "record_value",
    )
    assert [row[:4] for row in stored_rows] == [
        ("21", "orders-enriched", 1173551340 % 3, offset) for offset in (0, 1)
    ]
    assert json.loads(stored_rows[0][4])["order_id"] == 21


def test_masking_without_secret_logs_warning(spark, tables, caplog):
    QUERIES["publish_masked_customers"](spark, tables())
    assert "token.secret is not set" in caplog.text


def test_failover_drill_persists_ledger_committed_offsets_and_dead_letters(
    spark, tables, job
):
    def make_payments(topic, *event_ids):
        return [
            record(
                topic,
                0,
                offset,
                None,
                {"event_id": event_id, "data": {"order_id": topic}},
            )
            for offset, event_id in enumerate(event_ids)
        ]

    standby_records = [
        *make_payments("primary.payments", "a", "b", None, "c"),
        *make_payments("payments", "c", "e", None),
    ]
    input_dir = tables(
        topic_records=make_payments("payments", "a", "b", None, "c", "d"),
        remote_records=[
            {**row, "cluster_name": "backup"} for row in standby_records * 2
        ],
        offset_commits=[
            commit(1, 5, "fraud-scan", "payments"),
            commit(2, 3, "fraud-scan", "payments"),
        ],
        offset_syncs=[
            ("payments", 0, source, target, at(0))
            for source, target in ((0, 0), (1, 2), (1, 1), (4, 4))
        ],
    )
    assert collect_tuples(
        QUERIES["failover_end_to_end"](spark, input_dir, folder=job).drop("amount")
    ) == [
        ("a", "primary", 1, "payments"),
        ("b", "primary", 2, "payments"),
        ("c", "mirror", 2, "primary.payments"),
        ("d", "lost", 0, None),
        ("e", "standby", 1, "payments"),
    ]
    drill = FailoverDrill(spark, job, "fraud-scan", "payments", "backup")
    assert {
        cluster: collect_tuples(store.read(), "topic", "committed_offset")
        for cluster, store in drill.positions.items()
    } == {
        "primary": [("payments", 3)],
        "backup": [("payments", 3), ("primary.payments", 4)],
    }
    assert {
        cluster: collect_tuples(dlq.read(), "topic", "record_offset")
        for cluster, dlq in drill.dead_letters.items()
    } == {
        "primary": [("payments", 2)],
        "backup": [("payments", 2), ("primary.payments", 2)],
    }
