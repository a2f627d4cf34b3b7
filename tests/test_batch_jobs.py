"""Tests that batch jobs are idempotent and resumable, with no data loss or duplicate writes."""

import json

import pytest
from pyspark.sql.functions import lit

from logloom.jobs.copies import Archive, DeadLetterRouter
from logloom.jobs.health import round_trip
from logloom.jobs.poller import TablePoller
from logloom.jobs.positions import GroupPositions
from logloom.jobs.producer import Producer
from logloom.operators.envelopes import parse_published_rows
from logloom.operators.offsets import EARLIEST, LATEST, Reset
from logloom.operators.retention import compact
from logloom.operators.validation import check_order_events
from logloom.plans.indexing import replay_rebuild_index
from logloom.sources.log import StoredLog
from logloom.sources.tables import Tables
from tests.support import at, create_df, record, collect_tuples


@pytest.fixture
def log(spark, tmp_path):
    return StoredLog(spark, str(tmp_path / "log"))


def items(spark, *rows):
    return {"items": create_df(spark, "id bigint, updated_at timestamp_ntz", rows)}


def test_poller_resumes_from_stored_high_water_marks(spark, log):
    def poll(*ids):
        return TablePoller(StoredLog(spark, log.path), 1).poll_new_rows(
            items(spark, *((id_,) for id_ in ids))
        )

    assert [poll(0, 2, 5), poll(0, 2, 5), poll(0, 2, 4, 5, 9)] == [2, 0, 1]
    assert collect_tuples(log.read(), "record_offset", "record_key") == [
        (0, "2"),
        (1, "5"),
        (2, "9"),
    ]
    assert TablePoller(log).id_marks() == {"items": 9}


def test_repeated_take_over_does_not_rewind_high_water_marks(spark, log):
    poller = TablePoller(log, partition_count=1)
    for _ in range(2):
        poller.take_over(
            create_df(
                spark,
                "topic_records",
                [record("items", 0, 40, None, {"data": {"id": 2}})],
            )
        )
        poller.poll_new_rows(items(spark, (1,), (2,), (3,)))
    assert collect_tuples(log.read(), "record_offset", "record_key") == [(41, "3")]


def test_timestamp_polling_publishes_updates_and_repeats_only_rows_at_high_water_mark(
    spark, log
):
    poller = TablePoller(log, partition_count=1)
    poller.poll_changed_rows(
        items(spark, (1, at(0)), (2, at(1)), (3, None), (4, at(0)))
    )
    poller.poll_changed_rows(
        items(spark, (1, at(7)), (2, at(1)), (3, None), (4, at(0)), (5, at(1)))
    )
    published = collect_tuples(
        parse_published_rows(log.read()), "record_offset", "row_id", "operation"
    )
    assert [row[1:] for row in published] == [
        *((row_id, "insert") for row_id in (1, 4, 2)),
        *((2, "update"), (5, "insert"), (1, "update")),
    ]


def test_poller_rejects_table_that_is_not_json_serializable(spark, log):
    with pytest.raises(TypeError, match="binary"):
        TablePoller(log).poll_new_rows(
            {"files": create_df(spark, "id bigint, content binary", [(1, b"x")])}
        )
    assert log.last_commit() == 0


def test_producer_retry_is_idempotent_and_stores_rejected_rows(spark, log):
    updates = [
        (1, "o1", "c1", "placed"),
        (1, "o1", "c1", "placed"),
        (2, "", "c1", "paid"),
        (3, "o1", "c1", "paid"),
    ]
    producer = Producer(log, "events")
    reports = [
        producer.send_order_events(create_df(spark, "order_updates", updates[:end]))
        for end in (3, 3, 4)
    ]
    assert [(report.delivered, report.failed) for report in reports] == [
        (1, 1),
        (0, 0),
        (1, 0),
    ]
    stored = collect_tuples(log.read(), "record_offset", "record_value")
    assert [(offset, json.loads(value)["event_id"]) for offset, value in stored] == [
        (0, "evt-1"),
        (1, "evt-3"),
    ]
    (rejected,) = producer.rejected.read().collect()
    assert (rejected.row_id, rejected.error, json.loads(rejected.row)["status"]) == (
        2,
        "missing_order_id",
        "paid",
    )


def test_late_arriving_lower_id_is_published_or_rejected_once(spark, log):
    updates = [
        (5, "o5", "c1", "placed"),
        (1, "o1", "c1", "placed"),
        (2, None, "c1", "paid"),
        (7, "o7", "c1", "paid"),
    ]
    batches = (updates[:1], updates[:3], updates[:3], updates[1:])
    reports = [
        Producer(log, "events").send_order_events(
            create_df(spark, "order_updates", rows)
        )
        for rows in batches
    ]
    assert [(report.delivered, report.failed) for report in reports] == [
        (1, 0),
        (1, 1),
        (0, 0),
        (1, 0),
    ]
    event_ids = sorted(
        json.loads(value)["event_id"]
        for (value,) in collect_tuples(log.read(), "record_value")
    )
    assert event_ids == ["evt-1", "evt-5", "evt-7"]


def test_lines_without_separator_are_stored_as_rejected(spark, log):
    lines = [
        (1, "console", "user-1:login", at(0)),
        (2, "console", "no separator", at(0)),
        (3, "console", None, at(0)),
    ]
    producer = Producer(log, "console")
    producer.send_keyed_lines(create_df(spark, "text_lines", lines))
    assert collect_tuples(log.read(), "record_key", "record_value") == [
        ("user-1", "login")
    ]
    assert collect_tuples(producer.rejected.read(), "row_id") == [(2,), (3,)]


def test_round_robin_partitioning_of_keyless_lines_continues_across_runs(spark, log):
    lines = [(n, "console", str(n), at(0)) for n in range(4)]
    for end in (1, 2, 4):
        Producer(log, "plain").send_plain_lines(
            create_df(spark, "text_lines", lines[:end])
        )
    stored = collect_tuples(log.read(), "record_value", "partition_no", "record_offset")
    assert stored == [("0", 0, 0), ("1", 1, 0), ("2", 2, 0), ("3", 0, 1)]


def test_output_files_contain_no_customer_name_or_unmasked_email(spark, log, tmp_path):
    # Synthetic customer data.
    customers_df = create_df(
        spark, "src_customers", [(1, "Quillon Varga", "qvarga@mail.example", "Nowhere")]
    )
    Producer(log, "public", compression="none").send_public_customers(customers_df)
    written_bytes = b"".join(
        file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    )
    assert (
        b"***@mail.example" in written_bytes
        and b"Quillon" not in written_bytes
        and b"qvarga" not in written_bytes
    )


def test_round_trip_ignores_probes_from_previous_runs(log):
    results = [round_trip(log, count=count) for count in (4, 2)]
    assert [(result.found, result.passed) for result in results] == [
        (4, True),
        (2, True),
    ]


@pytest.fixture
def records(spark):
    return create_df(
        spark,
        "topic_records",
        [record("t", partition, n) for partition in (0, 1) for n in (3, 4, 9)],
    )


@pytest.fixture
def positions(spark, tmp_path):
    group_positions = GroupPositions(spark, str(tmp_path / "positions"))
    group_positions.start_from(
        create_df(spark, "offset_commits", [(1, "g", "t", 0, 9), (2, "g", "t", 0, 4)])
    )
    return group_positions


@pytest.mark.parametrize(
    ("uncommitted", "extra"),
    [(EARLIEST, [(1, 3, 1), (1, 4, 1), (1, 9, 2)]), (LATEST, [])],
)
def test_resuming_twice_delivers_backlog_once(records, positions, uncommitted, extra):
    deliveries = []

    def deliver(df):
        deliveries.append(
            collect_tuples(df, "partition_no", "record_offset", "poll_no")
        )

    for _ in range(2):
        positions.consume(records, deliver, uncommitted, poll_size=2)
    assert deliveries == [[(0, 4, 1), (0, 9, 1), *extra], []]
    assert collect_tuples(positions.read()) == [("g", "t", 0, 10), ("g", "t", 1, 10)]


def test_partition_with_negative_end_offset_is_redelivered_not_skipped(
    spark, positions
):
    records_df = create_df(spark, "topic_records", [record("t", 1, -5)])
    counts = []
    for _ in range(2):
        positions.consume(records_df, lambda df: counts.append(df.count()))
    assert counts == [1, 1]


def test_offsets_are_not_committed_when_delivery_fails(records, positions):
    def fail(_):
        raise OSError("made-up outage")

    with pytest.raises(OSError, match="outage"):
        positions.consume(records, fail)
    assert collect_tuples(positions.read()) == [("g", "t", 0, 4)]


def test_offset_reset_is_dry_run_until_executed_and_is_idempotent(
    spark, records, positions
):
    configs_df = create_df(spark, "topic_configs", [("t", 3)])
    reset_offsets = [("g", "t", 0, 3), ("g", "t", 1, 3), ("g", "t", 2, 0)]
    for execute, expected_offsets in (
        (False, [("g", "t", 0, 4)]),
        (True, reset_offsets),
        (True, reset_offsets),
    ):
        report_df = positions.reset(
            records, configs_df, [Reset("g", "t", EARLIEST)], execute
        )
        assert (
            [row[:4] for row in collect_tuples(report_df)],
            collect_tuples(positions.read()),
        ) == (reset_offsets, expected_offsets)


def test_archive_matches_source_after_overlapping_appends(spark, awkward, tmp_path):
    tables = Tables(spark, str(awkward))
    archive = Archive(spark, str(tmp_path))
    for batch_df in (
        tables.records().filter("partition_no = 0"),
        tables.records(),
        tables.records(),
    ):
        archive.add(batch_df, tables.read("topic_configs"))
    assert collect_tuples(archive.read()) == collect_tuples(tables.records().distinct())


def test_dead_letter_routing_is_idempotent(spark, awkward, tmp_path):
    events_df = Tables(spark, str(awkward)).records("order-events")
    router = DeadLetterRouter(spark, str(tmp_path), "checker")
    for _ in range(2):
        router.sort(events_df, check_order_events)
        assert (
            router.accepted.read().count() + router.dead_letters.read().count()
            == events_df.distinct().count()
        )


def test_index_replay_is_idempotent(spark, awkward, tmp_path):
    first, second = (
        collect_tuples(replay_rebuild_index(spark, str(awkward), str(tmp_path)))
        for _ in range(2)
    )
    assert first and first == second


def test_compaction_is_idempotent(spark, awkward):
    compacted_df = compact(Tables(spark, str(awkward)).records()).drop("superseded")
    assert collect_tuples(compact(compacted_df)) == collect_tuples(
        compacted_df.withColumn("superseded", lit(0))
    )
