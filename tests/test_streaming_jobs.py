"""Tests for streaming job behavior beyond the final result: early stops, fault injection, side outputs and bounded state."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from logloom.functions.times import timestamp_literal
from logloom.operators.offsets import EARLIEST, LATEST
from logloom.operators.propagation import get_stage_events
from logloom.operators.source_rows import get_inserted_rows
from logloom.operators.throttling import Throttle
from logloom.sources.stored import StoredTable
from logloom.sources.tables import Tables
from logloom.streaming import consumers, event_windows
from logloom.streaming.flows import SentencePipeline
from logloom.streaming.limits import Limits, consume
from logloom.streaming.mirror import TopicMirror
from logloom.streaming.once import NEXT_OFFSETS, find_unseen_records
from logloom.streaming.runner import RunOptions
from logloom.streaming.sinks import IndexSink, OrderStateSink
from logloom.streaming.state import ManagedState
from logloom.streaming.text_workers import WordCounter
from logloom.streaming.watches import PropagationMonitor
from tests.support import add_input_file, at, create_df, record, collect_tuples


def make_order_event(offset, key, status):
    return record("order-events", 0, offset, key, {"data": {"status": status}})


ORDER_BATCHES = [
    [make_order_event(0, "o1", "placed"), make_order_event(1, "o2", "placed")],
    [make_order_event(2, "o1", "paid"), record("order-events", 0, 3, "o2", "not json")],
    [make_order_event(4, None, "placed")],
]

EXPECTED_FINAL_ORDERS = [
    ("o1", "paid"),
    ("o2", "placed"),
    ("order-events-0-4", "placed"),
]


def test_crash_before_commit_redelivers_only_uncommitted_batch(spark, job, arrive):
    stream = arrive(*ORDER_BATCHES)
    with pytest.raises(StreamingQueryException, match="crash drill"):
        OrderStateSink(spark, job).run(stream, limits=Limits(fail_after=3))
    sink = OrderStateSink(spark, job)
    assert (
        collect_tuples(sink.orders.read(), "sink_key", "status")
        == EXPECTED_FINAL_ORDERS[:2]
    )
    assert (sink.run(stream), sink.run(stream)) == (3, 0)
    assert (
        collect_tuples(sink.orders.read(), "sink_key", "status")
        == EXPECTED_FINAL_ORDERS
    )
    (dead_letter,) = sink.dead_letters.read().collect()
    assert dead_letter[:8] == (
        "order-events",
        0,
        3,
        "o2",
        "not json",
        at(0),
        [],
        "undecodable",
    )
    assert (
        dead_letter.consumer_name == "order-sink" and dead_letter.error_at is not None
    )


def test_consumer_groups_track_progress_independently(spark, job, arrive):
    stream = arrive(ORDER_BATCHES[0])
    assert [
        OrderStateSink(spark, job, group).run(stream) for group in ("a", "b", "a")
    ] == [2, 2, 0]


@pytest.mark.parametrize("interval_s", [None, 0.1])
def test_next_run_resumes_after_early_stop(spark, job, arrive, interval_s):
    stream = arrive(*ORDER_BATCHES)
    sink = OrderStateSink(spark, job)
    assert sink.run(stream, RunOptions(interval_s), Limits(max_records=1)) == 1
    assert collect_tuples(sink.orders.read(), "sink_key", "status") == [
        ("o1", "placed")
    ]
    assert [
        sink.run(stream, RunOptions(interval_s), Limits(limit)) for limit in (1, 0, 1)
    ] == [1, 0, 1]
    assert (sink.dead_letters.read().count(), sink.run(stream)) == (0, 2)
    assert (
        collect_tuples(sink.orders.read(), "sink_key", "status")
        == EXPECTED_FINAL_ORDERS
    )


def test_index_sink_preserves_existing_indexes(spark, job, arrive):
    documents_df = create_df(
        spark,
        "index_documents",
        [("orders-index", "1", "{}"), ("orders-index", "2", "{}")],
    )
    sink = IndexSink(spark, job)
    sink.start_from(documents_df)
    sink.run(
        arrive(
            [
                record("orders", 0, 0, "", {"data": {"id": 1}}),
                record("orders", 0, 1, None, {}),
            ]
        )
    )
    sink.start_from(documents_df)
    assert collect_tuples(sink.indexes.read(), "doc_id", "record_offset") == [
        ("1", 0),
        ("2", None),
    ]
    assert collect_tuples(sink.dead_letters.read(), "record_offset", "error") == [
        (1, "missing_document_id")
    ]


def test_subscribe_accepts_either_topic_list_or_pattern(job, arrive):
    stream = arrive(
        [record("orders", 0, 0), record("reorders", 0, 0), record("payments", 0, 0)]
    )
    assert collect_tuples(
        consumers.subscribe(stream, f"{job}/list", ["payments"]), "topic"
    ) == [("payments",)]
    assert collect_tuples(
        consumers.subscribe(stream, job, pattern="order.*"), "topic"
    ) == [("orders",)]
    resumed_df = consumers.subscribe(
        arrive([record("order-new", 0, 0)]), job, pattern="order.*"
    )
    assert collect_tuples(resumed_df, "topic") == [("order-new",), ("orders",)]
    with pytest.raises(ValueError, match="either"):
        consumers.subscribe(stream, job, ["orders"], "order.*")


def test_reads_new_file_with_old_modification_time(tmp_path, job, arrive):
    consumers.subscribe(arrive([record("t", 0, 1)]), job, ["t"])
    stream = arrive([record("t", 0, 0)])
    os.utime(max((tmp_path / "topic_records.parquet").iterdir()), (1, 1))
    assert collect_tuples(consumers.subscribe(stream, job, ["t"]), "record_offset") == [
        (0,),
        (1,),
    ]


def test_deduplicates_resent_events_across_batches_without_time_limit(job, arrive):
    def make_batch(offset, event_id):
        return [
            record(
                "t",
                offset % 2,
                offset,
                None,
                {"event_id": event_id},
                seconds=offset * 10**8,
            )
        ]

    consumers.audit_events(arrive(make_batch(0, "a") + make_batch(2, "a")), job)
    audit_df = consumers.audit_events(
        arrive(make_batch(3, "b"), make_batch(5, "a") + make_batch(0, "a")), job
    )
    assert collect_tuples(audit_df, "event_id", "record_offset") == [("a", 0), ("b", 3)]


def test_scans_stored_offsets_only_for_records_below_high_water_mark(spark, job):
    table = StoredTable(
        spark, job, "topic string, partition_no int, record_offset bigint"
    )

    def append_unseen(*positions):
        unseen = find_unseen_records(
            table,
            create_df(
                spark,
                "topic_records",
                [record("t", *position) for position in positions],
            ),
        )
        plan = unseen.rows._jdf.queryExecution().executedPlan().toString()
        table.append(unseen.rows, marks=unseen.marks)
        return "FileScan" in plan, collect_tuples(
            table.read_last(), "partition_no", "record_offset"
        )

    assert append_unseen((0, 5), (0, 5), (0, 90)) == (False, [(0, 5), (0, 90)])
    assert append_unseen((0, 91), (1, 5)) == (False, [(0, 91), (1, 5)])
    assert append_unseen((0, 5), (0, 6), (1, 6)) == (True, [(0, 6), (1, 6)])
    assert sorted(table.marks()[NEXT_OFFSETS]) == [["t", 0, 92], ["t", 1, 7]]


def test_duplicates_do_not_count_towards_record_limit(job, arrive):
    stream = arrive(
        *(
            [record("t", 0, offset) for offset in offsets]
            for offsets in ([0, 0, 0, 1, 2], [1, 3, 4])
        )
    )
    writes = []
    limits = Limits(max_records=4, per_write=Throttle(max_records=2))
    assert (
        consume(
            stream,
            lambda batch_df: writes.append(collect_tuples(batch_df, "record_offset")),
            job,
            limits=limits,
        )
        == 4
    )
    assert writes == [[(0,), (1,)], [(2,)], [(3,)]]


def test_group_starting_at_latest_consumes_only_new_records_across_restarts(
    spark, tmp_path, job, arrive
):
    def create_consumer(group, start):
        return consumers.GroupConsumer(
            job, Tables(spark, str(tmp_path)).records(), group, start=start
        )

    arrive([record("t", 0, 3), record("t", 0, 7), record("_system", 0, 0)])
    consumer = create_consumer("new", LATEST)
    assert collect_tuples(consumer.positions.read()) == [("new", "t", 0, 8)]
    consumer.run(arrive([record("t", 0, 7), record("t", 0, 8, seconds=-(10**8))]))

    stream = arrive(
        [
            *(record("t", 0, offset) for offset in (3, 8, 9)),
            record("t", 1, 0),
            record("_system", 0, 1),
        ]
    )
    restarted_consumer = create_consumer("new", LATEST)
    restarted_consumer.run(stream)
    delivered = collect_tuples(
        restarted_consumer.delivered.read(), "partition_no", "record_offset", "run_no"
    )
    assert delivered == [(0, 8, 1), (0, 9, 2), (1, 0, 2)]
    assert collect_tuples(restarted_consumer.positions.read()) == [
        ("new", "t", 0, 10),
        ("new", "t", 1, 1),
    ]
    assert (
        create_consumer("old", EARLIEST).positions.read().isEmpty()
        and create_consumer("old", LATEST).positions.read().isEmpty()
    )


def test_stop_word_only_batch_emits_snapshot_with_last_sentence(spark, job, arrive):
    batches = enumerate([["the"], ["fig", "a pear"], ["and", "of it"]])
    counter = WordCounter(spark, job)
    counter.run(
        arrive(
            *(
                [
                    record("s", partition, offset, None, text)
                    for offset, text in enumerate(texts)
                ]
                for partition, texts in batches
            )
        )
    )
    snapshots = [
        json.loads(value)
        for _, value in collect_tuples(
            counter.snapshots.read(), "record_offset", "record_value"
        )
    ]
    assert [
        (snapshot["sentence"], len(snapshot["top_words"])) for snapshot in snapshots
    ] == [("the", 0), ("a pear", 2), ("of it", 2)]


def test_event_windows_count_late_events_and_sum_all_amount_formats(spark, job, arrive):
    def make_event(offset, seconds, amount, version=1):
        value = {
            "event_version": version,
            "occurred_at": at(seconds).isoformat(),
            "data": {"amount": amount},
        }
        return record("e", 0, offset, None, value, seconds)

    first_batch = [make_event(5, 1, 2e16), make_event(9, 100, "2.50", version=3)]
    aggregator = event_windows.EventWindowAggregator(
        spark, job, window_s=60, allowed_lateness_s=10
    )
    aggregator.run(
        arrive(
            first_batch, [*first_batch, make_event(1, 2, 7.0), make_event(7, 90, 0.001)]
        )
    )
    totals = collect_tuples(
        aggregator.read(), "window_start", "event_count", "amount", "late_events"
    )
    assert totals == [(at(0), 1, 2e16, 1), (at(60), 2, 2.501, 0)]


def test_word_counter_emits_only_changed_counts_and_one_snapshot_per_batch(
    spark, job, arrive
):
    counter = WordCounter(spark, job)
    counter.run(
        arrive(
            [record("s", 0, 0, None, "pear apple")],
            [record("s", 1, 0, None, "Fig, the apple!")],
        )
    )
    changes = collect_tuples(counter.changelog.read(), "record_key", "record_value")
    assert changes == [("apple", "1"), ("apple", "2"), ("fig", "1"), ("pear", "1")]
    snapshots = [
        json.loads(value)
        for _, value in collect_tuples(
            counter.snapshots.read(), "record_offset", "record_value"
        )
    ]
    assert [
        [(entry["word"], entry["count"]) for entry in snapshot["top_words"]]
        for snapshot in snapshots
    ] == [
        [("pear", 1), ("apple", 1)],
        [("apple", 2), ("pear", 1), ("fig", 1)],
    ]


def test_word_counter_updates_state_incrementally_and_recovers_from_crash(
    spark, job, arrive
):
    counter = WordCounter(spark, job)
    original_publish = counter.changelog.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise RuntimeError("made-up crash")

    vocabulary = [f"w{i}" for i in range(2_000)]
    stream = arrive(
        [record("s", 0, 0, None, " ".join(vocabulary))],
        [record("s", 0, 1, None, "w7 new")],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(counter.changelog, "publish", publish_and_crash)
        counter.run(stream)
    counter.run(stream)
    assert dict(collect_tuples(counter.counts())) == dict.fromkeys(
        [*vocabulary, "new"], 1
    ) | {"w7": 2}
    assert counter.changelog.read().count() == 2_002 and collect_tuples(
        counter.last_snapshot()
    )[0] == (1, "w7", 2)
    assert collect_tuples(
        ManagedState(spark, counter.totals_folder).changes(1, 1), "key.word"
    ) == [("new",), ("w7",)]


def test_sentence_pipeline_resumes_without_duplicates(spark, job):
    lines = [(5, "sentences", "one two", at(0)), (9, "sentences", "two three", at(1))]
    SentencePipeline(spark, job).run(create_df(spark, "text_lines", lines[:1]))
    pipeline = SentencePipeline(spark, job)
    result_df = pipeline.run(create_df(spark, "text_lines", lines))
    assert collect_tuples(result_df, "kind", "preview", "top_five") == [
        ("transform", "one two", None),
        ("transform", "two three", None),
        ("word-count", "one two", "one=1, two=1"),
        ("word-count", "two three", "two=2, one=1, three=1"),
    ]
    assert set(collect_tuples(pipeline.producer.log.read(), "record_key")) == {
        ("sentence-1",),
        ("sentence-2",),
    }


def test_mirror_writes_offset_syncs_and_replicates_out_of_order_records(
    spark, job, arrive
):
    source_record = record("orders", 0, 10, "k", "v", headers=[("trace-id", b"\xff")])
    mirror = TopicMirror(spark, job)
    mirror.run(
        arrive(
            [source_record, record("orders-audit", 0, 0)],
            [source_record, record("orders", 0, 3), record("orders", 0, 90)],
        )
    )
    offset_syncs = collect_tuples(
        mirror.syncs.read(), "topic", "source_offset", "target_offset"
    )
    assert offset_syncs == [("orders", 3, 1), ("orders", 10, 0), ("orders", 90, 2)]
    mirrored_record = mirror.target.read().filter("record_offset = 0").first()
    assert (
        mirrored_record.topic,
        [tuple(header) for header in mirrored_record.headers],
    ) == ("primary.orders", [("trace-id", b"\xff")])
    assert set(collect_tuples(mirror.heartbeats.read(), "topic", "record_value")) == {
        ("heartbeats", '{"source":"primary"}')
    }


def test_closed_windows_are_evicted_from_state_and_late_events_go_to_side_output(
    spark, job, arrive
):
    def make_event(offset, event_time_s, write_time_s=None):
        return record(
            "e",
            0,
            offset,
            None,
            {"occurred_at": at(event_time_s).isoformat()},
            write_time_s or event_time_s,
        )

    stream = arrive(
        [
            make_event(0, 5),
            make_event(1, 10**7, write_time_s=6),
            make_event(2, 65),
            make_event(3, 50),
        ],
        [
            make_event(4, 70),
            make_event(5, 59),
            make_event(3, 50),
            record("e", 0, 6, None, "{}"),
        ],
    )
    aggregator = event_windows.EventWindowAggregator(
        spark, job, window_s=60, allowed_lateness_s=10
    )
    aggregator.run(stream)
    assert collect_tuples(aggregator.closed.read(), "window_start", "event_count") == [
        (at(0), 2)
    ]
    assert collect_tuples(aggregator.open_windows(), "window_start", "event_count") == [
        (at(60), 2),
        (at(10**7 - 40), 1),
    ]
    assert collect_tuples(aggregator.diverted.read(), "record_offset", "reason") == [
        (5, event_windows.LATE_REASON),
        (6, event_windows.NO_EVENT_TIME_REASON),
    ]


def test_pending_order_is_overdue_only_after_deadline(spark, tmp_path, job, arrive):
    add_input_file(tmp_path, "src_orders", [{"id": 1, "created_at": at(0)}])
    add_input_file(tmp_path, "index_documents", [("orders-index", "1", "{}", at(60))])
    tables = Tables(spark, str(tmp_path))

    def run_monitor(*batches):
        monitor = PropagationMonitor(spark, job)
        stage_events = get_stage_events(
            arrive(*batches), tables.stream("index_documents"), "orders"
        )
        monitor.run(
            get_inserted_rows({"orders": tables.stream("src_orders")}), stage_events
        )
        return [
            collect_tuples(monitor.overdue(timestamp_literal(str(at(now)))), "outcome")
            for now in (60, 61)
        ]

    assert run_monitor([record("orders", 0, 0, "01", seconds=1)]) == [
        [],
        [("index only",)],
    ]
    assert run_monitor([record("orders", 0, 1, "1", seconds=2)]) == [[], []]
