"""Test the relay's delivery reports and callbacks."""

import pytest
from pyspark.sql.functions import col, when

from logloom.streaming.reporting import Callbacks, ReportingRelay
from logloom.streaming.state import ManagedState
from tests.support import crash_after_one_write, record, collect_tuples

BATCHES = [
    [
        *(record("a", 0, offset, None, "é") for offset in range(500)),
        record("a", 1, 7, None, "refused"),
    ]
    * 2,
    [record("a", 0, 3, None, "é")],
    [record("b", 0, 0, None, "refused")],
    [
        record("a", 0, 499, None, "é"),
        record("a", 0, 900),
        record("a", 1, 8, None, "fine"),
    ],
]

EXPECTED_REPORTS = [
    (0, "a", 0, 500, 0, 1000, 500),
    (0, "a", 1, 0, 1, 0, 8),
    (2, "b", 0, 0, 1, 0, 1),
    (3, "a", 0, 1, 0, 0, 901),
    (3, "a", 1, 1, 0, 4, 9),
]


def refusing(records):
    return records.withColumn(
        "error", when(col("record_value") == "refused", "not wanted")
    )


def test_reports_and_callbacks_occur_once_per_batch_despite_a_crash(spark, job, arrive):
    calls, stream = [], arrive(*BATCHES)

    def on_commit(report):
        assert ManagedState(spark, job).last_batch() >= report.batch_no
        calls.append(
            (
                report.batch_no,
                "committed",
                [partition.committed_offset for partition in report.partitions],
            )
        )

    callbacks = Callbacks(
        lambda report: calls.append((report.batch_no, "delivered", report.delivered)),
        lambda report, failures_df: calls.append(
            (
                report.batch_no,
                "failed",
                collect_tuples(failures_df, "record_offset", "error"),
            )
        ),
        on_commit,
    )
    with crash_after_one_write():
        ReportingRelay(spark, job, refusing, callbacks).run(stream)
    relay = ReportingRelay(spark, job, refusing, callbacks)
    assert (calls, relay.destination.read().count()) == ([], 500)
    relay.run(stream)
    relay.run(stream)

    assert sorted(calls, key=lambda call: call[0]) == [
        *[
            (0, "delivered", 500),
            (0, "failed", [(7, "not wanted")]),
            (0, "committed", [500, 8]),
        ],
        *[
            (2, "delivered", 0),
            (2, "failed", [(0, "not wanted")]),
            (2, "committed", [1]),
        ],
        *[(3, "delivered", 2), (3, "committed", [901, 9])],
    ]
    assert collect_tuples(relay.reports.read()) == EXPECTED_REPORTS
    assert collect_tuples(relay.totals()) == [
        ("a", 0, 501, 0, 1000, 901),
        ("a", 1, 1, 1, 4, 9),
        ("b", 0, 0, 1, 0, 1),
    ]
    assert (relay.destination.read().count(), relay.dead_letters.read().count()) == (
        502,
        2,
    )


def test_failed_commit_callback_stops_the_job_and_is_retried_on_restart(
    spark, job, arrive
):
    def raise_connection_error(_):
        raise ConnectionError("made-up failure")

    stream, committed_reports = arrive(BATCHES[0]), []
    with pytest.raises(ConnectionError):
        ReportingRelay(
            spark, job, refusing, Callbacks(on_commit=raise_connection_error)
        ).run(stream)
    ReportingRelay(
        spark, job, refusing, Callbacks(on_commit=committed_reports.append)
    ).run(stream)
    assert [
        (report.batch_no, report.delivered, report.failed)
        for report in committed_reports
    ] == [(0, 500, 1)]
