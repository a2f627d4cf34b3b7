"""Tests for the streaming job that matches each send to its first successful consumer attempt."""

import random
from datetime import timedelta

import pytest

from logloom.streaming.deadlines import SendDeadlineMonitor
from tests.support import at, crash_after_one_write, create_df, collect_tuples


def send(send_id, offset, seconds):
    position = {"topic": "t", "partition_no": 0, "record_offset": offset}
    return {
        "send_id": send_id,
        "run_id": 1,
        **position,
        "sent_at": at(seconds),
        "finished_at": at(seconds),
    }


def make_attempt(attempt_id, offset, seconds, group_id="g", error=None):
    return attempt_id, group_id, None, "t", 0, offset, at(seconds), error


def reference_outcomes(sends, attempts):
    rows = []
    for send_row in sends:
        start, end = send_row["sent_at"], send_row["sent_at"] + timedelta(seconds=60)
        successes = (
            (time, id_, group, offset)
            for id_, group, *_, offset, time, error in attempts
            if not error
        )
        matches = [
            row
            for row in successes
            if row[3] == send_row["record_offset"] and start <= row[0] <= end
        ]
        time, _, group, _ = min(matches, default=[None] * 4)
        rows.append(
            (send_row["send_id"], time, group, "consumed" if matches else "timed out")
        )
    return sorted(rows)


def test_outcomes_are_unaffected_by_out_of_order_rows_duplicates_stream_skew_and_crash(
    spark, job, arrive
):
    rng = random.Random(2)
    sends = [
        send(i, rng.choice([0, i, i]), i * 10 + rng.randrange(590)) for i in range(450)
    ]
    delays = [-1, 0, 0, 30, 60, 60.000001, 500]
    send_delays = [
        (send_row, delay)
        for send_row in sends
        for delay in rng.sample(delays, rng.randrange(4))
    ]
    attempts = [
        make_attempt(
            i,
            send_row["record_offset"],
            (send_row["sent_at"] - at(0)).total_seconds() + delay,
            f"g{i % 3}",
            error,
        )
        for i, (send_row, delay) in enumerate(send_delays)
        for error in [rng.choice([None, None, "failed"])]
    ]
    attempts.sort(key=lambda row: row[6] + timedelta(seconds=rng.randrange(599)))
    monitor = SendDeadlineMonitor(spark, job)

    send_stream = arrive(sends[:150], table="producer_sends")
    attempt_stream = arrive(attempts[:600] * 2, table="consumer_attempts")
    with crash_after_one_write():
        monitor.run(send_stream, attempt_stream)
    arrive(sends[150:], table="producer_sends")
    arrive(attempts[600:], table="consumer_attempts")
    monitor.run(send_stream, attempt_stream)
    columns = ("send_id", "consumed_at", "group_id", "outcome")
    expected = reference_outcomes(sends, attempts)
    assert (
        collect_tuples(monitor.read(), *columns) == expected
        and 0 < monitor.awaited().count() < 100
    )

    monitor.declare_complete()
    monitor.run(send_stream, attempt_stream)
    assert collect_tuples(monitor.outcomes.read(), *columns) == expected
    reports = collect_tuples(monitor.reports.read())
    assert [row[0] for row in reports] == list(range(len(reports))) and not any(
        row[2] for row in reports
    )
    # Only the final heartbeat that advances the watermark remains in the state store.
    assert reports[-1][1] <= 4 < 500 < reports[0][1]


def test_emits_timeouts_while_consumers_are_idle_and_tracks_late_rows(
    spark, job, arrive
):
    monitor = SendDeadlineMonitor(spark, job, deadline_s=5, allowed_lateness_s=20)
    sends = [
        send(0, 0, -100 * 365 * 86_400),
        send(1, 1, 0),
        send(2, 2, 0),
        send(3, 3, 100),
    ]
    send_stream = arrive(sends, table="producer_sends")
    attempt_stream = arrive([make_attempt(1, 1, 5)], table="consumer_attempts")
    monitor.declare_complete(up_to=at(50))
    monitor.run(send_stream, attempt_stream)
    assert collect_tuples(monitor.outcomes.read(), "send_id", "outcome") == [
        (0, "timed out"),
        (1, "consumed"),
        (2, "timed out"),
    ]
    assert collect_tuples(monitor.awaited(), "send_id", "outcome") == [(3, "timed out")]

    arrive([send(4, 4, 10)], table="producer_sends")
    arrive([make_attempt(2, 2, 3), make_attempt(3, 3, 101)], table="consumer_attempts")
    monitor.run(send_stream, attempt_stream)
    assert collect_tuples(monitor.awaited(), "send_id", "outcome") == [(3, "consumed")]
    assert (
        sum(
            late_count
            for (late_count,) in collect_tuples(monitor.reports.read(), "late_rows")
        )
        == 2
    )
    assert collect_tuples(
        monitor.overlooked(
            create_df(spark, "producer_sends", [*sends, send(4, 4, 10)])
        ),
        "send_id",
    ) == [(4,)]
    assert collect_tuples(
        monitor.late.read(), "send_id", "attempt_id", "happened_at"
    ) == [(None, 2, at(3)), (4, None, at(10))]
    assert collect_tuples(monitor.disputed(), "send_id", "consumed_at", "outcome") == [
        (2, at(3), "consumed")
    ]


def test_report_lost_in_crash_is_recomputed_from_state_and_late_rows(
    spark, job, arrive
):
    monitor = SendDeadlineMonitor(spark, job, deadline_s=5, allowed_lateness_s=20)
    lost_reports = []
    send_stream = arrive([send(1, 1, 0), send(2, 2, 100)], table="producer_sends")
    attempt_stream = arrive(
        [make_attempt(1, 1, 4), make_attempt(2, 2, 100)], table="consumer_attempts"
    )
    monitor.run(send_stream, attempt_stream)

    def failing_append(report_df):
        lost_reports.extend(collect_tuples(report_df))
        raise RuntimeError("made-up crash")

    arrive([send(3, 3, 80), send(4, 4, 80.000001)], table="producer_sends")
    arrive(
        [
            make_attempt(3, 1, 2),
            make_attempt(1, 1, 4),
            make_attempt(4, 1, 6),
            make_attempt(5, 4, 81),
        ],
        table="consumer_attempts",
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(monitor.reports, "append", failing_append)
        monitor.run(send_stream, attempt_stream)
    monitor.run(send_stream, attempt_stream)

    reports = collect_tuples(monitor.reports.read())
    assert (
        [row[0] for row in reports] == list(range(len(reports)))
        and lost_reports[0] in reports
        and lost_reports[0][2] == 4
    )
    assert collect_tuples(monitor.late.read(), "send_id", "attempt_id") == [
        (None, 1),
        (None, 3),
        (None, 4),
        (3, None),
    ]
    assert collect_tuples(monitor.disputed(), "send_id", "consumed_at") == [(1, at(2))]
