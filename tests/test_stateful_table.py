"""Tests for keyed state with timers and the order tracker built on it."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from logloom.plans.audits import order_lifecycle_stream
from logloom.sources.stored import StoredTable
from logloom.sources.tables import Tables
from logloom.streaming.lifecycle import SHOP_ORDER_LIFECYCLE, Lifecycle, OrderTracker
from logloom.streaming.state import ManagedState
from logloom.streaming.stateful_table import KeyState, StatefulTable
from tests.support import at, collect_tuples

SECONDS_PER_DAY = 86_400
STATUSES = ["placed", "paid", "shipped", "delivered", "cancelled"]


def update(update_id, order_id, status, seconds):
    return update_id, order_id, None, status, None, at(seconds)


def reference_outcomes(updates):
    """Compute the expected outcomes by applying updates sequentially to the shop order state machine."""
    max_event_time, open_orders, outcomes = datetime.min, {}, []
    valid_updates = {
        (row[0], row[1], row[3], row[5])
        for row in updates
        if None not in (row[1], row[3], row[5])
    }
    for update_id, order_id, status, occurred_at in sorted(valid_updates):
        max_event_time = max(max_event_time, occurred_at)
        for expired_id in [
            key
            for key, (updated_at, _) in open_orders.items()
            if max_event_time - updated_at > timedelta(days=1)
        ]:
            outcomes.append((*open_orders.pop(expired_id)[1], "timed out"))
        previous_status = (
            open_orders[order_id][1][2] if order_id in open_orders else None
        )
        transition = (update_id, order_id, status, previous_status)
        if status not in (
            STATUSES[STATUSES.index(previous_status) + 1 :]
            if previous_status
            else ["placed"]
        ):
            outcomes.append((*transition, "illegal"))
        elif status in STATUSES[-2:]:
            outcomes.append((*transition, "finished"))
            del open_orders[order_id]
        else:
            open_orders[order_id] = max_event_time, transition
    return sorted(
        outcomes + [(*transition, "open") for _, transition in open_orders.values()]
    )


def generate_random_updates(count, hot_statuses):
    """Generate weeks of updates, a third of them for one hot key whose event times are often far out of order."""
    rng = random.Random(7)
    return [
        (
            update(
                i,
                "hot",
                rng.choice(hot_statuses),
                i * 1_500 - rng.choice([0, 0, 9 * SECONDS_PER_DAY]),
            )
            if i % 3 == 0
            else update(
                i,
                f"o{rng.randrange(40)}",
                rng.choice(["placed", *STATUSES, "Paid"]),
                i * 1_500,
            )
        )
        for i in range(count)
    ]


def test_query_matches_reference_state_machine(spark, folder):
    updates = collect_tuples(Tables(spark, str(folder)).read("order_updates"))
    assert collect_tuples(
        order_lifecycle_stream(spark, str(folder))
    ) == reference_outcomes(updates)


def test_state_holds_only_open_orders_and_timers_survive_restart(spark, job, arrive):
    def run_tracker(*updates):
        tracker = OrderTracker(spark, job)
        tracker.run(arrive(updates, table="order_updates"))
        state_rows = collect_tuples(tracker.orders.read(), "order_id", "expired")
        return (
            collect_tuples(tracker.outcomes.read(), "update_id", "outcome"),
            state_rows,
        )

    placed_updates = [
        update(i, order_id, "placed", i) for i, order_id in enumerate("abc")
    ]
    first_outcomes = [(3, "finished"), (4, "illegal")]
    assert run_tracker(
        *placed_updates,
        update(3, "c", "delivered", 3),
        update(4, "a", "placed", SECONDS_PER_DAY),
    ) == (first_outcomes, [("a", 0), ("b", 0)])
    outcomes_after_restart = [(0, "timed out"), *first_outcomes, (5, "illegal")]
    assert run_tracker(update(5, "c", "paid", SECONDS_PER_DAY + 1.000001)) == (
        outcomes_after_restart,
        [("b", True)],
    )
    assert (1, "timed out") in collect_tuples(
        OrderTracker(spark, job).read(), "update_id", "outcome"
    )


@pytest.mark.parametrize("crashing_table", ["stamped", "outputs"])
def test_result_is_unaffected_by_batching_duplicates_and_crash_in_either_stream(
    spark, job, arrive, monkeypatch, crashing_table
):
    updates = generate_random_updates(600, STATUSES)
    batches = [
        updates[max(start - 20, 0) : end] for start, end in pairwise([0, 250, 251, 600])
    ]
    stream = arrive(*batches, table="order_updates")
    original_append = StoredTable.append

    def append_and_crash(table, *args, **kwargs):
        original_append(table, *args, **kwargs)
        if table.path.endswith(crashing_table):
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(StoredTable, "append", append_and_crash)
        OrderTracker(spark, job).run(stream)
    tracker = OrderTracker(spark, job)
    tracker.run(stream)
    assert collect_tuples(tracker.read()) == reference_outcomes(updates)


@pytest.mark.parametrize(
    ("hot_statuses", "rounds"), [(STATUSES, [1]), (STATUSES[:3], [3, 4])]
)
def test_hot_key_is_split_or_processed_in_bounded_rounds(
    spark, job, arrive, hot_statuses, rounds
):
    updates = generate_random_updates(9_000, hot_statuses)
    tracker = OrderTracker(spark, job, max_updates_per_order=1_200)
    tracker.run(arrive(updates, table="order_updates"))
    assert collect_tuples(tracker.read()) == reference_outcomes(updates)
    group_sizes_df = (
        spark.read.parquet(f"{job}/stamped")
        .groupBy("commit_no", "order_id", "lane")
        .count()
    )
    max_group_size, num_commits = group_sizes_df.agg(
        F.max("count"), F.max("commit_no")
    ).first()
    assert max_group_size <= 1_200 and num_commits in rounds


def test_high_cardinality_keys_use_bounded_number_of_python_groups(spark, job, arrive):
    updates = [update(i, f"o{i}", "placed", i * 10) for i in range(12_000)]
    tracker = OrderTracker(spark, job)
    tracker.run(arrive(updates, table="order_updates"))
    expected = [
        (i, "open" if (11_999 - i) * 10 <= SECONDS_PER_DAY else "timed out")
        for i in range(12_000)
    ]
    assert collect_tuples(tracker.read(), "update_id", "outcome") == expected
    assert tracker.orders.read().count() == SECONDS_PER_DAY // 10 + 1
    assert ManagedState(spark, f"{job}/state").read().count() <= 4_096


def test_orders_in_same_bucket_time_out_independently_and_bucketing_survives_restart(
    spark, job, arrive
):
    updates = generate_random_updates(600, STATUSES)
    OrderTracker(spark, job, buckets=2).run(
        arrive(updates[:300], table="order_updates")
    )
    tracker = OrderTracker(spark, job)
    tracker.run(arrive(updates[300:], table="order_updates"))
    assert collect_tuples(tracker.read()) == reference_outcomes(updates)

    updates.append(update(600, "last", "placed", 600 * 1_500 + SECONDS_PER_DAY // 2))
    tracker.run(arrive(updates[-1:], table="order_updates"))
    expected = reference_outcomes(updates)
    assert collect_tuples(tracker.outcomes.read()) == [
        row for row in expected if row[-1] != "open"
    ]
    assert collect_tuples(tracker.orders.read(), "update_id") == [
        row[:1] for row in expected if row[-1] == "open"
    ]


def test_supports_custom_transitions_and_extreme_timestamps(spark, job, arrive):
    lifecycle = Lifecycle(
        {None: {"ask", "void"}, "ask": {"reply"}, "reply": {"ask", "close"}},
        timeout_s=10,
    )
    assert collect_tuples(
        spark.sql("SELECT 'close' AS status").select(lifecycle.resets())
    ) == [(False,)]
    assert collect_tuples(
        spark.sql("SELECT 'cancelled' AS status").select(SHOP_ORDER_LIFECYCLE.resets())
    ) == [(True,)]
    past = -200 * 365 * SECONDS_PER_DAY
    future = 900 * 365 * SECONDS_PER_DAY
    statuses = ["ask", "close", "reply", "ask", "reply", "close", "void", "ask"]
    updates = [
        *(update(n, "a", status, past + n) for n, status in enumerate(statuses)),
        update(8, "b", "ask", future),
    ]
    tracker = OrderTracker(spark, job, lifecycle)
    tracker.run(arrive(updates, table="order_updates"))
    expected = [
        (1, "illegal"),
        (5, "finished"),
        (6, "finished"),
        (7, "timed out"),
        (8, "open"),
    ]
    assert collect_tuples(tracker.read(), "update_id", "outcome") == expected


class SmoothedAmounts:
    """Track an exponential moving average (alpha 0.5) per customer and emit updates that at least double it."""

    state_schema = "customer_id string, smoothed double"
    output_schema = "update_id bigint"

    def update(self, key_state, event):
        previous_avg = key_state.state[1] if key_state else event.amount
        new_avg = (previous_avg + event.amount) / 2
        return KeyState((event.customer_id, new_avg)), [(event.update_id,)] * (
            new_avg >= 2 * previous_avg
        )

    def expire(self, state):
        return []

    def resets(self):
        return lit(False)


def test_supports_custom_state_logic_without_timers(spark, job, arrive):
    amounts = [("a", 4.0), ("b", 1.0), ("a", 20.0), ("a", 0.0), ("b", 3.0)]
    rows = [
        (2**53 + n, None, customer, None, amount, at(n * SECONDS_PER_DAY))
        for n, (customer, amount) in enumerate(amounts)
    ]
    table = StatefulTable(
        spark, job, SmoothedAmounts(), "customer_id", "update_id", "occurred_at"
    )
    table.run(arrive(rows[3::-1], rows[4:], table="order_updates"))
    assert collect_tuples(table.read()) == [
        ("a", 6.0, None, False),
        ("b", 2.0, None, False),
    ]
    assert collect_tuples(table.outputs.read()) == [(2**53 + 2,), (2**53 + 4,)]


class LatestSerial(SmoothedAmounts):
    """Track the latest serial number for each customer."""

    state_schema = "customer_id string, serial bigint"

    def update(self, key_state, event):
        return KeyState((event.customer_id, event.serial)), []


def test_null_does_not_affect_other_keys_in_same_bucket(spark, job, arrive):
    rows = [
        (n, None, customer, None, None, at(n))
        for n, customer in enumerate(["a", "", None])
    ]
    events_df = arrive(rows, table="order_updates").withColumn(
        "serial", nullif("update_id", lit(0)) + 2**60
    )
    table = StatefulTable(
        spark, job, LatestSerial(), "customer_id", "update_id", "occurred_at", buckets=1
    )
    table.run(events_df)
    assert dict(table.read().select("customer_id", "serial").collect()) == {
        "a": None,
        "": 2**60 + 1,
        None: 2**60 + 2,
    }
