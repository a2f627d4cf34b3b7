"""Track order status with a state machine and report illegal transitions and timeouts."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from logloom.functions.times import MICROS_PER_SECOND
from logloom.streaming.runner import RunOptions
from logloom.streaming.stateful_table import (
    BUCKETS,
    MAX_EVENTS_PER_KEY,
    KeyState,
    StatefulTable,
)

ILLEGAL = "illegal"
FINISHED = "finished"
TIMED_OUT = "timed out"
OPEN = "open"


@dataclass(frozen=True)
class Lifecycle:
    """Order state machine. ``transitions`` maps each status to its allowed next statuses.

    The None key lists the initial statuses, and a status with no outgoing transitions is terminal. An open order
    times out once the event-time clock has advanced more than ``timeout_s`` since its last accepted update.
    """

    transitions: Mapping[str | None, Collection[str]]
    timeout_s: int = 24 * 3600

    state_schema = (
        "update_id bigint, order_id string, status string, previous_status string"
    )
    output_schema = f"{state_schema}, outcome string"

    def update(
        self, key_state: KeyState | None, event: Any
    ) -> tuple[KeyState | None, Sequence[tuple]]:
        """Return the new state and output rows. An illegal transition leaves the state and its deadline unchanged."""
        _, _, current_status, _ = key_state.state if key_state else [None] * 4
        transition = (event.update_id, event.order_id, event.status, current_status)
        if event.status not in self.transitions.get(current_status, ()):
            return key_state, [(*transition, ILLEGAL)]
        if not self.transitions.get(event.status):
            return None, [(*transition, FINISHED)]
        return (
            KeyState(transition, event.clock + self.timeout_s * MICROS_PER_SECOND),
            [],
        )

    def expire(self, state: tuple) -> Sequence[tuple]:
        """Return a timeout row containing the order's last accepted update."""
        return [(*state, TIMED_OUT)]

    def resets(self) -> Column:
        """Return a predicate matching the terminal statuses that are allowed from every open status."""
        terminal = {
            status
            for targets in self.transitions.values()
            for status in targets
            if not self.transitions.get(status)
        }
        targets_from_open = (
            targets
            for status, targets in self.transitions.items()
            if status is not None and targets
        )
        return col("status").isin(sorted(terminal.intersection(*targets_from_open)))


# An order may skip statuses, but never repeat one or go back.
SHOP_ORDER_LIFECYCLE = Lifecycle(
    {
        None: {"placed"},
        "placed": {"paid", "shipped", "delivered", "cancelled"},
        "paid": {"shipped", "delivered", "cancelled"},
        "shipped": {"delivered", "cancelled"},
    }
)


class OrderTracker:
    """Keeps state per open order and appends illegal updates, finished orders and timeouts to `outcomes`.

    The event-time clock is the maximum ``occurred_at`` seen so far, so timeouts are triggered by updates to other
    orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lifecycle: Lifecycle = SHOP_ORDER_LIFECYCLE,
        max_updates_per_order: int = MAX_EVENTS_PER_KEY,
        buckets: int = BUCKETS,
    ) -> None:
        column_kwargs = {"key": "order_id", "order": "update_id", "time": "occurred_at"}
        size_kwargs = {"max_events_per_key": max_updates_per_order, "buckets": buckets}
        self.orders = StatefulTable(
            spark, folder, lifecycle, **column_kwargs, **size_kwargs
        )
        self.outcomes = self.orders.outputs

    def run(self, updates: DataFrame, options: RunOptions = RunOptions()) -> None:
        """Consume a stream of order updates, ignoring duplicates and rows with a null ID, status or timestamp."""
        self.orders.run(
            updates.select("update_id", "order_id", "status", "occurred_at").dropna(),
            options,
        )

    def read(self) -> DataFrame:
        """Return all `outcomes` so far, plus the last accepted update of each order that is still open."""
        state_df = self.orders.read().withColumn(
            "outcome", when(col("expired"), TIMED_OUT).otherwise(OPEN)
        )
        return self.outcomes.read().unionByName(
            state_df.select(*self.outcomes.schema.names)
        )
