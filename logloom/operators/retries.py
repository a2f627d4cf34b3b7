"""Deliver rows to an external destination, with retries.

Transient errors, such as timeouts and rate limits, are retried with exponential backoff. Rows that the
destination rejects are not retried. In both cases an undeliverable row does not block other rows. The task
fails only if the destination stays unavailable or an unexpected error is raised.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

DELIVERED = "delivered"
REJECTED = "rejected"
GAVE_UP = "gave up"

RESULT_SCHEMA = "attempts int, backoff_ms bigint, outcome string, error string"

_RESULT_TYPES = {
    "attempts": pa.int32(),
    "backoff_ms": pa.int64(),
    "outcome": pa.string(),
    "error": pa.string(),
}


class DeliveryFailure(NamedTuple):
    """A delivery error for one row. ``passing`` is true if the error is transient and can be retried."""

    message: str
    passing: bool


class DestinationUnavailableError(Exception):
    """Raised by a destination when an entire request fails with a transient error."""


# Takes the rows of one request and returns one result per row, with None for success. Runs on the executors.
# A retried task resends its rows, so writes must be idempotent.
Destination = Callable[[list[dict[str, Any]]], Sequence[DeliveryFailure | None]]


@dataclass(frozen=True)
class RetryPolicy:
    """Request size, attempt limit and backoff settings for delivery."""

    max_attempts: int = 5
    first_backoff_ms: int = 300
    max_backoff_ms: int = 30_000
    request_size: int = 500

    def backoff_ms(self, failed_attempts: int) -> int:
        """Return the delay after ``failed_attempts`` failures, doubling each time up to ``max_backoff_ms``."""
        return min(self.first_backoff_ms << (failed_attempts - 1), self.max_backoff_ms)


def send(
    df: DataFrame, destination: Destination, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Send rows to ``destination`` and add the `RESULT_SCHEMA` columns.

    Every evaluation of the result sends the rows, in no guaranteed order.
    """
    schema = StructType([*df.schema, *StructType.fromDDL(RESULT_SCHEMA)])
    return df.mapInArrow(partial(_send_batches, destination, policy), schema)


def _send_batches(
    destination: Destination, policy: RetryPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, policy.request_size):
            request = batch.slice(start, policy.request_size)
            results = _send_request(destination, policy, request.to_pylist())
            for (name, data_type), values in zip(_RESULT_TYPES.items(), zip(*results)):
                request = request.append_column(name, pa.array(values, data_type))
            yield request


def _send_request(
    destination: Destination, policy: RetryPolicy, rows: list[dict[str, Any]]
) -> list[tuple]:
    """Return (attempts, backoff_ms, outcome, error) for each row. Retries resend only rows that are still failing."""
    results: dict[int, tuple] = {}
    pending = list(range(len(rows)))
    total_backoff_ms = 0
    for attempt in range(1, policy.max_attempts + 1):
        is_last_attempt = attempt == policy.max_attempts
        try:
            responses = destination([rows[index] for index in pending])
        except DestinationUnavailableError as error:
            if is_last_attempt:
                raise
            responses = [DeliveryFailure(str(error), passing=True)] * len(pending)
        for index, failure in zip(pending, responses, strict=True):
            if failure is None:
                results[index] = (attempt, total_backoff_ms, DELIVERED, None)
            elif is_last_attempt or not failure.passing:
                results[index] = (
                    attempt,
                    total_backoff_ms,
                    GAVE_UP if failure.passing else REJECTED,
                    failure.message,
                )
        pending = [index for index in pending if index not in results]
        if not pending:
            break
        time.sleep(policy.backoff_ms(attempt) / 1000)
        total_backoff_ms += policy.backoff_ms(attempt)
    return [results[index] for index in range(len(rows))]
