"""Progress metrics that Spark reports for each committed micro-batch."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from threading import Condition
from typing import NamedTuple, Self

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from logloom.sources.stored import BatchId

_LAST_EVENTS_TIMEOUT_S = 30


class CommitProgress(NamedTuple):
    """A committed ``batch``, the state store row count after it, and the number of rows dropped by the watermark."""

    batch: BatchId
    state_rows: int
    late_rows: int


class CommitListener(StreamingQueryListener):
    """Context manager that listens for one query's commits and dispatches them to a callback in order.

    Spark calls listeners on a separate thread and ignores their exceptions, so that thread only queues commits. The
    callback runs in the thread that calls `pass_on` or exits the ``with`` block, where an exception fails the job.
    """

    def __init__(
        self, spark: SparkSession, callback: Callable[[CommitProgress], None]
    ) -> None:
        self._streams = spark.streams
        self._callback = callback
        self._noted: deque[tuple[str, CommitProgress]] = deque()
        self._ended_runs: set[str] = set()
        self._news = Condition()
        self._run: str | None = None

    def __enter__(self) -> Self:
        self._streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        with self._news:
            self._news.wait_for(
                lambda: self._run is None or self._run in self._ended_runs,
                _LAST_EVENTS_TIMEOUT_S,
            )
        self._streams.removeListener(self)
        self._pass_on()

    def pass_on(self, query: StreamingQuery) -> None:
        """Invoke the callback for each commit of ``query`` queued since the last call."""
        self._run = query.runId
        self._pass_on()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing, as no batch has been committed yet."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Queue the progress of a committed batch."""
        progress = event.progress
        state_operators = event.progress.stateOperators
        if "addBatch" in progress.durationMs:
            state_rows = sum(operator.numRowsTotal for operator in state_operators)
            late_rows = sum(
                operator.numRowsDroppedByWatermark for operator in state_operators
            )
            batch_id = BatchId(str(progress.id), progress.batchId)
            self._noted.append(
                (str(progress.runId), CommitProgress(batch_id, state_rows, late_rows))
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Signal that the run has terminated and will produce no more commits."""
        with self._news:
            self._ended_runs.add(str(event.runId))
            self._news.notify_all()

    def _pass_on(self) -> None:
        while self._noted:
            run_id, progress = self._noted.popleft()
            if run_id == self._run:
                self._callback(progress)
