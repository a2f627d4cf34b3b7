"""Run a streaming query until caught up or indefinitely, committing progress only after each batch is written."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext, suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.session import SHUFFLE_PARTITIONS, settings, get_parallelism
from logloom.sources.folders import BatchSize
from logloom.sources.stored import BatchId
from logloom.streaming.progress import CommitListener, CommitProgress

BatchHandler = Callable[[DataFrame, BatchId], None]

# Default to the RocksDB state store so that state can exceed executor memory. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_WATCH_INTERVAL_S = 1
_STEP_INTERVAL_S = 0.2


@dataclass(frozen=True)
class RunOptions:
    """Trigger and batch size options for a streaming job."""

    interval_s: float | None = None
    """Trigger at this interval and run indefinitely. By default the job processes the available input and returns."""
    batch_size: BatchSize = BatchSize()
    """Micro-batch size for queries that open their own input streams."""


def run_batches(
    stream: DataFrame,
    handle: BatchHandler,
    folder: str,
    options: RunOptions = RunOptions(),
    output_mode: str = "append",
    while_running: Callable[[], None] | None = None,
    pin: bool = False,
    on_commit: Callable[[CommitProgress], None] | None = None,
) -> None:
    """Call ``handle`` with each non-empty micro-batch.

    After a crash, the last batch is redelivered with the same ID, which stored tables use to skip it.
    ``while_running`` is called about once a second, even while the stream is idle, and ``on_commit`` after Spark
    commits a batch, even an empty one. Both run in the caller's thread. Set ``pin`` for a stateful stream or a
    handler that reads its input more than once: each batch is then materialized once in the checkpoint directory.
    """
    listener_context = (
        CommitListener(stream.sparkSession, on_commit) if on_commit else nullcontext()
    )
    with listener_context as listener, started(
        stream, handle, folder, options, output_mode, pin
    ) as query:
        terminated = False
        while not terminated:
            if listener:
                listener.pass_on(query)
            if while_running:
                while_running()
            terminated = query.awaitTermination(_WATCH_INTERVAL_S)


@contextmanager
def started(
    stream: DataFrame,
    handle: BatchHandler,
    folder: str,
    options: RunOptions = RunOptions(),
    output_mode: str = "append",
    pin: bool = False,
) -> Iterator[StreamingQuery]:
    """Run a stream as in `run_batches`, but in the background for the duration of a ``with`` block."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if pin:
            batch_df = batch_df.checkpoint()
        if batch_df.isEmpty():
            return
        batch_session = batch_df.sparkSession
        # Spark disables adaptive query execution for stateful streams, but the handler runs ordinary batch queries.
        with settings(batch_session, {"spark.sql.adaptive.enabled": "true"}):
            handle(
                batch_df,
                BatchId(
                    batch_session.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                    batch_no,
                ),
            )

    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if options.interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(options.interval_s * 1000)} milliseconds"
        )
    state_defaults = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with settings(
        spark, {**state_defaults, SHUFFLE_PARTITIONS: str(get_parallelism(spark))}
    ):
        query = writer.start(checkpointLocation=checkpoint_folder(folder))
    try:
        yield query
    finally:
        query.stop()


@contextmanager
def in_step(
    stream: DataFrame, handle: BatchHandler, folder: str, output_mode: str = "append"
) -> Iterator[Callable[[], None]]:
    """Like `started`, for a stateful stream that consumes the caller's writes.

    Yields a function that blocks until the stream has processed all available input.
    """
    with started(
        stream, handle, folder, RunOptions(_STEP_INTERVAL_S), output_mode, pin=True
    ) as query:
        try:
            yield query.processAllAvailable
        except StreamingQueryException:
            # Drain the query first, since stopping it would interrupt the handler midway through the last write's batch.
            with suppress(StreamingQueryException):
                query.processAllAvailable()
            raise


def checkpoint_folder(folder: str) -> str:
    """Return the checkpoint location (offsets, commits and state) for the stream that runs in ``folder``."""
    return f"{folder}/progress"
