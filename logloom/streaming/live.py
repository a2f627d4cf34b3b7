"""The pipeline from source tables to search indexes, run against live systems instead of stored tables.

Any other streaming job can take `Broker.read_stream` as its input, and `relay` forwards any stored log to a broker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logloom.jobs.delivery import RetryingSender
from logloom.jobs.poller import TablePoller
from logloom.model import LOG_ORDER
from logloom.operators.indexing import DOCUMENT_KEY_COLUMNS, index_writes
from logloom.operators.keyed import get_last_per_key
from logloom.operators.retries import Destination, RetryPolicy
from logloom.operators.throttling import Throttle
from logloom.sources.broker import Broker
from logloom.sources.database import Database
from logloom.sources.dead_letters import DeadLetterQueue
from logloom.sources.folders import BatchSize
from logloom.sources.log import StoredLog
from logloom.streaming.limits import Limits, consume
from logloom.streaming.runner import RunOptions

RELAY_LIMITS = Limits(per_write=Throttle(max_records=5_000_000, max_bytes=1 << 30))


def relay(
    log: StoredLog, broker: Broker, folder: str, options: RunOptions = RunOptions()
) -> int:
    """Forward a stored log's new records to a broker at least once and return the record count.

    Files within a write are unordered, so the backlog is split by offset rather than by file, according to
    `RELAY_LIMITS`. This also bounds how much a single task sends for a hot key.
    """
    return consume(
        log.read_stream(BatchSize(max_bytes=None)),
        broker.write,
        folder,
        options,
        RELAY_LIMITS,
    )


def publish_database(
    spark: SparkSession,
    database: Database,
    tables: Sequence[str],
    broker: Broker,
    folder: str,
) -> int:
    """Poll live tables once, publish their new rows to topics of the same name, and return the row count.

    Rows are staged in an outbox log so that none are lost while the broker is unavailable.
    """
    poller = TablePoller(StoredLog(spark, f"{folder}/outbox"))
    high_water_marks = poller.id_marks()
    poller.poll_new_rows(
        {
            table: database.rows_above(spark, table, high_water_marks.get(table, 0))
            for table in tables
        }
    )
    return relay(poller.log, broker, f"{folder}/relay")


class LiveIndexer:
    """Writes row envelopes to a search service, committing a batch only once every record has been handled."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        service: Destination,
        policy: RetryPolicy = RetryPolicy(),
    ) -> None:
        self.folder = folder
        self.delivery = RetryingSender(spark, folder, "live-indexer", service, policy)
        self.unusable = DeadLetterQueue(spark, f"{folder}/unusable", "live-indexer")

    def run(
        self,
        records: DataFrame,
        options: RunOptions = RunOptions(),
        limits: Limits = Limits(),
    ) -> int:
        """Consume a stream of row topics and return the number of records read. Partitions must arrive in order."""
        return consume(
            records, self._write, self.folder, options, limits, prepare=index_writes
        )

    def _write(self, writes_df: DataFrame) -> None:
        # Send only the latest write per document in each batch, so retries cannot reorder a document's versions.
        latest_df = get_last_per_key(
            writes_df.filter(col("error").isNull()).drop("error"),
            DOCUMENT_KEY_COLUMNS,
            LOG_ORDER,
        )
        self.delivery.send(latest_df.withColumn("doc_body", col("record_value")))
        self.unusable.add(writes_df)
