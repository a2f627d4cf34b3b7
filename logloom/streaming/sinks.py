"""Sinks that upsert the latest record per key into a stored table.

Rows are versioned by log position, so duplicates, redelivery and arrival order do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logloom.model import LOG_ORDER
from logloom.operators.envelopes import parse_row_changes
from logloom.operators.indexing import (
    DOCUMENT_KEY_COLUMNS,
    get_accepted_documents,
    index_writes,
)
from logloom.operators.validation import order_states
from logloom.sources.dead_letters import DeadLetterQueue
from logloom.sources.keyed_table import KeyedTable
from logloom.streaming.limits import Limits, consume
from logloom.streaming.runner import RunOptions, run_batches

INDEX_SCHEMA = "index_name string, doc_id string, doc_body string, partition_no int, record_offset bigint"

ORDER_STATE_SCHEMA = """
    sink_key string, partition_no int, record_offset bigint, event_id string, event_type string,
    order_id string, customer_id string, status string, amount double
"""

REPLICA_SCHEMA = """
    id bigint, customer_id bigint, product string, amount double, status string,
    created_at timestamp_ntz, updated_at timestamp_ntz, deleted boolean, partition_no int, record_offset bigint
"""


class IndexSink:
    """Upserts row envelopes into one search index per topic."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.indexes = KeyedTable(
            spark,
            f"{folder}/indexes",
            INDEX_SCHEMA,
            DOCUMENT_KEY_COLUMNS,
            LOG_ORDER,
            ["index_name"],
        )
        self.dead_letters = DeadLetterQueue(
            spark, f"{folder}/dead_letters", "index-sink"
        )

    def start_from(self, documents: DataFrame) -> None:
        """Seed the indexes with ``documents``, which any log record supersedes. No-op if the indexes already exist."""
        if not self.indexes.exists():
            self.indexes.upsert(
                documents.withColumns(dict.fromkeys(LOG_ORDER, lit(None).cast("int")))
            )

    def run(
        self,
        records: DataFrame,
        options: RunOptions = RunOptions(),
        limits: Limits = Limits(),
    ) -> int:
        """Consume a stream of row topics and return the number of records read."""
        return consume(
            records, self._write, self.folder, options, limits, prepare=index_writes
        )

    def _write(self, writes_df: DataFrame) -> None:
        self.indexes.upsert(get_accepted_documents(writes_df))
        self.dead_letters.add(writes_df)


class OrderStateSink:
    """Stores the latest event for each order. Each consumer group has its own checkpoint and table."""

    def __init__(
        self, spark: SparkSession, folder: str, group_id: str = "order-sink"
    ) -> None:
        self.folder = f"{folder}/{group_id}"
        self.orders = KeyedTable(
            spark, f"{self.folder}/orders", ORDER_STATE_SCHEMA, ["sink_key"], LOG_ORDER
        )
        self.dead_letters = DeadLetterQueue(
            spark, f"{self.folder}/dead_letters", group_id
        )

    def run(
        self,
        records: DataFrame,
        options: RunOptions = RunOptions(),
        limits: Limits = Limits(),
    ) -> int:
        """Consume a stream of order events from a single topic and return the number of records read."""
        return consume(
            records, self._write, self.folder, options, limits, prepare=order_states
        )

    def _write(self, states_df: DataFrame) -> None:
        self.orders.upsert(states_df.filter(col("error").isNull()))
        self.dead_letters.add(states_df)


class OrdersReplica:
    """A typed replica of the orders table, maintained from its CDC envelopes (inserts, updates and deletes)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        # Keep deleted rows as tombstones so that an older, late-arriving change cannot restore them.
        self._changes = KeyedTable(
            spark, f"{folder}/replica", REPLICA_SCHEMA, ["id"], LOG_ORDER
        )

    def run(self, records: DataFrame, options: RunOptions = RunOptions()) -> None:
        """Consume a stream of the orders topic."""
        run_batches(
            parse_row_changes(records), self._changes.upsert, self.folder, options
        )

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self._changes.read().filter(~col("deleted")).drop("deleted", *LOG_ORDER)
