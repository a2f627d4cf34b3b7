"""Readers for the input tables, stored in a directory of Parquet data with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logloom.model import RECORD_SCHEMA
from logloom.operators.reading import filter_by_topics
from logloom.session import configure
from logloom.sources.folders import BatchSize, Folder, stream_files

SCHEMAS = {
    "src_customers": """
        id bigint, name string, email string, country string, created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "src_orders": """
        id bigint, customer_id bigint, product string, amount decimal(10, 2), status string,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "order_updates": """
        update_id bigint, order_id string, customer_id string, status string, amount double, occurred_at timestamp_ntz
    """,
    "text_lines": "line_id bigint, feed string, line_text string, received_at timestamp_ntz",
    "documents": "doc_id bigint, text string",
    "topic_records": RECORD_SCHEMA,
    "remote_records": f"cluster_name string, {RECORD_SCHEMA}",
    "topic_configs": """
        topic string, partition_count int, cleanup_policy string, retention_ms bigint,
        max_message_bytes int, compression_type string
    """,
    "offset_commits": """
        commit_id bigint, group_id string, topic string, partition_no int,
        committed_offset bigint, committed_at timestamp_ntz
    """,
    "offset_syncs": """
        topic string, partition_no int, source_offset bigint, target_offset bigint, synced_at timestamp_ntz
    """,
    "producer_sends": """
        send_id bigint, run_id bigint, profile string, topic string, event_id string, value_bytes int,
        sent_at timestamp_ntz, finished_at timestamp_ntz, partition_no int, record_offset bigint, error_name string
    """,
    "consumer_attempts": """
        attempt_id bigint, group_id string, consumer_name string, topic string, partition_no int,
        record_offset bigint, processed_at timestamp_ntz, error_message string
    """,
    "index_documents": "index_name string, doc_id string, doc_body string, first_indexed_at timestamp_ntz",
}

# Maps each topic to the shop database table that feeds it.
SOURCE_TABLES = {"customers": "src_customers", "orders": "src_orders"}


class Tables:
    """Reads the tables in ``folder``. Each is a Parquet file or a directory of them, named ``<name>.parquet``."""

    def __init__(
        self, spark: SparkSession, folder: str, batch_size: BatchSize = BatchSize()
    ) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self.batch_size = batch_size

    def read(self, name: str) -> DataFrame:
        """Read a table's current contents using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, so columns added upstream are not dropped."""
        return self.spark.read.parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing rows and those of any files added later."""
        # Spark can only stream a single file if its path is a glob pattern.
        is_file = Folder(self.spark, self.folder).holds_file(f"{name}.parquet")
        path = f"{self.folder}/{{{name}.parquet}}" if is_file else self._path(name)
        return stream_files(self.spark, path, SCHEMAS[name], self.batch_size)

    def records(self, *topics: str) -> DataFrame:
        """Read the log records, optionally filtered to ``topics``."""
        return _filter_by_topics(self.read("topic_records"), topics)

    def record_stream(self, *topics: str) -> DataFrame:
        """Stream the log records, optionally filtered to ``topics``."""
        return _filter_by_topics(self.stream("topic_records"), topics)

    def lines(self, feed: str) -> DataFrame:
        """Read the text lines of one feed."""
        return self.read("text_lines").filter(col("feed") == feed)

    def source_tables(self) -> dict[str, DataFrame]:
        """Return the shop database tables, keyed by topic."""
        return {
            topic: self.read_as_stored(name) for topic, name in SOURCE_TABLES.items()
        }

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def _filter_by_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    return filter_by_topics(records, *topics) if topics else records
