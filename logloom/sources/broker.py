"""Kafka source and sink built on Spark's Kafka connector (package ``spark-sql-kafka-0-10``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, nvl2, xxhash64

from logloom.model import PARTITION_COLUMNS, POSITION_COLUMNS
from logloom.operators.offsets import EARLIEST, OffsetResetStrategy
from logloom.session import get_parallelism

# Producer config that prevents acknowledged records from being lost, or reordered by client retries.
RELIABLE_PRODUCER_CONFIG = {
    "acks": "all",
    "enable.idempotence": "true",
    "retry.backoff.ms": "300",
}

DEFAULT_RECORDS_PER_BATCH = 50_000_000


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster's bootstrap servers and additional client ``settings``, such as ``security.protocol``."""

    servers: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def read_stream(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        starting_offsets: OffsetResetStrategy = EARLIEST,
        max_records_per_batch: int | None = None,
        raw: bool = False,
    ) -> DataFrame:
        """Stream ``topics`` through `from_kafka_rows`. ``starting_offsets`` applies only without a checkpoint."""
        options = {
            **self.client_options(),
            "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets,
        }
        options["maxOffsetsPerTrigger"] = str(
            max_records_per_batch or DEFAULT_RECORDS_PER_BATCH
        )
        # Split offset ranges to match the shuffle parallelism, even if the topics have few partitions.
        options["minPartitions"] = str(get_parallelism(spark))
        return from_kafka_rows(self.load(spark, options), raw)

    def write(self, records_df: DataFrame) -> None:
        """Write records to their Kafka partitions with at-least-once delivery. The broker assigns new offsets.

        Kafka only guarantees ordering per producer, so one task sends all of a key's records in a batch, in offset
        order. Records with a null key need no ordering and are distributed across tasks.
        """
        shuffle_key = nvl2("record_key", xxhash64("record_key"), col("record_offset"))
        sorted_df = records_df.repartition(
            *PARTITION_COLUMNS, shuffle_key
        ).sortWithinPartitions(*POSITION_COLUMNS)
        self.save(
            to_kafka_rows(sorted_df), self.client_options(RELIABLE_PRODUCER_CONFIG)
        )

    def load(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        """Return a streaming DataFrame with the Kafka connector's native schema."""
        return spark.readStream.load(format="kafka", includeHeaders=True, **options)

    def save(self, kafka_df: DataFrame, options: Mapping[str, str]) -> None:
        """Write rows through the Kafka connector."""
        kafka_df.write.save(format="kafka", mode="append", **options)

    def client_options(
        self, defaults: Mapping[str, str] | None = None
    ) -> dict[str, str]:
        """Return the client settings as ``kafka.``-prefixed connector options."""
        settings = {
            "bootstrap.servers": self.servers,
            **(defaults or {}),
            **self.settings,
        }
        return {f"kafka.{key}": value for key, value in settings.items()}


def from_kafka_rows(kafka_df: DataFrame, raw: bool = False) -> DataFrame:
    """Convert Kafka connector rows to the record schema, keeping keys and values binary if ``raw`` is set.

    Otherwise they are decoded as strings, with invalid UTF-8 replaced by U+FFFD rather than failing the stream.
    """

    def decode_column(name: str) -> Column:
        return col(name) if raw else make_valid_utf8(col(name).cast("string"))

    return kafka_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        decode_column("key").alias("record_key"),
        decode_column("value").alias("record_value"),
        col("timestamp").cast("timestamp_ntz").alias("record_ts"),
        "headers",
    )


def to_kafka_rows(records_df: DataFrame) -> DataFrame:
    """Convert records to the schema expected by the Kafka sink."""
    return records_df.select(
        "topic",
        col("partition_no").alias("partition"),
        col("record_key").cast("binary").alias("key"),
        col("record_value").cast("binary").alias("value"),
        "headers",
    )
