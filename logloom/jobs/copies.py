"""Jobs that copy a log to archive it, repartition it, or split it into valid and invalid records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, lit, when

from logloom.operators.keyed import distinct_records
from logloom.operators.routing import (
    SOURCE_POSITION_SCHEMA,
    SOURCE_ORDER,
    with_source_position,
    route,
)
from logloom.sources.dead_letters import DeadLetterQueue
from logloom.sources.log import RewrittenLog, StoredLog

NO_COMPRESSION = "none"

# Supported topic compression codecs, mapped to the extension each adds to a Parquet file name.
COMPRESSION_EXTENSIONS = {
    "gzip": ".gz",
    "snappy": ".snappy",
    "lz4": ".lz4",
    "zstd": ".zstd",
}


class Archive(StoredLog):
    """A log retained for replay, with each topic compressed using its configured codec."""

    def add(self, records: DataFrame, configs: DataFrame) -> None:
        """Store the ``records`` that are not yet archived, with one write per codec."""
        compressed_topics_df = configs.filter(
            col("compression_type").isin(*COMPRESSION_EXTENSIONS)
        )
        # Safe to collect: only topic names are fetched, from a table with one row per topic.
        topics_by_codec = dict(
            compressed_topics_df.groupBy("compression_type")
            .agg(collect_list("topic"))
            .collect()
        )
        filters_by_codec = {
            codec: col("topic").isin(topics)
            for codec, topics in topics_by_codec.items()
        }
        filters_by_codec[NO_COMPRESSION] = ~col("topic").isin(
            [name for topics in topics_by_codec.values() for name in topics]
        )
        missing_df = self.missing(records)
        for codec, topic_filter in filters_by_codec.items():
            self.store(missing_df.filter(topic_filter), compression=codec)

    def read_with_codec(self) -> DataFrame:
        """Return the archived records with a ``compression_type`` column derived from each record's file name."""
        file_name = col("_metadata.file_name")
        codecs = [
            when(file_name.contains(extension), codec)
            for codec, extension in COMPRESSION_EXTENSIONS.items()
        ]
        return self.read().withColumn(
            "compression_type", coalesce(*codecs, lit(NO_COMPRESSION))
        )


def repartition(records: DataFrame, path: str, partition_count: int) -> StoredLog:
    """Copy ``records`` into a new log, hash-partitioned by key across ``partition_count`` partitions.

    Adding partitions to a topic leaves each key's existing records in their old partition. The copy co-locates them
    in source order and stores each record's source position. Reruns append only the records not yet copied.
    """
    target_log = StoredLog(records.sparkSession, path, SOURCE_POSITION_SCHEMA)
    pending_df = with_source_position(distinct_records(records))
    if target_log.last_commit():
        pending_df = pending_df.join(
            target_log.read(), ["topic", *SOURCE_ORDER], "left_anti"
        ).checkpoint()
    target_log.publish(route(pending_df, SOURCE_ORDER, partition_count), SOURCE_ORDER)
    return target_log


class DeadLetterRouter:
    """Routes records to an accepted log or a dead-letter queue, so invalid records do not block valid ones."""

    def __init__(self, spark: SparkSession, folder: str, consumer_name: str) -> None:
        self.accepted = RewrittenLog(spark, f"{folder}/accepted")
        self.dead_letters = DeadLetterQueue(
            spark, f"{folder}/dead_letters", consumer_name
        )
        self.recovered = StoredLog(spark, f"{folder}/recovered")

    def sort(
        self, records: DataFrame, validate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Store each record once: as a dead letter if ``validate`` sets its ``error``, otherwise as accepted.

        Both tables then reflect only this validation, so a rule change can move a record in either direction.
        """
        validated_df = validate(distinct_records(records)).checkpoint()
        self.dead_letters.keep_only(validated_df)
        self.accepted.store(validated_df.filter(col("error").isNull()))

    def redrive(self, validate: Callable[[DataFrame], DataFrame]) -> None:
        """Retry unresolved dead letters with a corrected ``validate``, and store those that pass in `recovered`."""
        retried_df = validate(
            self.recovered.missing(self.dead_letters.read().drop("error"))
        )
        self.recovered.store(retried_df.filter(col("error").isNull()))
