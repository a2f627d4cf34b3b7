"""Backfill records that are missing from a standby cluster's mirrored topics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, left, length, lit

from logloom.model import (
    CONTENT_COLUMNS,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    RECORD_SCHEMA,
)
from logloom.operators.mirroring import (
    BACKUP,
    MIRRORED_TOPICS,
    PRIMARY,
    get_original_topic_name,
)
from logloom.operators.reading import filter_by_topics
from logloom.operators.reconciling import MISSING, UNEXPECTED, reconcile
from logloom.operators.routing import SOURCE_POSITION_SCHEMA, with_source_position
from logloom.sources.log import StoredLog
from logloom.sources.stored import StoredTable

BACKFILL_SUFFIX = "-backfill"

TIME_RANGE_SCHEMA = """
    topic string, partition_no int, stretch_start timestamp_ntz, stretch_end timestamp_ntz,
    source_rows bigint, target_rows bigint
"""

_SOURCE_OFFSET_KEY = [*PARTITION_COLUMNS, "source_offset"]


class RepairReport(NamedTuple):
    """Counts of mismatched time ranges, records compared row by row, and missing and unexpected records."""

    stretches: int
    compared: int
    missing: int
    unexpected: int


class MirrorRepair:
    """Publishes records missing from a standby's mirrored topics to backfill topics, and reports unexpected records.

    The mirrored topics are not modified: appending to them would place a stale value after newer ones for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        standby: str = BACKUP,
        origin: str = PRIMARY,
    ) -> None:
        self.standby, self.origin = standby, origin
        self.backfill = StoredLog(
            spark, f"{folder}/{standby}/log", SOURCE_POSITION_SCHEMA
        )
        self._differences = StoredTable(
            spark, f"{folder}/{standby}/differences", f"verdict string, {RECORD_SCHEMA}"
        )
        self._stretches = StoredTable(
            spark, f"{folder}/{standby}/stretches", TIME_RANGE_SCHEMA
        )

    def run(
        self,
        records: DataFrame,
        remote_records: DataFrame,
        topics: Sequence[str] = MIRRORED_TOPICS,
    ) -> RepairReport:
        """Reconcile ``topics`` between the origin's ``records`` and the standby's rows in ``remote_records``.

        Backfilled records keep their partition, order and headers. Records published by an earlier run are skipped.
        """
        mirrored_df = filter_by_topics(
            remote_records, *(f"{self.origin}.{topic}" for topic in topics)
        )
        target_df = mirrored_df.filter(col("cluster_name") == self.standby).withColumn(
            "topic", get_original_topic_name(self.origin)
        )
        result = reconcile(
            filter_by_topics(records, *topics), target_df.select(*records.columns)
        )
        self._stretches.append(result.stretches)
        self._differences.append(result.differences)

        missing_df = self._differences.read_last().filter(col("verdict") == MISSING)
        backfill_df = with_source_position(missing_df).withColumn(
            "topic", concat("topic", lit(BACKFILL_SUFFIX))
        )
        pending_df = backfill_df.join(
            self.backfill.read(), _SOURCE_OFFSET_KEY, "left_anti"
        ).checkpoint()
        if not pending_df.isEmpty():
            self.backfill.publish(pending_df, ["source_offset"])
        return RepairReport(
            self.stretches().count(),
            result.compared,
            missing_df.count(),
            self.unexpected().count(),
        )

    def stretches(self) -> DataFrame:
        """Return the time ranges whose source and target digests differed in the latest run."""
        return self._stretches.read_last()

    def unexpected(self) -> DataFrame:
        """Return the standby records whose content had no match in the source in the latest run."""
        return (
            self._differences.read_last()
            .filter(col("verdict") == UNEXPECTED)
            .drop("verdict")
        )

    def read(self) -> DataFrame:
        """Return all differences from the latest run, with ``backfill_offset`` set for missing records."""
        published_df = self.backfill.read().select(
            lit(MISSING).alias("verdict"),
            left("topic", length("topic") - len(BACKFILL_SUFFIX)).alias("topic"),
            "partition_no",
            col("source_offset").alias("record_offset"),
            col("record_offset").alias("backfill_offset"),
        )
        differences_df = self._differences.read_last().join(
            published_df, ["verdict", *POSITION_COLUMNS], "left"
        )
        return differences_df.select(
            "verdict", *POSITION_COLUMNS, *CONTENT_COLUMNS, "backfill_offset"
        )
