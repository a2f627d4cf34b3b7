"""Poll source tables for new or changed rows and publish them to the log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from logloom.functions.times import timestamp_literal
from logloom.model import DEFAULT_PARTITION_COUNT
from logloom.operators.envelopes import (
    INSERT,
    SNAPSHOT,
    UPDATE,
    envelope,
    parse_published_rows,
)
from logloom.operators.keyed import union_all
from logloom.operators.routing import route_by_key
from logloom.sources.keyed_table import KeyedTable
from logloom.sources.log import StoredLog
from logloom.sources.stored import BatchId

# Supported watermark columns and their data types.
_WATERMARK_TYPES = {"id": "bigint", "updated_at": "timestamp_ntz"}


class TablePoller:
    """Publishes each table to a topic of the same name, one envelope per row, keyed by row id.

    Each table's watermark is committed together with the records, so a poller that is stopped at any point
    restarts without losing or duplicating rows.
    """

    def __init__(
        self, log: StoredLog, partition_count: int = DEFAULT_PARTITION_COUNT
    ) -> None:
        self.log = log
        self.partition_count = partition_count

    def id_marks(self) -> dict[str, int]:
        """Return the highest published id per topic. Tables without a watermark are polled from ids above 0."""
        return self.log.marks().get("id", {})

    def time_marks(self) -> dict[str, str]:
        """Return the latest published ``updated_at`` per topic, as a string."""
        return self.log.marks().get("updated_at", {})

    def forget_marks(self) -> None:
        """Reset the watermarks so that the next poll republishes every row."""
        self.log.set_marks({"id": {}, "updated_at": {}})

    def take_over(self, records: DataFrame) -> None:
        """Resume from a poller whose watermarks were lost, rebuilding them from the ``records`` it published."""
        self.log.continue_after(records)
        published_df = parse_published_rows(records).withColumnRenamed("row_id", "id")
        _, watermarks = self._progress(published_df, ["id", "updated_at"])
        self.log.set_marks(watermarks)

    def poll_new_rows(self, tables: Mapping[str, DataFrame]) -> int:
        """Publish the rows above each table's id watermark and return the row count. Updates are not detected."""
        watermarks = self.id_marks()
        envelope_dfs = (
            _build_envelope_records(
                topic,
                table_df.filter(col("id") > watermarks.get(topic, 0)),
                table_df,
                SNAPSHOT,
            )
            for topic, table_df in tables.items()
        )
        return self._publish(union_all(envelope_dfs), ["id"])

    def poll_changed_rows(
        self, tables: Mapping[str, DataFrame], history: DataFrame | None = None
    ) -> int:
        """Publish the rows updated at or after each table's timestamp watermark and return the row count.

        The bound is inclusive because more rows may have changed at the same timestamp; keyed sinks deduplicate the
        repeated rows. A row is an 'update' if it already appears in this log or in the older ``history`` records.
        """
        watermarks = self.time_marks()
        published_ids_df = self._published_ids()
        if history is not None:
            published_ids_df = published_ids_df.unionByName(
                parse_published_rows(history).select("topic", "row_id")
            )

        def build_change_records(topic: str, table_df: DataFrame) -> DataFrame:
            changed_df = table_df.filter(
                col("updated_at")
                >= coalesce(timestamp_literal(watermarks.get(topic)), "updated_at")
            )
            ids_df = (
                published_ids_df.filter(col("topic") == topic)
                .select(col("row_id").alias("_known_id"))
                .distinct()
            )
            operation = when(col("_known_id").isNull(), INSERT).otherwise(UPDATE)
            return _build_envelope_records(
                topic,
                changed_df.join(ids_df, col("id") == col("_known_id"), "left"),
                table_df,
                operation,
            )

        return self._publish(
            union_all(
                build_change_records(topic, table_df)
                for topic, table_df in tables.items()
            ),
            ["updated_at", "id"],
        )

    def _published_ids(self) -> DataFrame:
        """Return each topic's distinct ids from an incrementally updated side table, avoiding a full log scan."""
        id_table = KeyedTable(
            self.log.spark,
            f"{self.log.path}-ids",
            "topic string, row_id bigint",
            ["row_id", "topic"],
        )
        synced_commit = id_table.last_batch("log") or 0
        latest_commit = self.log.last_commit()
        if synced_commit < latest_commit:
            new_records_df = self.log.read_after(synced_commit).withColumn(
                "row_id", col("record_key").try_cast("bigint")
            )
            id_table.upsert(new_records_df, BatchId("log", latest_commit))
        return id_table.read()

    def _publish(self, envelopes: DataFrame, order_by: list[str]) -> int:
        # Live tables keep changing, so checkpoint to derive watermarks and offsets from the same snapshot.
        polled_df = route_by_key(envelopes, self.partition_count).checkpoint()
        row_count, watermarks = self._progress(polled_df, order_by[:1])
        if row_count:
            self.log.publish(polled_df, order_by, marks=watermarks)
        return row_count

    def _progress(
        self, df: DataFrame, columns: Sequence[str]
    ) -> tuple[int, dict[str, dict[str, Any]]]:
        """Return the row count and the stored watermarks advanced to the per-topic maximum of each of ``columns``."""
        watermarks = {column: self.log.marks().get(column, {}) for column in columns}
        max_exprs = [F.max(column).alias(column) for column in columns]
        topic_stats = (
            df.groupBy("topic").agg(count("*").alias("rows"), *max_exprs).collect()
        )
        for row in topic_stats:
            for column, topic_watermarks in watermarks.items():
                if row[column] is not None:
                    max_value = (
                        row[column] if column == "id" else row[column].isoformat()
                    )
                    topic_watermarks[row.topic] = max(
                        max_value, topic_watermarks.get(row.topic, max_value)
                    )
        return sum(row.rows for row in topic_stats), watermarks


def _build_envelope_records(
    topic: str, selected_df: DataFrame, table_df: DataFrame, operation: Column | str
) -> DataFrame:
    sort_columns = [
        col(name).cast(data_type)
        for name, data_type in _WATERMARK_TYPES.items()
        if name in table_df.columns
    ]
    return selected_df.select(
        lit(topic).alias("topic"),
        col("id").cast("string").alias("record_key"),
        envelope(topic, table_df.schema, operation).alias("record_value"),
        *sort_columns,
    )
