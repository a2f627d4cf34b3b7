"""Producers that convert input rows with ids into records and publish each row exactly once, in order."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    when,
    xxhash64,
)

from logloom.functions.json_values import encode, to_json_compatible_columns
from logloom.functions.records import header_text, single_header
from logloom.model import DEFAULT_PARTITION_COUNT
from logloom.operators import events
from logloom.operators.reading import filter_by_topics
from logloom.operators.routing import (
    fan_out,
    route,
    route_by_key,
    route_by_known_keys,
    route_round_robin,
)
from logloom.operators.running import row_number, with_running_aggregates
from logloom.sources.keyed_table import KeyedTable
from logloom.sources.log import StoredLog

logger = logging.getLogger(__name__)

# Header that holds the id of each record's source row.
ROW_ID_HEADER = "row-id"

REJECTED_SCHEMA = "topic string, row_id bigint, error string, row string"


@dataclass(frozen=True)
class DeliveryReport:
    """Delivery counts and elapsed time for one producer run."""

    delivered: int
    failed: int
    elapsed_s: float

    @property
    def records_per_s(self) -> float:
        """Throughput over the whole run, in delivered rows per second."""
        return self.delivered / self.elapsed_s

    def __str__(self) -> str:
        return f"delivered {self.delivered}, failed {self.failed}, {self.records_per_s:.1f} records/s"


class Producer:
    """Publishes to one or more topics of a stored log. Every topic receives every record.

    Input row ids are expected to be mostly increasing. The highest id (the watermark) and a checksum of all ids are
    committed with the records, and later runs publish the rows above the watermark. If the checksum reveals late rows
    with lower ids, they are found by an anti-join against the log and also published, so no row is lost or duplicated.
    Rows that cannot be converted to records are written to the `rejected` table, stored alongside the log.
    """

    def __init__(
        self,
        log: StoredLog,
        *topics: str,
        partition_count: int = DEFAULT_PARTITION_COUNT,
        compression: str | None = None,
    ) -> None:
        self.log = log
        self.topics = topics
        self.partition_count = partition_count
        self.compression = compression
        self.rejected = KeyedTable(
            log.spark, f"{log.path}-rejected", REJECTED_SCHEMA, keys=["row_id", "topic"]
        )

    def send_order_events(self, updates: DataFrame) -> DeliveryReport:
        """Publish order updates as versioned events keyed by order. Updates without an order id are rejected."""
        error = when(coalesce("order_id", lit("")) == "", "missing_order_id")
        deduplicated_df = updates.dropDuplicates(["update_id"])
        return self._send(
            deduplicated_df,
            "update_id",
            lambda df: self._by_key(events.order_events(df)),
            error,
        )

    def send_customer_orders(self, updates: DataFrame) -> DeliveryReport:
        """Publish order updates keyed by customer. Updates without a customer are partitioned round-robin."""

        def build_routed_records(df: DataFrame) -> DataFrame:
            return route(
                fan_out(events.customer_orders(df), self.topics),
                ["update_id"],
                self.partition_count,
            )

        return self._send(
            updates.dropDuplicates(["update_id"]), "update_id", build_routed_records
        )

    def send_public_customers(
        self, customers: DataFrame, secret: str = ""
    ) -> DeliveryReport:
        """Publish customers keyed by id, with the name dropped and the email masked."""
        return self._send(
            customers,
            "id",
            lambda df: self._by_key(events.public_customers(df, secret)),
        )

    def send_plain_lines(self, lines: DataFrame) -> DeliveryReport:
        """Publish each line as an unkeyed record, partitioned round-robin."""

        def build_routed_records(df: DataFrame) -> DataFrame:
            records = fan_out(_lines_to_records(df), self.topics)
            return route_round_robin(
                records,
                ["line_id"],
                self.partition_count,
                self.log.published_count(self.topics[0]),
            )

        return self._send(
            lines.dropna(subset=["line_text"]), "line_id", build_routed_records
        )

    def send_keyed_lines(
        self, lines: DataFrame, separator: str = ":"
    ) -> DeliveryReport:
        """Publish ``key:value`` lines. Lines without the separator are rejected."""
        error = when(
            ~col("line_text").contains(separator).eqNullSafe(True), "missing_separator"
        )
        return self._send(
            lines,
            "line_id",
            lambda df: self._by_key(
                events.parse_keyed_lines(_lines_to_records(df), separator)
            ),
            error,
        )

    def send_sentences(self, lines: DataFrame) -> DeliveryReport:
        """Publish lines keyed ``sentence-1``, ``sentence-2`` and so on, continuing the sequence from earlier runs."""

        def build_routed_records(df: DataFrame) -> DataFrame:
            numbered_df = with_running_aggregates(
                _lines_to_records(df), [], ["line_id"], sentence_no=row_number()
            )
            sentence_number = col("sentence_no") + self.log.published_count(
                self.topics[0]
            )
            return self._by_key(
                numbered_df.withColumn(
                    "record_key", concat(lit("sentence-"), sentence_number)
                )
            )

        return self._send(
            lines.dropna(subset=["line_text"]), "line_id", build_routed_records
        )

    def send_sensor_load(self, count: int) -> DeliveryReport:
        """Publish synthetic sensor readings until the topic has received ``count`` in total."""

        def build_routed_records(df: DataFrame) -> DataFrame:
            return fan_out(
                route_by_known_keys(df, events.SENSORS, self.partition_count),
                self.topics,
            )

        return self._send(
            events.sensor_load(self.log.spark, count), "sequence", build_routed_records
        )

    def _by_key(self, records: DataFrame) -> DataFrame:
        # Offset assignment takes three passes; checkpoint so that each key is hashed only once.
        return fan_out(
            route_by_key(records, self.partition_count).checkpoint(), self.topics
        )

    def _send(
        self,
        df: DataFrame,
        id_column: str,
        build_routed_records: Callable[[DataFrame], DataFrame],
        error: Column | None = None,
    ) -> DeliveryReport:
        start_time = time.perf_counter()
        error = lit(None) if error is None else error
        watermark_key = f"{','.join(self.topics)}:{id_column}"
        watermark, stored_checksum = self.log.marks().get(watermark_key, (None, None))
        is_new = lit(True) if watermark is None else col(id_column) > watermark
        id_hash = xxhash64(id_column)
        max_id, checksum, old_rows_checksum, total_count, failed_count = df.agg(
            greatest(F.max(id_column), lit(watermark)),
            bit_xor(id_hash),
            bit_xor(when(~is_new, id_hash)),
            count_if(is_new),
            F.count(when(is_new, error)),
        ).first()
        pending_df = df.filter(is_new)
        progress = [max_id, checksum]
        if old_rows_checksum not in (None, stored_checksum):
            pending_df = pending_df.unionByName(
                self._never_handled(df.filter(~is_new), id_column)
            ).checkpoint()
            total_count, failed_count = pending_df.agg(
                F.count("*"), F.count(error)
            ).first()
        if failed_count:
            row_json = encode(*to_json_compatible_columns(df.schema))
            rejected_df = (
                pending_df.filter(error.isNotNull())
                .select(id_column, error, row_json)
                .toDF("row_id", "error", "row")
            )
            self.rejected.upsert(fan_out(rejected_df, self.topics))
        if total_count:
            records = build_routed_records(
                pending_df.filter(error.isNull())
            ).withColumn("headers", single_header(ROW_ID_HEADER, id_column))
            self.log.publish(
                records,
                [id_column],
                marks={watermark_key: progress},
                compression=self.compression,
            )
        report = DeliveryReport(
            total_count - failed_count, failed_count, time.perf_counter() - start_time
        )
        logger.info("%s: %s", ", ".join(self.topics), report)
        return report

    def _never_handled(self, df: DataFrame, id_column: str) -> DataFrame:
        published_ids_df = filter_by_topics(self.log.read(), self.topics[0]).select(
            header_text(ROW_ID_HEADER).try_cast("bigint")
        )
        rejected_ids_df = filter_by_topics(self.rejected.read(), self.topics[0]).select(
            "row_id"
        )
        return df.join(
            published_ids_df.union(rejected_ids_df).toDF(id_column),
            id_column,
            "left_anti",
        )


def _lines_to_records(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"record_value": col("line_text"), "record_ts": col("received_at")}
    )
