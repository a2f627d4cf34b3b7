"""Streaming jobs that validate and enrich raw order topics into curated topics for downstream teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logloom.functions import json_values
from logloom.model import LOG_ORDER
from logloom.operators.envelopes import parse_order_rows, enrich_with_customer
from logloom.operators.routing import (
    SOURCE_POSITION_SCHEMA,
    SOURCE_ORDER,
    restore_source_position,
    with_source_position,
    route_by_key,
)
from logloom.operators.validation import check_order_events
from logloom.sources.dead_letters import DeadLetterQueue
from logloom.sources.log import StoredLog
from logloom.sources.stored import BatchId
from logloom.streaming.once import run_deduplicated_by_identity, find_unseen_records
from logloom.streaming.runner import RunOptions, run_batches

ENRICHED_ORDER_SCHEMA = """
    order_id bigint, operation string, customer_id bigint, product string, amount double, status string,
    customer_name string, country string
"""


class OrderEventCurator:
    """Publishes each valid order event exactly once, preserving its partition, and dead-letters invalid events."""

    def __init__(
        self, spark: SparkSession, folder: str, topic: str = "order-events-curated"
    ) -> None:
        self.folder = folder
        self.topic = topic
        self.curated = StoredLog(
            spark, f"{folder}/log", f"{SOURCE_POSITION_SCHEMA}, event_id string"
        )
        self.dead_letters = DeadLetterQueue(
            spark, f"{folder}/dead_letters", "order-curator"
        )

    def run(self, records: DataFrame, options: RunOptions = RunOptions()) -> None:
        """Consume a stream of order events from a single topic."""
        is_valid = col("error").isNull()
        run_deduplicated_by_identity(
            check_order_events(records),
            ["event_id"],
            self._write,
            self.folder,
            options,
            is_valid,
        )

    def _write(
        self, valid_df: DataFrame, invalid_df: DataFrame, batch: BatchId
    ) -> None:
        output_df = with_source_position(valid_df.checkpoint()).withColumn(
            "topic", lit(self.topic)
        )
        self.curated.publish(output_df, ["source_offset"], batch)
        self.dead_letters.add(invalid_df, batch)


class OrderEnricher:
    """Enriches each order envelope with the customer's name and country and publishes it keyed by order id."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        topic: str = "orders-enriched",
    ) -> None:
        self.folder = folder
        self.topic = topic
        self.output = StoredLog(spark, f"{folder}/log", SOURCE_POSITION_SCHEMA)
        self._customers = customers

    def run(self, records: DataFrame, options: RunOptions = RunOptions()) -> None:
        """Consume a stream of the orders topic."""
        run_batches(records.drop("headers"), self._write, self.folder, options)

    def read(self) -> DataFrame:
        """Return the decoded published orders, each with the partition and offset of its source envelope."""
        decoded_df = json_values.decode(
            restore_source_position(self.output.read()), ENRICHED_ORDER_SCHEMA
        )
        return decoded_df.select(
            *LOG_ORDER, *json_values.field_names(ENRICHED_ORDER_SCHEMA)
        )

    def _write(self, envelopes_df: DataFrame, batch: BatchId) -> None:
        if self.output.holds(batch):
            return
        unseen = find_unseen_records(
            self.output, envelopes_df, LOG_ORDER, stored_as=SOURCE_ORDER
        )
        enriched_df = enrich_with_customer(
            parse_order_rows(unseen.rows).checkpoint(), self._customers
        )
        records = enriched_df.select(
            lit(self.topic).alias("topic"),
            *LOG_ORDER,
            col("order_id").cast("string").alias("record_key"),
            json_values.encode(*json_values.field_names(ENRICHED_ORDER_SCHEMA)).alias(
                "record_value"
            ),
        )
        self.output.publish(
            route_by_key(with_source_position(records)).checkpoint(),
            SOURCE_ORDER,
            batch,
            unseen.marks,
        )
