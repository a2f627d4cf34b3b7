"""Deliver records to an external destination and persist each delivery result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from logloom.model import RECORD_SCHEMA
from logloom.operators.retries import RESULT_SCHEMA, Destination, RetryPolicy, send
from logloom.sources.dead_letters import DeadLetterQueue
from logloom.sources.stored import StoredTable

RECEIPT_SCHEMA = f"{RECORD_SCHEMA}, {RESULT_SCHEMA}"


class RetryingSender:
    """Sends records with retries, storing a receipt for each and adding failures to a dead-letter queue."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        destination: Destination,
        policy: RetryPolicy = RetryPolicy(),
    ) -> None:
        self.destination = destination
        self.policy = policy
        self.receipts = StoredTable(spark, f"{folder}/receipts", RECEIPT_SCHEMA)
        self.dead_letters = DeadLetterQueue(spark, f"{folder}/dead_letters", name)

    def send(self, records: DataFrame) -> None:
        """Deliver ``records``. A receipt includes the record value only if the delivery failed."""
        results_df = send(records, self.destination, self.policy)
        failed_value = when(col("error").isNotNull(), col("record_value"))
        self.receipts.append(results_df.withColumn("record_value", failed_value))
        self.dead_letters.add(self.receipts.read_last())
