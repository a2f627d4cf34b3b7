"""Dead-letter queue for records that a job cannot process, so that they don't block the remaining records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logloom.functions.times import now
from logloom.model import POSITION_COLUMNS, RAW_RECORD_SCHEMA, RECORD_SCHEMA
from logloom.sources.keyed_table import KeyedTable
from logloom.sources.stored import BatchId

_ERROR_CONTEXT_SCHEMA = "error string, error_at timestamp_ntz, consumer_name string"


class DeadLetterQueue(KeyedTable):
    """Stores complete failed records with their error and failure time, deduplicating redeliveries per consumer."""

    def __init__(
        self, spark: SparkSession, path: str, consumer_name: str, raw: bool = False
    ) -> None:
        schema = (
            f"{RAW_RECORD_SCHEMA if raw else RECORD_SCHEMA}, {_ERROR_CONTEXT_SCHEMA}"
        )
        super().__init__(spark, path, schema, keys=[*POSITION_COLUMNS, "consumer_name"])
        self._consumer_name = consumer_name

    def add(self, validated_df: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert the records in ``validated_df`` whose ``error`` is not null."""
        self.upsert(self._letters(validated_df), batch)

    def keep_only(self, validated_df: DataFrame) -> None:
        """Overwrite the queue with the failures of a full revalidation, since earlier failures may now pass."""
        self.replace(self._letters(validated_df))

    def _letters(self, validated_df: DataFrame) -> DataFrame:
        error_context = {"error_at": now(), "consumer_name": lit(self._consumer_name)}
        return validated_df.filter(col("error").isNotNull()).withColumns(error_context)
