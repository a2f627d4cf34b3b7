"""Storage for search index documents, optimized for lookup by ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logloom.functions.planning import create_local_df
from logloom.operators.indexing import DOCUMENT_KEY_COLUMNS
from logloom.sources.bucketed import BucketedTable
from logloom.sources.tables import SCHEMAS


class DocumentStore(BucketedTable):
    """Stores documents for any number of indexes. `upsert` creates or replaces documents; IDs must match exactly."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, SCHEMAS["index_documents"], DOCUMENT_KEY_COLUMNS)
        self._spark = spark

    def fetch(self, index_name: str, ids: str | Sequence[str] | DataFrame) -> DataFrame:
        """Look up one ID, a list of IDs, or a DataFrame with a ``doc_id`` column. See `answer` for the result."""
        if not isinstance(ids, DataFrame):
            ids = create_local_df(
                self._spark,
                zip([ids] if isinstance(ids, str) else ids),
                "doc_id string",
            )
        return self.answer(
            ids.select(
                lit(index_name).alias("index_name"), col("doc_id").cast("string")
            )
        )

    def contains(self, index_name: str, doc_id: str) -> bool:
        """Return whether the index contains the document, without reading its body."""
        return self.fetch(index_name, doc_id).select("found").first()[0]

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return each distinct (``index_name``, ``doc_id``) with a ``found`` flag and the matching document, if any.

        An unknown or null index name or ID is reported as not found.
        """
        keys_df = requests_df.select(*DOCUMENT_KEY_COLUMNS).distinct().checkpoint()
        hits_df = self.lookup(keys_df).withColumn("found", lit(True))
        result_df = keys_df.join(hits_df, DOCUMENT_KEY_COLUMNS, "left").fillna(
            False, ["found"]
        )
        return result_df.select(
            *DOCUMENT_KEY_COLUMNS, "found", "doc_body", "first_indexed_at"
        )
