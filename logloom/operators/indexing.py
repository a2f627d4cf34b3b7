"""Model search indexes as keyed tables: map records to document upserts and detect drift from the source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, struct, when

from logloom.functions import json_values
from logloom.functions.records import non_empty_key
from logloom.model import (
    CUSTOMER_FIELDS,
    LOG_ORDER,
    ORDER_FIELDS,
    POSITION_COLUMNS,
    ROW_ENVELOPE_SCHEMA,
    ROW_TIMESTAMP_FIELDS,
)
from logloom.operators.keyed import distinct_records, get_last_record_per_key, union_all
from logloom.operators.running import row_number, with_running_aggregates
from logloom.operators.skew import broadcast_if_small
from logloom.operators.validation import UNDECODABLE

DOCUMENT_KEY_COLUMNS = ["index_name", "doc_id"]

NO_DOCUMENT_ID = "missing_document_id"


def get_index_name(topic: Column) -> Column:
    """Return the name of the target index for a row topic."""
    return concat(topic, lit("-index"))


def index_writes(records: DataFrame) -> DataFrame:
    """Add each envelope's target index and document id, and an ``error`` if it cannot be indexed.

    The document id is the record key, falling back to the row id. A stable id makes writes idempotent: a redelivered
    record overwrites its document instead of creating a duplicate.
    """
    doc_id = coalesce(
        non_empty_key(), json_values.field("data.id", "bigint").cast("string")
    )
    return json_values.parse(records).select(
        *records.columns,
        get_index_name(col("topic")).alias("index_name"),
        doc_id.alias("doc_id"),
        when(~json_values.readable(), UNDECODABLE)
        .when(doc_id.isNull(), NO_DOCUMENT_ID)
        .alias("error"),
    )


def get_accepted_documents(writes: DataFrame) -> DataFrame:
    """Return the error-free rows of `index_writes` as documents, with their log positions."""
    return writes.filter(col("error").isNull()).select(
        *DOCUMENT_KEY_COLUMNS, col("record_value").alias("doc_body"), *LOG_ORDER
    )


def rebuild_documents(records: DataFrame) -> DataFrame:
    """Replay ``records`` into empty indexes and return the final documents, each with its count of ``writes``."""
    documents = get_accepted_documents(index_writes(records)).checkpoint()
    return get_last_record_per_key(documents, DOCUMENT_KEY_COLUMNS).withColumnRenamed(
        "records", "writes"
    )


def classify_writes(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Label each record 'created', 'updated' or 'rejected', as if upserted into ``documents`` in log order."""
    writes = distinct_records(
        index_writes(records).select(*POSITION_COLUMNS, *DOCUMENT_KEY_COLUMNS, "error")
    ).checkpoint()
    rejected = writes.filter(col("error").isNotNull()).withColumn(
        "outcome", lit("rejected")
    )
    # Existing documents have a null log position, so they sort as the first write for their id.
    history = union_all(
        [writes.filter(col("error").isNull()), documents.select(*DOCUMENT_KEY_COLUMNS)]
    )
    applied = (
        with_running_aggregates(
            history, DOCUMENT_KEY_COLUMNS, LOG_ORDER, write_no=row_number()
        )
        .filter(col("record_offset").isNotNull())
        .withColumn(
            "outcome", when(col("write_no") == 1, "created").otherwise("updated")
        )
    )
    return union_all([applied, rejected]).select(
        *POSITION_COLUMNS, *DOCUMENT_KEY_COLUMNS, "outcome"
    )


def find_documents_with_failures(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the document keys of keyed ``records`` with at least one failed attempt. May contain duplicates."""
    failed_positions = broadcast_if_small(
        attempts.filter(col("error_message").isNotNull())
        .select(*POSITION_COLUMNS)
        .distinct()
    )
    key_columns = get_index_name(col("topic")).alias(
        "index_name"
    ), non_empty_key().alias("doc_id")
    return (
        records.join(failed_positions, POSITION_COLUMNS, "semi")
        .select(*key_columns)
        .dropna()
    )


def decode_documents(documents: DataFrame) -> DataFrame:
    """Decode each document's envelope into the source table columns."""
    decoded = json_values.decode(documents, ROW_ENVELOPE_SCHEMA, "doc_body")
    source_table = col("table").alias("source_table")
    return decoded.select(
        *DOCUMENT_KEY_COLUMNS,
        source_table,
        "operation",
        *CUSTOMER_FIELDS,
        *ORDER_FIELDS,
        *ROW_TIMESTAMP_FIELDS,
    )


def detect_index_drift(
    tables: Mapping[str, DataFrame], documents: DataFrame
) -> DataFrame:
    """Compare source tables with their indexes and label each id 'current', 'stale', 'missing' or 'orphan'.

    Indexes drift because polling by id captures neither updates nor deletes.
    """
    return union_all(
        _detect_table_drift(get_index_name(lit(topic)), table_df, documents)
        for topic, table_df in tables.items()
    )


def _detect_table_drift(
    index_name: Column, table_df: DataFrame, documents: DataFrame
) -> DataFrame:
    field_types = {
        field.name: json_values.json_read_type(field.dataType)
        for field in table_df.drop("id").schema
    }
    row_struct = struct(
        *(
            col(name).cast(data_type).alias(name)
            for name, data_type in field_types.items()
        )
    )
    doc_struct = struct(
        *(
            json_values.field(f"data.{name}", data_type).alias(name)
            for name, data_type in field_types.items()
        )
    )
    source = table_df.select(
        col("id").cast("string").alias("doc_id"), row_struct.alias("row")
    )
    indexed = json_values.parse(
        documents.filter(col("index_name") == index_name), "doc_body"
    )
    joined = source.join(
        indexed.select("doc_id", doc_struct.alias("doc")), "doc_id", "full"
    )

    mismatches = [
        when(~col("row")[name].eqNullSafe(col("doc")[name]), name)
        for name in field_types
    ]
    differing_fields = when(
        col("row").isNotNull() & col("doc").isNotNull(), concat_ws(",", *mismatches)
    )
    drift_status = (
        when(col("doc").isNull(), "missing")
        .when(col("row").isNull(), "orphan")
        .when(differing_fields == "", "current")
        .otherwise("stale")
    )
    return joined.select(index_name, "doc_id", drift_status, differing_fields).toDF(
        *DOCUMENT_KEY_COLUMNS, "verdict", "differing_fields"
    )
