"""Completeness and latency of row propagation from source tables to the log and the search indexes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from logloom.functions.times import add_seconds, seconds_between
from logloom.operators.indexing import get_index_name
from logloom.operators.keyed import distinct_records, union_all
from logloom.operators.offsets import get_offset_ranges
from logloom.operators.reading import filter_by_topics
from logloom.operators.skew import salted_join

DEADLINE_S = 60
LOG_TARGET_S = 10
INDEX_TARGET_S = 15

COMPLETE = "complete"

ROW_KEY_COLUMNS = ["source_table", "row_id"]


def count_rows_per_stage(
    tables: Mapping[str, DataFrame], records: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count source rows, log records and indexed documents per source table, and report the differences."""
    source_counts = [
        df.agg(lit(topic).alias("topic"), count("*").alias("source_rows"))
        for topic, df in tables.items()
    ]
    log_counts = get_offset_ranges(
        distinct_records(filter_by_topics(records, *tables)),
        count("*").alias("stored_records"),
    )
    index_counts = (
        _with_topic(documents, tables)
        .groupBy("topic")
        .agg(count("*").alias("documents"))
    )
    counts = union_all(
        [
            *source_counts,
            log_counts.withColumnRenamed("next_offset", "end_offset_total"),
            index_counts,
        ]
    )
    count_columns = ["source_rows", "end_offset_total", "stored_records", "documents"]
    return (
        counts.groupBy(col("topic").alias("source_table"))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumn("records_minus_documents", col("stored_records") - col("documents"))
        .withColumn("rows_minus_documents", col("source_rows") - col("documents"))
    )


def get_stage_events(
    records: DataFrame, documents: DataFrame, *topics: str
) -> DataFrame:
    """Return a ``seen_at`` event each time a row of these topics reaches the 'log' or 'index' stage. Supports streaming."""

    def to_stage_events(
        df: DataFrame, stage: str, key_column: str, timestamp_column: str
    ) -> DataFrame:
        row_id = col(key_column).try_cast("bigint")
        # The key must equal the id's string form exactly: '07' does not match row 7.
        return df.filter(row_id.cast("string") == col(key_column)).select(
            col("topic").alias("source_table"),
            row_id.alias("row_id"),
            lit(stage).alias("stage"),
            col(timestamp_column).alias("seen_at"),
        )

    log_events = to_stage_events(
        filter_by_topics(records, *topics), "log", "record_key", "record_ts"
    )
    return log_events.unionByName(
        to_stage_events(
            _with_topic(documents, topics), "index", "doc_id", "first_indexed_at"
        )
    )


def with_arrival_times(
    inserts: DataFrame, stage_events: DataFrame, deadline_s: int = DEADLINE_S
) -> DataFrame:
    """Add ``logged_at`` and ``indexed_at`` to each inserted row from its earliest stage events within the deadline."""
    is_within_deadline = col("seen_at").between(
        col("created_at"), add_seconds("created_at", deadline_s)
    )
    on_time_events = salted_join(
        stage_events.distinct().checkpoint(),
        inserts,
        ROW_KEY_COLUMNS,
        identity=["seen_at"],
    ).filter(is_within_deadline)

    def get_first_seen_at(stage: str) -> Column:
        return F.min(when(col("stage") == stage, col("seen_at")))

    is_logged = col("logged_at").isNotNull()
    is_indexed = col("indexed_at").isNotNull()
    outcome = (
        when(col("created_at").isNull(), "untimed")
        .when(is_logged & is_indexed, COMPLETE)
        .when(is_logged, "log only")
        .when(is_indexed, "index only")
        .otherwise("timed out")
    )
    return (
        union_all([inserts, on_time_events])
        .groupBy(*ROW_KEY_COLUMNS, "created_at")
        .agg(
            get_first_seen_at("log").alias("logged_at"),
            get_first_seen_at("index").alias("indexed_at"),
        )
        .withColumn("outcome", outcome)
    )


def compute_arrival_lags(arrivals: DataFrame) -> DataFrame:
    """Compute per-stage lag in seconds from `with_arrival_times` output, and flag rows that met both targets."""
    log_lag = seconds_between("created_at", "logged_at")
    index_lag = seconds_between("created_at", "indexed_at")
    is_within_target = (log_lag < LOG_TARGET_S) & (index_lag < INDEX_TARGET_S)
    return arrivals.select(
        *ROW_KEY_COLUMNS,
        log_lag.alias("log_lag_s"),
        index_lag.alias("index_lag_s"),
        "outcome",
        is_within_target.eqNullSafe(True).alias("within_target"),
    )


def _with_topic(documents: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Add each document's source ``topic``, keeping only documents in the indexes populated from ``topics``."""
    source_topic = coalesce(
        *(
            when(col("index_name") == get_index_name(lit(topic)), topic)
            for topic in topics
        )
    )
    return documents.withColumn("topic", source_topic).filter(col("topic").isNotNull())
