"""Queries on the shop's source tables, for use before they are published to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.jobs.source_catalog import SourceCatalog
from logloom.operators import source_rows
from logloom.operators.keyed import union_all
from logloom.sources.tables import SOURCE_TABLES, Tables


def profile_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table column: data type, row count, null count, distinct count, min and max."""
    tables = Tables(spark, data_dir)
    return union_all(
        source_rows.profile(name, tables.read_as_stored(name))
        for name in SOURCE_TABLES.values()
    )


def discover_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys, and score each column as a foreign key to every single-column key of the same type."""
    tables = Tables(spark, data_dir)
    return SourceCatalog(
        {name: tables.read_as_stored(name) for name in SOURCE_TABLES.values()}
    ).findings()


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order with its customer's name and flag the first five orders for the preview."""
    tables = Tables(spark, data_dir)
    return source_rows.join_orders_with_customers(
        tables.read("src_orders"), tables.read("src_customers")
    )


def derive_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a default email address from each customer's name and report collisions."""
    return source_rows.derive_default_emails(
        Tables(spark, data_dir).read("src_customers")
    )


def high_water_mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id high-water mark at each row's first poll, and flag the rows that id-based polling would miss."""
    return source_rows.detect_rows_missed_by_polling(
        source_rows.get_inserted_rows(Tables(spark, data_dir).source_tables())
    )


def key_choice_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the partition skew of orders when keyed by order id, customer id or country."""
    tables = Tables(spark, data_dir)
    return source_rows.compare_partition_keys(
        tables.read("src_orders"), tables.read("src_customers")
    )
