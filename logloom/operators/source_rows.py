"""Analyze source tables before publishing: profiling, previews, partition key selection and rows missed by polling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_format,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from logloom.functions.emails import default_email
from logloom.functions.records import key_partition
from logloom.functions.times import MICROSECOND_FORMAT, ceil_time
from logloom.model import DEFAULT_PARTITION_COUNT
from logloom.operators.keyed import union_all
from logloom.operators.running import running_max_before, with_running_aggregates
from logloom.operators.skew import salted_join

POLL_INTERVAL_S = 5
PREVIEW_ROWS = 5

PARTITION_KEY_CANDIDATES = ["order_id", "customer_id", "country"]


def profile(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's data type, null count, exact distinct count, minimum and maximum."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
            _cast_to_string(F.min(field.name), field.dataType).alias("min_value"),
            _cast_to_string(F.max(field.name), field.dataType).alias("max_value"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    stats_df = df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
    unpivoted_df = df.select(
        posexplode(array(*(col(column).cast("string") for column in df.columns)))
    )
    distinct_counts_df = unpivoted_df.groupBy(
        (col("pos") + 1).alias("column_position")
    ).agg(count_distinct("col").alias("distinct"))
    return stats_df.join(distinct_counts_df, "column_position", "left").select(
        lit(table_name).alias("table_name"),
        "column_name",
        "column_position",
        "data_type",
        "row_count",
        "null_count",
        zeroifnull("distinct").alias("distinct_count"),
        "min_value",
        "max_value",
    )


def sample_rows(df: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` rows, ordered by id so that the sample is deterministic."""
    return df.orderBy("id").limit(count)


def join_orders_with_customers(
    orders: DataFrame, customers: DataFrame, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Inner-join orders to customer names and flag the lowest order ids as ``in_preview``."""
    customer_names_df = customers.select(
        col("id").alias("customer_id"), col("name").alias("customer_name")
    )
    joined_df = salted_join(
        orders.withColumnRenamed("id", "order_id"),
        customer_names_df,
        ["customer_id"],
        identity=["order_id"],
    )
    max_preview_id = (
        joined_df.orderBy("order_id")
        .limit(preview_rows)
        .agg(F.max("order_id"))
        .scalar()
    )
    in_preview = (col("order_id") <= max_preview_id).alias("in_preview")
    return joined_df.select(
        "order_id",
        "customer_name",
        "product",
        "amount",
        "status",
        "created_at",
        in_preview,
    )


def derive_default_emails(customers: DataFrame) -> DataFrame:
    """Return each customer's default email address and the number of customers that would share it."""
    emails_df = customers.select(
        col("id").alias("customer_id"), default_email("name").alias("derived_email")
    )
    email_counts_df = emails_df.groupBy("derived_email").agg(
        F.count("*").alias("shared_by")
    )
    joined_df = salted_join(
        emails_df, email_counts_df, ["derived_email"], identity=["customer_id"]
    )
    return joined_df.select("customer_id", "derived_email", "shared_by")


def get_inserted_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``source_table``, ``row_id`` and ``created_at`` of every row in ``tables``."""
    columns = [
        col("id").cast("bigint").alias("row_id"),
        col("created_at").cast("timestamp_ntz"),
    ]
    return union_all(
        df.select(lit(table_name).alias("source_table"), *columns)
        for table_name, df in tables.items()
    )


def detect_rows_missed_by_polling(
    inserts: DataFrame, interval_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Return each row's first eligible poll, the id high-water mark before that poll, and whether it is skipped.

    ``inserts`` is the output of `get_inserted_rows`. Ids are allocated before transactions commit, so a row that
    becomes visible after a higher id has been polled falls below the high-water mark and is never published.
    """
    poll_keys = ["source_table", "poll_at"]
    inserts_with_poll_df = inserts.filter(col("created_at").isNotNull()).withColumn(
        "poll_at", ceil_time("created_at", interval_s)
    )
    polls_df = inserts_with_poll_df.groupBy(*poll_keys).agg(
        F.max("row_id").alias("highest_id")
    )
    high_water_marks_df = with_running_aggregates(
        polls_df, ["source_table"], ["poll_at"], mark=running_max_before("highest_id")
    )
    high_water_mark = greatest("mark", lit(0))
    return salted_join(
        inserts_with_poll_df, high_water_marks_df, poll_keys, identity=["row_id"]
    ).select(
        "source_table",
        "row_id",
        "poll_at",
        high_water_mark.alias("mark_before"),
        (col("row_id") <= high_water_mark).alias("skipped"),
    )


def compare_partition_keys(
    orders: DataFrame,
    customers: DataFrame,
    partition_count: int = DEFAULT_PARTITION_COUNT,
) -> DataFrame:
    """Compare how each of `PARTITION_KEY_CANDIDATES` would distribute known customers' orders across partitions."""
    # Pre-aggregate to a few rows per customer so that a customer with many orders cannot skew the join.
    order_counts_df = (
        orders.withColumn(
            "by_order", key_partition(col("id").cast("string"), partition_count)
        )
        .groupBy("customer_id", "by_order")
        .agg(F.count("*").alias("orders"))
        .join(
            customers.select(col("id").alias("customer_id"), "country"), "customer_id"
        )
    )
    candidate_keys = map_from_arrays(
        lit(PARTITION_KEY_CANDIDATES),
        array(lit(None), col("customer_id").cast("string"), "country"),
    )
    routed_df = order_counts_df.select(
        "by_order", "orders", explode(candidate_keys).alias("key_choice", "key")
    ).withColumn(
        "partition_no", coalesce(key_partition("key", partition_count), "by_order")
    )
    all_partitions_df = orders.sparkSession.range(
        partition_count, numPartitions=1
    ).select(
        explode(lit(PARTITION_KEY_CANDIDATES)).alias("key_choice"),
        col("id").cast("int").alias("partition_no"),
    )
    record_count = zeroifnull(F.sum("orders"))
    distinct_keys = when(col("key_choice") == "order_id", record_count).otherwise(
        count_distinct("key")
    )
    total_orders = F.sum("record_count").over(Window.partitionBy("key_choice"))
    return (
        union_all([routed_df, all_partitions_df])
        .groupBy("key_choice", "partition_no")
        .agg(record_count.alias("record_count"), distinct_keys.alias("distinct_keys"))
        .withColumn("record_share", try_divide("record_count", total_orders))
    )


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return date_format(value, MICROSECOND_FORMAT)
    return value.cast("string")
