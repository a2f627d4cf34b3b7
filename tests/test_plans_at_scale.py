"""Test physical plan properties and session settings that results on small datasets cannot reveal."""

import re
from urllib.parse import urlparse

import pytest

from logloom.plans.catalog import QUERIES
from logloom.session import (
    SHUFFLE_PARTITIONS,
    configure,
    settings,
    get_parallelism,
    new_work_folder,
)
from logloom.sources.tables import Tables
from logloom.streaming.consumers import subscribe
from tests.support import create_df, record, collect_tuples


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def full_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "consumer_lag",
        "delivery_guarantee_audit",
        "end_to_end_latency_approx",
        "flow_status_dashboard",
        "heartbeat_staleness",
        "key_skew",
        "partition_log_state",
        "plan_offset_reset",
        "retention_loss_risk",
        "trace_records_by_header",
    ],
)
def test_reports_prune_unused_record_value_column(spark, generated, full_plans, name):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_executed_plan(QUERIES[name](spark, str(generated)))
    )
    assert any("record_offset" in schema for schema in read_schemas)
    assert not any("record_value" in schema for schema in read_schemas)


def test_topic_partition_and_offset_filters_are_pushed_down(
    spark, generated, full_plans
):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)",
        get_executed_plan(QUERIES["read_assigned_partitions"](spark, str(generated))),
    )
    assert "EqualTo(topic,order-events)" in pushed_filters
    assert "In(partition_no, [0,2])" in pushed_filters
    assert "GreaterThanOrEqual(record_offset,500)" in pushed_filters


def test_token_counts_use_hash_aggregation(spark, generated):
    plan_above_explode = get_executed_plan(
        QUERIES["top_words"](spark, str(generated))
    ).rpartition("Generate posexplode")[0]
    assert re.findall(r"\w+Aggregate", plan_above_explode)[-2:] == ["HashAggregate"] * 2


def test_deduplicating_events_shuffles_values_once(spark, generated):
    result_df = QUERIES["dedupe_events"](spark, str(generated))
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert len(exchange_inputs) == 2 and "value" not in exchange_inputs[0]


def test_key_skew_scans_the_log_once(spark, generated):
    result_df = QUERIES["key_skew"](spark, str(generated))
    result_df.collect()
    assert (
        get_executed_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


def test_streaming_a_partitioned_log_preserves_partition_columns(spark, tmp_path):
    records_df = create_df(
        spark, "topic_records", [record("a", 0, 1), record("b", 2, 3)]
    )
    records_df.write.parquet(
        str(tmp_path / "topic_records.parquet"), partitionBy=["topic", "partition_no"]
    )
    consumed_df = subscribe(
        Tables(spark, str(tmp_path)).record_stream(), str(tmp_path / "job"), ["b"]
    )
    assert collect_tuples(consumed_df, "topic", "partition_no", "record_offset") == [
        ("b", 2, 3)
    ]


def test_work_and_checkpoint_dirs_are_under_the_shared_dir(spark):
    checkpoint_dir = configure(spark).sparkContext.getCheckpointDir()
    shared_dir = urlparse(spark.conf.get("spark.checkpoint.dir", checkpoint_dir)).path
    assert all(
        urlparse(directory).path.startswith(shared_dir)
        for directory in (checkpoint_dir, new_work_folder(spark, "job"))
    )
    assert configure(spark).sparkContext.getCheckpointDir() == checkpoint_dir


def test_parallelism_uses_spark_default_unless_shuffle_partitions_is_set(spark):
    with settings(spark, {SHUFFLE_PARTITIONS: "5"}):
        assert get_parallelism(spark) == 5
        spark.conf.unset(SHUFFLE_PARTITIONS)
        assert get_parallelism(spark) == spark.sparkContext.defaultParallelism
