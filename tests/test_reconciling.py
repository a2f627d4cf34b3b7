"""Test hash tree reconciliation of a mirror against its source, and the backfill that repairs the mirror."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from logloom.jobs.backfill import MirrorRepair
from logloom.model import POSITION_COLUMNS
from logloom.operators.reconciling import reconcile
from tests.support import at, create_df, record, collect_tuples


def reference_differences(source, target):
    def index_by_position(rows):
        content_columns = ("partition_no", "record_key", "record_value", "record_ts")
        by_position = {
            (row["partition_no"], row["record_offset"]): tuple(
                map(row.get, content_columns)
            )
            for row in rows
        }
        return dict(sorted(by_position.items()))

    source, target = index_by_position(source), index_by_position(target)
    differences = [
        ("unexpected", *position)
        for position, content in target.items()
        if content not in source.values()
    ]
    target_counts = Counter(target.values())
    for position, content in source.items():
        target_counts[content] -= 1
        differences += [("missing", *position)] * (target_counts[content] < 0)
    return sorted(differences)


@pytest.mark.parametrize("rows_per_leaf", [1, 16])
def test_differences_match_reference_implementation(spark, rows_per_leaf):
    rng = random.Random(6)
    texts = [None, "", "a", "-", "1:a"]
    times = [-2e9, 0, 0.000001, 0.01, 5, 900, 1e6]
    source = [
        record("t", n % 2, n - 99, *rng.choices(texts, k=2), rng.choice(times))
        for n in range(400)
    ]
    extra_records = [
        record("t", 1, 0, *rng.choices(texts, k=2), rng.choice([*times, 7]))
        for _ in range(20)
    ]
    target = [
        {**row, "record_offset": n}
        for n, row in enumerate(rng.choices(source, k=500) + extra_records)
    ]
    # In an otherwise empty time range, the source has a record at two offsets and the target has it twice at one.
    source += [
        record("t", 0, offset, "k", "v", 5e6) for offset in (1_000, 1_001)
    ] + rng.choices(source, k=50)
    target += [record("t", 0, 2_000, "k", "v", 5e6)] * 2 + rng.choices(target, k=50)
    result = reconcile(
        create_df(spark, "topic_records", source),
        create_df(spark, "topic_records", target),
        rows_per_leaf,
    )
    assert collect_tuples(
        result.differences, "verdict", "partition_no", "record_offset"
    ) == reference_differences(source, target)


def test_compares_only_records_in_mismatched_time_ranges(spark):
    timestamp = lit(at(0).isoformat()).cast("timestamp_ntz") + expr(
        "id * INTERVAL 50 MILLISECOND"
    )
    columns = (
        lit("t"),
        (col("id") % 3).cast("int"),
        expr("id div 3"),
        lit("hot"),
        F.hex("id"),
        timestamp,
    )
    column_names = (
        "topic",
        "partition_no",
        "record_offset",
        "record_key",
        "record_value",
        "record_ts",
    )
    source_df = spark.range(300_000).select(*columns).toDF(*column_names)
    shifted_df = source_df.withColumn("record_offset", col("record_offset") + 17)
    assert reconcile(source_df, shifted_df).compared == 0

    corrupted_df = shifted_df.filter("record_value != 'ABC'").replace(
        "FFFF", "changed", "record_value"
    )
    result = reconcile(source_df, corrupted_df)
    expected = [("missing", "ABC"), ("missing", "FFFF"), ("unexpected", "changed")]
    assert (
        collect_tuples(result.differences, "verdict", "record_value") == expected
        and result.compared <= 8
    )
    first, second = sorted(
        result.stretches.collect(), key=lambda row: row.stretch_start
    )
    assert (
        first.stretch_start <= at(0xABC / 20) < first.stretch_end
        and first.source_rows == first.target_rows + 1
    )
    assert second.stretch_start <= at(0xFFFF / 20) < second.stretch_end


def test_repair_preserves_headers_and_is_idempotent(spark, job):
    source = [
        record("t", 2, offset, "k", str(offset), offset, [("trace", b"\xff")])
        for offset in range(4)
    ]
    mirrored = [("east", 1, "1"), ("east", 9, "stray"), ("west", 0, "0")]
    remote = [
        {**record("primary.t", 2, n, "k", value, n), "cluster_name": cluster}
        for cluster, n, value in mirrored
    ]
    repair = MirrorRepair(spark, job, standby="east")

    def run_repair(records):
        report = repair.run(
            create_df(spark, "topic_records", records),
            create_df(spark, "remote_records", remote),
            ["t"],
        )
        return report.missing, report.unexpected, repair.backfill.last_commit()

    assert [run_repair(source[:3]), run_repair(source[:3]), run_repair(source)] == [
        (2, 1, 1),
        (2, 1, 1),
        (3, 1, 2),
    ]
    published = collect_tuples(
        repair.backfill.read(), *POSITION_COLUMNS, "record_value", "headers.value"
    )
    assert published == [
        ("t-backfill", 2, offset, value, [b"\xff"])
        for offset, value in enumerate("023")
    ]
    assert collect_tuples(repair.unexpected(), "record_offset", "record_value") == [
        (9, "stray")
    ]
