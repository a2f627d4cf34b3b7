"""Tests for heavy hitters and latency percentiles computed from bounded-size sketches."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, make_dt_interval, when

from logloom.jobs.rollups import SKETCH_SIZE, LatencyRollup
from logloom.operators.heavy_hitters import find_heavy_hitters, build_frequency_sketches
from logloom.plans.timing import latency_rollups_approx
from logloom.plans.timing_sql import SORTED_LATENCIES_BY_RANGE
from logloom.sources.stored import BatchId
from tests.support import at, create_df, record, run_sql, collect_tuples


@pytest.mark.parametrize("share", [Fraction(1, 3), 0.02])
def test_heavy_hitters_match_exact_counts(spark, share):
    rng = random.Random(4)
    counts = Counter()
    sizes = Counter()
    keys = [None, "", *(f"k{int(rng.paretovariate(0.4))}" for _ in range(2_000))]
    rows = [
        (topic, rng.choice(keys), rng.choice([None, "é", "x" * rng.randrange(60)]))
        for topic in "ab" * 2_000
    ]
    rows += [
        ("a", "bulky", "x" * 30_000),
        ("keyless", None, "x"),
        *(("even", key, None) for key in "xyz"),
    ]
    for topic, key, value in rows:
        counts.update([topic, (topic, key)])
        sizes.update(dict.fromkeys([topic, (topic, key)], len((value or "").encode())))
    expected = {
        (topic, key, counts[topic, key], sizes[topic, key])
        for topic, key, _ in rows
        if key is not None
        and (
            counts[topic, key] > share * counts[topic]
            or sizes[topic, key] > share * sizes[topic]
        )
    }
    records_df = create_df(
        spark,
        "topic_records",
        [record(topic, 0, 0, key, value) for topic, key, value in rows],
    )
    assert collect_tuples(
        find_heavy_hitters(records_df, share),
        "topic",
        "record_key",
        "row_count",
        "value_bytes",
    ) == sorted(expected)


def test_finds_key_just_above_threshold_in_million_rows_with_few_counters(spark):
    row_id = col("id")
    key = (
        when((row_id % 100 == 0) | (row_id == 1), "over")
        .when(row_id % 100 == 2, "level")
        .otherwise(F.hex(row_id))
    )
    records_df = (
        spark.range(0, 1_000_000, 1, 2)
        .select(lit("t"), key, lit(""))
        .toDF("topic", "record_key", "record_value")
    )
    assert collect_tuples(find_heavy_hitters(records_df, 0.01)) == [
        ("t", "over", 10_001, 0, 0.010001, None)
    ]
    assert build_frequency_sketches(records_df, counters=200).count() <= 2 * 2 * 201


def assert_within_rank_tolerance(estimate, sorted_values, quantile, tolerance=0.005):
    count = len(sorted_values)
    ranks = (
        math.floor((quantile - tolerance) * count),
        math.ceil((quantile + tolerance) * count) + 1,
    )
    low, high = (sorted_values[min(max(rank, 1), count) - 1] for rank in ranks)
    assert low <= estimate <= high


def test_latency_rollups_are_exact_or_within_rank_error_for_every_range(spark, folder):
    expected = {
        tuple(key): latencies
        for *key, latencies in run_sql(folder, SORTED_LATENCIES_BY_RANGE).fetchall()
    }
    rows = latency_rollups_approx(spark, str(folder)).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        latencies = expected[row[:3]]
        assert row[3:6] == (
            len(latencies),
            pytest.approx(np.mean(latencies)),
            latencies[-1],
        )
        assert_within_rank_tolerance(row.p50_ms, latencies, 0.5)
        assert_within_rank_tolerance(row.p99_ms, latencies, 0.99)


def test_sketch_size_is_bounded_and_incremental_updates_are_idempotent(spark, job):
    ids = np.arange(900_000)
    latencies_us = (ids * 7_919 % 900_001) ** 2 // 10**5 * (1 + ids % 3)
    sent_at = lit(at(0).isoformat()).cast("timestamp_ntz") + make_dt_interval(
        hours=col("id") % 3
    )
    latency = expr(
        "(id * 7919 % 900001) * (id * 7919 % 900001) div 100000 * (1 + id % 3) * INTERVAL 1 MICROSECOND"
    )
    columns = {
        "topic": lit("t"),
        "error_name": lit(None),
        "sent_at": sent_at,
        "finished_at": sent_at + latency,
    }
    rollup = LatencyRollup(spark, job)
    for batch_no in (0, 1, 1, 2):
        rollup.add(
            spark.range(batch_no * 300_000, (batch_no + 1) * 300_000).withColumns(
                columns
            ),
            BatchId("sends", batch_no),
        )
    assert (
        collect_tuples(
            rollup.summaries.read().select(length("sketch") < 25 * SKETCH_SIZE)
        )
        == [(True,)] * 3
    )

    quantiles = {f"p{percentile}": percentile / 100 for percentile in range(1, 100, 7)}
    (stats,) = rollup.between("t", at(3_600), at(9 * 3_600), quantiles).collect()
    sorted_latencies_ms = np.sort(latencies_us[ids % 3 > 0]) / 1000
    assert (stats.send_count, stats.mean_ms, stats.max_ms) == (
        600_000,
        pytest.approx(sorted_latencies_ms.mean()),
        sorted_latencies_ms[-1],
    )
    for name, quantile in quantiles.items():
        assert_within_rank_tolerance(
            stats[name], sorted_latencies_ms, quantile, tolerance=0.003
        )
    assert rollup.between("t", at(-3_600), at(0)).isEmpty()
    with pytest.raises(ValueError, match="on the hour"):
        rollup.between("t", at(1), at(3_600))
