"""Test that skew-handling operators split large groups and match their unoptimized equivalents."""

import random
from collections import Counter

import numpy
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, row_number, spark_partition_id, struct

from logloom.operators import running, words
from logloom.operators.percentiles import compute_distribution_stats
from logloom.operators.skew import (
    SLICE_COLUMN,
    RangeSlicer,
    broadcast_if_small,
    salted_join,
)
from logloom.session import settings
from tests.support import at, create_df, record, collect_tuples

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame with a hot key, a hot null key and many rare keys.

    Half of the timestamps are tied, and the offsets have large gaps.
    """
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"rare-{rng.randrange(500)}"]),
            at(rng.choice([0.000001, rng.random()])),
            i**5 * rng.choice([1, -1]),
            rng.randrange(100),
            rng.choice([None, rng.randrange(10**6)]),
        )
        for i in range(NUM_ROWS)
    ]
    return create_df(
        spark,
        "key string, time timestamp_ntz, offset bigint, weight int, value int",
        rows,
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(lopsided, keys):
    order_columns = ["time", "offset"]
    window = Window.partitionBy(*keys).orderBy(*order_columns)
    expected_df = lopsided.select(
        "*",
        row_number().over(window),
        F.sum("weight").over(window),
        F.min("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag(struct("value", "offset")).over(window),
    )
    actual_df = running.with_running_aggregates(
        lopsided,
        keys,
        order_columns,
        place=running.row_number(),
        total=running.running_sum("weight"),
        least=running.running_min("value"),
        greatest=running.running_max_before("value"),
        before=running.previous_row("value", "offset"),
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_slices_stay_small_with_hot_keys_and_tied_timestamps(lopsided):
    slice_sizes_df = (
        RangeSlicer(lopsided, ["key"], ["time", "offset"])
        .assign(lopsided)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 12


def test_slices_are_independent_of_input_partitioning(lopsided):
    repartitioned_df = lopsided.repartition(5)
    sliced_dfs = [
        RangeSlicer(df, ["key"], ["offset"]).assign(df)
        for df in (lopsided, repartitioned_df)
    ]
    assert collect_tuples(sliced_dfs[0]) == collect_tuples(sliced_dfs[1])


@pytest.fixture
def shuffle_joins_only(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_keys(
    spark, lopsided, shuffle_joins_only, how
):
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("rare-1", 3), (None, 4), ("unused", 5)],
    )
    joined_df = salted_join(lopsided, lookup_df, ["key"], ["offset"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        lopsided.join(lookup_df, "key", how)
    )
    key_partition_counts = Counter(
        collect_tuples(joined_df.select("key", spark_partition_id()))
    )
    assert max(key_partition_counts.values()) < NUM_ROWS / 4


@pytest.mark.parametrize("sampled", ["true", "key IS NULL", "false"])
def test_salted_join_result_is_independent_of_sample(
    spark, lopsided, shuffle_joins_only, sampled
):
    lookup_df = create_df(spark, "key string, label int", [("hot", 1), ("rare-1", 3)])
    joined_df = salted_join(
        lopsided,
        lookup_df,
        ["key"],
        ["offset"],
        "left",
        sample_from=lopsided.filter(sampled),
    )
    assert collect_tuples(joined_df) == collect_tuples(
        lopsided.join(lookup_df, "key", "left")
    )


def test_broadcasts_only_within_row_limit(lopsided, shuffle_joins_only):
    def get_join_plan(max_rows):
        joined_df = lopsided.join(
            broadcast_if_small(lopsided.select("key").distinct(), max_rows), "key"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "Broadcast" in get_join_plan(1000)
    assert "Broadcast" not in get_join_plan(100)


@pytest.mark.parametrize("column", ["value", "weight"])
def test_percentiles_match_numpy(lopsided, column):
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "greatest": 1.0}
    values_by_key = {}
    for key, value in collect_tuples(lopsided.dropna(subset=[column]), "key", column):
        values_by_key.setdefault(key, []).append(value)
    stats_by_key = {
        row.key: row
        for row in compute_distribution_stats(
            lopsided, ["key"], column, quantiles
        ).collect()
    }
    assert stats_by_key.keys() == values_by_key.keys()
    for key, values in values_by_key.items():
        expected = [
            len(values),
            numpy.mean(values),
            *numpy.quantile(values, list(quantiles.values())),
        ]
        assert [
            stats_by_key[key][name] for name in ("count", "mean", *quantiles)
        ] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("size", [1, 10])
def test_running_top_words_match_python_counter(spark, size):
    rng = random.Random(2)
    # The word distribution drifts, so the top-N ranking keeps changing and has ties throughout.
    sentences = [
        [f"w{int(rng.gauss(n / 25, 6))}".replace("-", "m") for _ in range(n % 7)]
        for n in range(900)
    ]
    records = [
        record("t", 0, n, None, " ".join(sentence), n // 100)
        for n, sentence in enumerate(sentences)
    ]
    records_df = create_df(spark, "topic_records", records)
    counts, expected = Counter(), []
    for sentence in sentences:
        counts.update(sentence)
        expected.append(counts.most_common(size))
    rankings = (
        words.rank_words_per_sentence(records_df, size)
        .orderBy("record_offset")
        .collect()
    )
    assert [[tuple(entry) for entry in row.leaders] for row in rankings] == expected
