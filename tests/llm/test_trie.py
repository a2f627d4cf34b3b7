"""Tests for the conversation prefix trie. All turns are synthetic."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, floor, length, lit

from logloom.llm.digests import ordered_sha256_by_key
from logloom.llm.queries import SCHEMAS, read_table, shared_openings, trie_report
from logloom.llm.trie import build_trie
from tests.llm.plain_conversations import (
    in_order,
    reference_trie_report,
    random_turns,
    sha256,
)
from tests.support import create_df, collect_tuples


def expected(rows, empty_conv_ids=()):
    conversations = {
        conv_id: [row[1:] for row in turns] for conv_id, turns in in_order(rows).items()
    }
    return reference_trie_report(dict.fromkeys(empty_conv_ids, []) | conversations)


def test_query_matches_reference_trie(spark, corpus):
    rows = collect_tuples(
        read_table(spark, corpus, "conversations"), "conv_id", "turn", "role", "text"
    )
    assert Counter(collect_tuples(shared_openings(spark, corpus))) == expected(rows)


@pytest.mark.parametrize("band_height", [3, 16])
def test_deep_branching_trie_is_independent_of_band_height(
    spark, without_broadcasts, band_height
):
    fork_turn_pairs = product(range(30), range(33))
    forked_rows = [
        (100 + fork, turn, "user", "same" if turn < fork else f"own {fork}")
        for fork, turn in fork_turn_pairs
    ]
    duplicate_rows = [
        (conv_id << 15, turn, "user", "same")
        for conv_id in range(1, 60)
        for turn in range(9)
    ]
    rows = [
        *random_turns(4, conversations=80, longest=6),
        *forked_rows,
        *duplicate_rows,
    ]
    conv_ids_df = create_df(spark, "conv_id bigint", [(-1,), (-1,), (-2,), (100,)])
    trie = build_trie(
        create_df(spark, SCHEMAS["conversations"], rows),
        conv_ids_df,
        band_height=band_height,
    )
    assert Counter(collect_tuples(trie_report(trie))) == expected(rows, [-1, -2])


def test_handles_skewed_conversation_lengths(spark):
    turn = col("id") % 20_000
    turns_df = spark.range(25_000).select(
        floor(col("id") / 20_000).alias("conv_id"), turn.alias("turn")
    )
    nodes_df = build_trie(
        turns_df.withColumns({"role": lit("user"), "text": lit("é")}), band_height=32
    ).nodes
    actual = collect_tuples(nodes_df, "depth", "n_convs", "n_leaves", "saved_tokens")
    saved_tokens = [2 * max(5_001 - max(depth, 1), 0) for depth in range(20_001)]
    assert actual == [
        (depth, 1 + (depth <= 5_000), 1, saved_tokens[depth]) for depth in range(20_001)
    ]


def test_distinguishes_long_texts_by_last_character_and_uses_custom_token_counts(spark):
    prefix = "word " * 4_000_000
    rows = [
        (1, 0, "user", f"{prefix}a"),
        (2, 0, "user", f"{prefix}a"),
        (3, 0, "user", f"{prefix}b"),
        (4, 0, "use", "r"),
    ]
    trie = build_trie(
        create_df(spark, SCHEMAS["conversations"], [*rows, (5, 0, "user", "")]),
        tokens=length("role"),
    )
    actual = collect_tuples(trie.nodes, "depth", "conv_id", "saved_tokens")
    assert actual == [(0, 1, 4), (1, 1, 4), (1, 3, 0), (1, 4, 0), (1, 5, 0)]
    assert len({node for (node,) in collect_tuples(trie.ends, "node")}) == 4


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    assert (
        collect_tuples(
            build_trie(create_df(spark, SCHEMAS["conversations"], rows)).nodes,
            "n_convs",
        )
        == [(2,)] * 3
    )


def test_ordered_digest_spans_multiple_batches(spark):
    chunks_df = spark.range(30_000).select(
        (col("id") % 2).alias("key"), "id", col("id").cast("string").alias("piece")
    )
    concatenated = [";".join(map(str, range(key, 30_000, 2))) for key in range(2)]
    assert collect_tuples(
        ordered_sha256_by_key(chunks_df, "key", "id", "piece", ";")
    ) == list(enumerate(map(sha256, concatenated)))
