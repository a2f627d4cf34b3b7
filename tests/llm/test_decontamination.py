"""Tests for benchmark decontamination, comparing greedy string tiling with a brute-force reference."""

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.decontamination import MAX_INDEX_BYTES, flag_contaminated
from logloom.llm.queries import SCHEMAS, benchmark_contamination, read_table
from logloom.llm.tiling import find_greedy_tiles
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    random_words,
    query_tables,
    sentence,
)
from tests.support import create_df, collect_tuples


def reference_tiling(item, doc, min_tile):
    item, doc, tiles = list(item), list(doc), []

    def match_length(a, b):
        size = 0
        while (
            a + size < len(item)
            and b + size < len(doc)
            and item[a + size] == doc[b + size]
        ):
            size += 1
        return size

    while matches := [
        (a, b, match_length(a, b))
        for a in range(len(item))
        for b in range(len(doc))
        if item[a] == doc[b]
    ]:
        a, b, size = max(matches, key=lambda match: match[2])
        if size < min_tile:
            break
        item[a : a + size], doc[b : b + size] = ["item mark"] * size, [
            "doc mark"
        ] * size
        tiles.append((a, b, size))
    return tiles


def tokens_and_seeds(text):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return tokens, {
        tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(item, doc, min_tile):
    assert find_greedy_tiles(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_tile
    ) == reference_tiling(item, doc, min_tile)


def test_query_matches_all_pairs_tiling(spark, generated):
    items = [
        tokens_and_seeds(text)
        for (text,) in query_tables(generated, "SELECT text FROM benchmark").fetchall()
    ]
    expected = []
    for doc_id, text in query_tables(
        generated, "SELECT doc_id, text FROM documents ORDER BY 1"
    ).fetchall():
        doc, doc_seeds = tokens_and_seeds(text)
        coverages = [
            sum(tile[2] for tile in reference_tiling(item, doc, 5)) / len(item)
            for item, item_seeds in items
            if item_seeds & doc_seeds
        ]
        flagged_coverages = [coverage for coverage in coverages if coverage >= 0.5]
        expected.append(
            (
                doc_id,
                bool(flagged_coverages),
                len(flagged_coverages),
                max(flagged_coverages, default=0.0),
            )
        )
    assert any(row[1] for row in expected)
    flagged_df = benchmark_contamination(spark, generated)
    assert (
        collect_tuples(flagged_df, "doc_id", "contaminated", "n_items", "coverage")
        == expected
    )


def test_detects_reordered_items_when_benchmark_is_too_large_to_broadcast(
    spark, without_broadcasts
):
    item = random_words(1, 24)
    first, second, third = (" ".join(item[start : start + 8]) for start in (0, 8, 16))
    texts = [
        f"{third.upper()}! {sentence(2)} ({first}) - {sentence(3)}\n{second}.",
        " ".join(item[:12]),
        " ".join(item[:11]),
        f"{first} {first} {first}",
        " and ".join(" ".join(item[start : start + 4]) for start in range(0, 24, 4)),
        f"{sentence(11, 24)} {sentence(12, 24)}",
    ]
    items = [
        (0, " ".join(item)),
        *((item_id, sentence(10 + item_id, 24)) for item_id in range(1, 4)),
    ]
    flagged_df = flag_contaminated(
        documents(spark, texts),
        create_df(spark, SCHEMAS["benchmark"], items),
        max_index_bytes=300,
    )
    rows = flagged_df.orderBy("doc_id").collect()
    assert [
        (row.item_id, row.n_items, row.coverage, len(row.tiles)) for row in rows
    ] == [
        (0, 1, 1.0, 3),
        (0, 1, 0.5, 1),
        *[(None, 0, 0.0, 0)] * 3,
        (1, 2, 1.0, 1),
    ]


def test_hash_collisions_do_not_produce_false_tiles():
    # A Thue-Morse sequence and its complement have the same polynomial hash modulo 2 ** 64.
    item = np.array([1 + i.bit_count() % 2 for i in range(2048)], np.uint64)
    tiles = find_greedy_tiles(item, 3 - item, 5)
    assert tiles and all(
        (item[a : a + size] == 3 - item[b : b + size]).all() for a, b, size in tiles
    )


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 0])
def test_handles_short_items_unsegmented_scripts_and_common_phrases(
    spark, max_index_bytes
):
    # Synthetic test data.
    question = "地球上最高的山是哪一座？它位于哪两个国家之间？"
    common_prefix = "which one of the following statements holds"
    items = [
        "Who wrote Hamlet? Shakespeare",
        question,
        *(f"{common_prefix} {sentence(n, 10)}" for n in range(40)),
    ]
    texts = [
        f"{sentence(50)} who wrote hamlet - Shakespeare!",
        "Who wrote Hamlet? Marlowe",
        f"请回答下面的问题{question}谢谢",
        f"{common_prefix} {sentence(51)}",
        f"{sentence(7, 5)} {sentence(52)} {common_prefix}",
    ]
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], enumerate(items))
    flagged_df = flag_contaminated(
        documents(spark, texts), benchmark_df, max_index_bytes=max_index_bytes
    )
    assert collect_by_doc_id(flagged_df, "item_id") == [0, None, 1, None, 9]


def test_join_matches_broadcast_index(spark, corpus):
    docs_df, benchmark_df = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    indexed_df, joined_df = (
        flag_contaminated(docs_df, benchmark_df, max_index_bytes=limit)
        for limit in (MAX_INDEX_BYTES, -1)
    )
    assert collect_tuples(joined_df, "doc_id", "n_items", "tiles") == collect_tuples(
        indexed_df, "doc_id", "n_items", "tiles"
    )


def test_edge_case_rows(spark, odd_corpus):
    rows = benchmark_contamination(spark, odd_corpus).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    flagged = [
        (row.doc_id, row.n_items, row.coverage) for row in rows if row.contaminated
    ]
    assert flagged == [(3, 1, 1.0), (13, 2, 1.0)]


def test_empty_tables(spark, empty_corpus):
    assert benchmark_contamination(spark, empty_corpus).count() == 0
    flagged_df = flag_contaminated(
        documents(spark, [sentence(1)]), create_df(spark, SCHEMAS["benchmark"], [])
    )
    assert collect_tuples(flagged_df, "contaminated") == [(False,)]
