"""Tests comparing the distributed n-gram backoff automaton with an in-memory reference model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from logloom.llm.automaton import END, NGramAutomaton, Smoothing, extract_ngrams
from logloom.llm.likelihood import (
    MAX_REQUESTS_PER_BLOCK,
    ORDER,
    ShardRouting,
    score_texts,
)
from logloom.llm.queries import document_likelihoods
from tests.llm.corpora import WORD_PATTERN, documents, query_tables
from tests.support import collect_tuples


def reference_scores(rows, order):
    """Map each (id, text, is_train) row to (id, n_tokens, n_known, train_tokens, unigram score, n-gram score)."""
    token_lists = [
        [None, *WORD_PATTERN.findall((text or "").encode().lower().decode()), None]
        for _, text, _ in rows
    ]
    doc_ngrams = [
        [tuple(tokens[max(end - order, 0) : end]) for end in range(2, len(tokens) + 1)]
        for tokens in token_lists
    ]
    counts = Counter(
        ngram[start:]
        for ngrams, row in zip(doc_ngrams, rows)
        if row[2]
        for ngram in ngrams
        for start in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    train_tokens = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (
                train_tokens + 0.1 * (len(unigram_counts) + 1)
            )
        prior_mass = Smoothing.prior * max(counts[ngram[:-1]], 1) ** Smoothing.growth
        return (counts[ngram] + prior_mass * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior_mass
        )

    def log_likelihood(ngrams, max_order):
        return sum(math.log10(probability(ngram[-max_order:])) for ngram in ngrams)

    known_counts = [
        sum(counts[ngram[-1:]] > 0 for ngram in ngrams) for ngrams in doc_ngrams
    ]
    return [
        (
            row[0],
            len(ngrams),
            n,
            train_tokens,
            log_likelihood(ngrams, 1),
            log_likelihood(ngrams, order),
        )
        for row, ngrams, n in zip(rows, doc_ngrams, known_counts)
    ]


def assert_scores_close(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (repr(row[:4]), row[4]))
        for rows in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], rtol=1e-9, atol=1e-9
    )


def test_query_matches_reference_model(spark, corpus):
    docs = query_tables(corpus, "SELECT doc_id, text FROM documents").fetchall()
    rows = [
        (n, text, n is None or zlib.crc32(str(n).encode()) % 10 != 0)
        for n, text in docs
    ]
    actual = document_likelihoods(spark, corpus).collect()
    assert_scores_close(
        [(row.doc_id, *row[2:7]) for row in actual], reference_scores(rows, ORDER)
    )
    assert Counter(row[:2] for row in actual) == Counter(
        (n, not is_train) for n, _, is_train in rows
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_with_many_blocks_and_shards(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("aAbcde", k=rng.choice([0, 1, 2, 9, 150])))
        for _ in range(40)
    ]
    texts += ["z a", "", "", ""]
    scored_df = score_texts(
        documents(spark, texts),
        col("doc_id") % 4 > 0,
        order,
        block_bytes=2048,
        shard_tokens=40,
    )
    actual = collect_tuples(scored_df.drop("learned_from", "perplexity"))
    assert_scores_close(
        actual,
        reference_scores([(n, text, n % 4 > 0) for n, text in enumerate(texts)], order),
    )


@pytest.mark.parametrize(
    "max_requests",
    [MAX_REQUESTS_PER_BLOCK, 2],
    ids=["asked directly", "through relays"],
)
def test_ngrams_do_not_collide_when_word_ids_come_from_many_shards(spark, max_requests):
    rng = random.Random(3)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.3))}" for _ in range(120))
        for _ in range(60)
    ]
    size_limits = {
        "block_bytes": 8192,
        "shard_tokens": 300,
        "max_requests": max_requests,
    }
    scored_df = score_texts(
        documents(spark, texts), col("doc_id") % 4 > 0, 3, **size_limits
    )
    actual = collect_tuples(scored_df.drop("learned_from", "perplexity"))
    assert_scores_close(
        actual,
        reference_scores([(n, text, n % 4 > 0) for n, text in enumerate(texts)], 3),
    )


@pytest.mark.parametrize(
    "shards", [1, MAX_REQUESTS_PER_BLOCK, MAX_REQUESTS_PER_BLOCK + 1, 25_000_000]
)
def test_routing_limits_request_fan_out_per_block_and_relay(shards):
    routing = ShardRouting.to(shards, MAX_REQUESTS_PER_BLOCK)
    assert (
        max(routing) <= MAX_REQUESTS_PER_BLOCK
        and shards <= routing.shards < shards + routing.shards_per_range
    )


def test_block_shuffle_is_reused_across_reads(spark):
    scored_df = score_texts(documents(spark, ["a b c", "b c d"]), order=3)
    scored_df.collect()
    final_plan = (
        scored_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        sum(
            "Scan ExistingRDD" in line and "stream#" in line
            for line in final_plan.splitlines()
        )
        == 1
    )


def test_training_word_order_scores_higher_than_shuffled_order(spark):
    docs_df = documents(
        spark, ["the cat sat down", "down sat cat the", *["the cat sat down"] * 5]
    )
    (_, ordered_score), (_, shuffled_score), *_ = collect_tuples(
        score_texts(docs_df, col("doc_id") > 1), "doc_id", "score"
    )
    assert ordered_score > shuffled_score + 1


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_texts(documents(spark, ["a b"]), lit(None).cast("boolean"))
    assert collect_tuples(scored_df) == [(0, False, 3, 0, 0, 0.0, 0.0, 1.0)]


def test_conditional_probabilities_sum_to_one():
    train_tokens = [END, 1, 2, 3, END, 1, 2, 1, 2, END]
    unknown_id = 4
    probe_tokens = [
        token for word_id in range(unknown_id + 1) for token in (1, 2, word_id, END)
    ]
    stream = np.array(train_tokens + probe_tokens, np.int32)
    train_mask = (np.arange(len(stream)) > 0) & (
        np.arange(len(stream)) < len(train_tokens)
    )
    ngram_levels = list(
        extract_ngrams(
            stream, np.arange(unknown_id + 1, dtype=np.uint64), train_mask, 3
        )
    )
    automaton = NGramAutomaton(
        ngram_levels,
        [level.counts for level in ngram_levels],
        len(train_tokens) - 1,
        4,
        Smoothing(),
    )
    assert (
        10 ** automaton.traverse(stream)[len(train_tokens) + 2 :: 4]
    ).sum() == pytest.approx(1)
