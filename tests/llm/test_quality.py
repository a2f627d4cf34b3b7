"""Tests for text statistics, boosted trees, and the quality filter that combines them."""

import math
from collections import Counter

import numpy as np

from logloom.llm.quality import (
    STATISTICS,
    build_feature_matrix,
    fit_quality_model,
    score_quality,
)
from logloom.llm.queries import SCHEMAS, document_quality, read_table
from logloom.llm.queries_sql import QUALITY_STATISTICS
from logloom.llm.trees import BoostingConfig, fit_forest
from tests.llm.corpora import (
    WORD_PATTERN,
    assert_columns_match_sql,
    collect_by_doc_id,
    documents,
    sentence,
)
from tests.support import create_df, collect_tuples


def test_statistics_match_reference_sql(spark, corpus):
    scored_df = document_quality(spark, corpus)
    assert_columns_match_sql(scored_df, corpus, QUALITY_STATISTICS)
    assert all(
        row.kept == (not row.base_failed and row.quality_score >= 0.5)
        for row in scored_df.collect()
    )


def test_held_out_accuracy_with_bounded_training_sample(spark, generated):
    docs_df = read_table(spark, generated, "documents")
    labels_df = read_table(spark, generated, "labels")
    forest = fit_quality_model(
        docs_df, labels_df.filter("doc_id % 3 > 0"), max_rows=250
    )
    held_out_df = (
        score_quality(docs_df, forest)
        .join(labels_df, "doc_id")
        .filter("doc_id % 3 = 0 AND NOT base_failed")
    )
    outcomes = collect_tuples(held_out_df, "quality", "kept")
    assert np.mean([kept for quality, kept in outcomes if quality]) >= 0.98
    assert np.mean([kept for quality, kept in outcomes if not quality]) <= 0.1


def test_falls_back_to_rules_with_inclusive_thresholds_without_labels(spark):
    repeated = f"{sentence(1, 5)} {sentence(2, 20)} {sentence(1, 5)}"
    texts = [
        sentence(3, 9),
        sentence(3, 10),
        f"{repeated} {sentence(4, 19)}",
        f"{repeated} {sentence(4, 20)}",
    ]
    docs_df = documents(spark, texts)
    forest = fit_quality_model(docs_df, create_df(spark, SCHEMAS["labels"], []))
    assert collect_by_doc_id(score_quality(docs_df, forest), "kept") == [
        False,
        True,
        False,
        True,
    ]


def test_monotonic_constraints_hold_and_unconstrained_trees_fit_labels():
    features = np.random.default_rng(1).random((3000, 3))
    targets = (
        np.sin(9 * features[:, 0])
        + features[:, 0]
        + np.cos(7 * features[:, 1]) * features[:, 2]
        > features[:, 1]
    ).astype(float)
    unconstrained, constrained = (
        fit_forest(features, targets, constraints, BoostingConfig(depth=4))
        for constraints in ([0, 0, 0], [1, -1, 0])
    )

    def compute_deltas(forest, feature_index):
        sweep = [
            np.where(np.arange(3) == feature_index, value, features[:200])
            for value in np.linspace(0, 1, 40)
        ]
        return np.diff([forest.predict(batch) for batch in sweep], axis=0)

    assert np.mean((unconstrained.predict(features) > 0.5) == targets) > 0.95
    assert (
        compute_deltas(unconstrained, 0).min() < -0.1
        and compute_deltas(unconstrained, 1).max() > 0.1
    )
    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert compute_deltas(constrained, 0).max() > 0.1


def reference_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_and_scores_match_reference_counts_and_tree_traversal(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    forest = fit_quality_model(docs_df, read_table(spark, corpus, "labels"))

    def get_leaf_value(node, features):
        while forest.child[node] != node:
            node = forest.child[node] + (
                features[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    for row in score_quality(docs_df, forest).collect():
        actual_stats = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        (features,) = build_feature_matrix(
            {name: np.array([row[name]]) for name in STATISTICS}
        )
        margin = forest.bias + sum(
            get_leaf_value(root, features) for root in forest.roots
        )
        assert actual_stats == reference_statistics(row.text or "")
        assert math.isclose(row.quality_score, 1 / (1 + math.exp(-margin)))
