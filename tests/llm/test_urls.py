"""Tests for URL rules and the log-likelihood ratio of two character-level Markov models. All hosts are synthetic."""

import math
import pickle
import random
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, md5, when

from logloom.llm.queries import URL_RULES, url_verdicts
from logloom.llm.queries_sql import URL_RULE_MATCHES
from logloom.llm.urls import (
    ALLOW,
    BLOCK,
    MarkovModel,
    UrlRule,
    fit_url_model,
    classify_urls,
    extract_url_ngrams,
)
from tests.llm.corpora import assert_columns_match_sql
from tests.support import create_df, collect_tuples

WORDS = {
    ALLOW: ["library", "science", "history", "journal", "museum", "garden"],
    BLOCK: ["casino", "pills", "winxx", "bet777", "free", "jackpot"],
}


def generate_labeled_urls(seed, count, noise_rate=0.0):
    rng = random.Random(seed)
    for _ in range(count):
        label, flipped_label = rng.sample([ALLOW, BLOCK], 2)
        url = "https://{}-{}.example/{}/".format(*rng.choices(WORDS[label], k=3)) + str(
            rng.randrange(10**6)
        )
        yield url, flipped_label if rng.random() < noise_rate else label


def test_matching_rules_take_precedence_over_model(spark, corpus):
    classified_df = url_verdicts(spark, corpus)
    verdict_by_rule = {str(rule): rule.verdict for rule in URL_RULES}
    assert_columns_match_sql(classified_df, corpus, URL_RULE_MATCHES)
    for row in classified_df.collect():
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.block_probability >= 0.9 else ALLOW
        )


@pytest.mark.parametrize("max_grams", [300, 100_000])
def test_classifies_held_out_urls_with_probabilities_calibrated_to_label_noise(
    spark, max_grams
):
    model = fit_url_model(
        create_df(
            spark, "url string, verdict string", generate_labeled_urls(1, 4000, 0.1)
        ),
        max_grams=max_grams,
    )
    rows = classify_urls(
        create_df(spark, "url string, truth string", generate_labeled_urls(2, 300)),
        [],
        model,
        0.5,
    ).collect()
    assert np.mean([row.verdict == row.truth for row in rows]) >= 0.9
    assert (
        0.7
        < np.mean([row.block_probability for row in rows if row.truth == BLOCK])
        < 0.95
    )


def test_retains_rare_host_contexts_among_many_frequent_ngrams(spark):
    rng = random.Random(3)
    paths = [
        "".join(rng.choices("abcdefghijklmnopqrstuvw0123456789", k=1000))
        for _ in range(250)
    ]
    common_rows = [
        (f"x://{n}.example/{path}", BLOCK) for path in paths for n in range(20)
    ]
    rare_rows = [(f"x://zyzzyq.example/{n}", BLOCK) for n in range(8)]
    model = fit_url_model(
        create_df(spark, "url string, verdict string", common_rows + rare_rows)
    )
    ngrams, _ = extract_url_ngrams(pa.array(["zyzzyq"]), model.max_context)
    assert np.exp(model.rejected.log_probabilities(ngrams))[5] > 0.9


def test_majority_class_does_not_exhaust_minority_class_ngram_budget(spark):
    rare_urls = [f"x://qqzz.test/{n}" for n in range(10)]
    rows = [
        *((url, ALLOW) for url, _ in generate_labeled_urls(1, 2000)),
        *((url, BLOCK) for url in rare_urls),
    ]
    labeled_df = create_df(spark, "url string, verdict string", rows)
    full_model = fit_url_model(labeled_df)
    pruned_model = fit_url_model(labeled_df, max_grams=300)
    ngrams, _ = extract_url_ngrams(pa.array(rare_urls), full_model.max_context)
    assert pruned_model.rejected.log_probabilities(ngrams) == pytest.approx(
        full_model.rejected.log_probabilities(ngrams)
    )


def test_single_class_model_blocks_nothing_and_first_rule_wins_ties(spark):
    labeled_df = create_df(
        spark,
        "url string, verdict string",
        [(f"x://{n}.example/", BLOCK) for n in range(30)],
    )
    classified_df = classify_urls(
        labeled_df,
        [UrlRule(BLOCK, "1.example"), UrlRule(ALLOW, "1.example")],
        fit_url_model(labeled_df),
    )
    outcomes = set(
        collect_tuples(classified_df, "rule", "verdict", "block_probability")
    )
    assert outcomes == {("1.example/", BLOCK, 0.5), (None, ALLOW, 0.5)}


@pytest.mark.parametrize("min_count", [1, 3])
def test_conditional_probabilities_sum_to_one_regardless_of_pruning(min_count):
    observed_ngrams = np.concatenate(
        extract_url_ngrams(pa.array(["abab", "abc", "b", "abd", ""]), 2)[0]
    )
    ngrams, counts = np.unique(observed_ngrams[observed_ngrams > 0], return_counts=True)
    model = MarkovModel(ngrams[counts >= min_count], counts[counts >= min_count])
    for context in (b"ab", b"zb", b"zz"):
        ngrams_by_length = [
            int.from_bytes(b"\1" + context[2 - size :]) << 8 | np.arange(256)
            for size in range(3)
        ]
        assert np.exp(model.log_probabilities(ngrams_by_length)).sum() == pytest.approx(
            1
        )


def reference_log_likelihood(training_urls, url, max_context):
    """Return the mean log-likelihood per byte with Witten-Bell interpolation, using 0xFF as the URL boundary marker."""

    def iter_transitions(text):
        data = b"\xff" + text.encode().lower() + b"\xff"
        for pos in range(1, len(data)):
            yield [
                data[pos - size : pos] for size in range(min(pos, max_context) + 1)
            ], data[pos]

    counts_by_context = defaultdict(Counter)
    log_likelihood = 0.0
    for contexts, symbol in chain.from_iterable(map(iter_transitions, training_urls)):
        for context in contexts:
            counts_by_context[context][symbol] += 1
    for contexts, symbol in iter_transitions(url):
        probability = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url.encode()) + 1)


def test_log_ratio_matches_reference_markov_models(spark):
    rows = set(generate_labeled_urls(5, 200))
    urls = [
        "",
        "HTTPS://Free-museum.example/é",
        *(url for url, _ in generate_labeled_urls(6, 5)),
    ]
    model = fit_url_model(
        create_df(spark, "url string, verdict string", rows), max_context=3
    )
    allowed_urls, blocked_urls = (
        [url for url, verdict in rows if verdict == label] for label in (ALLOW, BLOCK)
    )
    expected = [
        reference_log_likelihood(blocked_urls, url, 3)
        - reference_log_likelihood(allowed_urls, url, 3)
        for url in urls
    ]
    assert model.score(pa.array(urls))["log_ratio"] == pytest.approx(expected)


def test_model_size_is_bounded_by_max_urls(spark):
    def get_model_size(count):
        url = concat(
            lit("https://"), md5(col("id").cast("string")), lit(".example/")
        ).alias("url")
        labeled_df = spark.range(count).select(
            url, when(col("id") % 2 == 0, ALLOW).otherwise(BLOCK).alias("verdict")
        )
        return len(pickle.dumps(fit_url_model(labeled_df, max_urls=1_000)))

    assert get_model_size(20_000) == pytest.approx(get_model_size(1_000), rel=0.02)
