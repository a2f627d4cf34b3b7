"""Tests that each operator processes a 20 MB text without truncation. All texts and the email address are synthetic."""

import hashlib
import math
import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from logloom.llm import queries
from logloom.llm.copies import remove_boilerplate_around_copies
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    collect_by_doc_id,
    random_words,
    sentence,
    write_corpus,
)
from tests.support import collect_tuples

FOOTER = "All rights reserved. Released under the MIT License. Write to ann@example.com"
SHORT_TEXTS = [f"{sentence(1)}\n{FOOTER}", f"{sentence(2)}\n{FOOTER}"]


@pytest.fixture(scope="module")
def long_text():
    """Return a 20 MB text with everything the operators should detect in its last two lines."""
    rng = random.Random(0)
    vocabulary = ["".join(random_words(seed, 4)) for seed in range(300)]
    text = "\n".join(
        [
            *(" ".join(rng.choices(vocabulary, k=20)) for _ in range(50_000)),
            BENCHMARK_ITEM,
            FOOTER,
        ]
    )
    assert len(text) > 20_000_000
    return text


def write_text_corpus(folder, texts, **tables):
    rows = [
        (doc_id, text, "en", f"site{doc_id}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    return write_corpus(folder, documents=rows, **tables)


@pytest.fixture(scope="module")
def long_corpus(spark, tmp_path_factory, long_text):
    return write_text_corpus(
        tmp_path_factory.mktemp("long"),
        [long_text, *SHORT_TEXTS],
        benchmark=[(0, BENCHMARK_ITEM)],
    )


def get_long_text_row(df, *columns):
    return collect_tuples(df.filter("doc_id = 0"), *columns)[0]


def test_removes_trailing_boilerplate(spark, long_corpus, long_text):
    cleaned_df = queries.texts_without_boilerplate(spark, long_corpus)
    copy_aware_df = remove_boilerplate_around_copies(
        queries.read_table(spark, long_corpus, "documents")
    )
    expected = hashlib.sha256(
        long_text.removesuffix(f"\n{FOOTER}").encode()
    ).hexdigest()
    for df in cleaned_df, copy_aware_df:
        assert get_long_text_row(
            df.selectExpr("doc_id", "sha2(text, 256) AS digest"), "digest"
        ) == (expected,)


def test_language_detection_uses_full_text(spark, tmp_path, long_text):
    foreign_texts = [
        " ".join(random_words(seed, 200, letters="cfhjqvwxz")) for seed in range(20)
    ]
    samples = [
        *((sentence(seed, 200), "en") for seed in range(20)),
        *((text, "xx") for text in foreign_texts),
    ]
    rows = [(doc_id, *sample, "site", 1) for doc_id, sample in enumerate(samples, 1)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(0, " ".join([*foreign_texts, long_text]), None, "site", 1), *rows],
    )
    assert get_long_text_row(
        queries.document_languages(spark, corpus_dir), "lang_pred"
    ) == ("en",)


def test_clusters_near_duplicate_but_not_prefix(spark, tmp_path, long_text):
    corpus_dir = write_text_corpus(
        tmp_path, [long_text, f"{long_text} and more", long_text[:1_000_000]]
    )
    assert collect_by_doc_id(
        queries.near_duplicate_classes(spark, corpus_dir), "class_id"
    ) == [0, 0, 2]


def test_detects_benchmark_item_at_end_of_text(spark, long_corpus):
    assert collect_by_doc_id(
        queries.benchmark_contamination(spark, long_corpus), "contaminated"
    ) == [True, False, False]


def test_quality_statistics_count_all_words(spark, long_corpus, long_text):
    words = long_text.split()
    actual = get_long_text_row(
        queries.document_quality(spark, long_corpus),
        "n_words",
        "word_chars",
        "base_failed",
    )
    assert actual == (len(words), sum(map(len, words)), False)


def test_likelihood_scores_all_tokens(spark, long_corpus, long_text):
    scored_rows = sorted(queries.document_likelihoods(spark, long_corpus).collect())
    tokens = [[*text.lower().split(), None] for text in (long_text, *SHORT_TEXTS)]
    counts = Counter(
        token
        for doc_tokens, row in zip(tokens, scored_rows)
        if not row.held_out
        for token in doc_tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    assert (
        scored_rows[0].n_tokens == len(tokens[0])
        and -math.inf < scored_rows[0].score < 0
    )
    assert scored_rows[0].base_score == pytest.approx(
        sum(math.log10((counts[token] + 0.1) / total) for token in tokens[0])
    )


def test_token_ids_match_tokenizers_library(spark, long_corpus, long_text):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    # Encoding line by line uses far less memory and is safe because no token spans a single line break.
    encodings = tokenizer.encode_batch_fast(
        long_text.splitlines(keepends=True), add_special_tokens=False
    )
    ids = ",".join(",".join(map(str, encoding.ids)) for encoding in encodings)
    expected = tuple(
        hashlib.sha256(text.encode()).hexdigest() for text in (ids, long_text)
    )
    assert (
        get_long_text_row(
            queries.token_digests(spark, long_corpus), "ids_sha256", "decoded_sha256"
        )
        == expected
    )


def test_long_url_path_is_not_truncated(spark, tmp_path, long_text):
    urls = [f"http://a.org/{long_text}", "http://a.net/fr/page", "http://a.com/page"]
    verdicts_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=list(enumerate(urls)))
    )
    actual = collect_tuples(
        verdicts_df.selectExpr(
            "page_id", "length(path)", "rule", "verdict IN ('allow', 'block')"
        )
    )
    assert actual == [
        (0, len(long_text) + 1, None, True),
        (1, 8, "net/fr/", True),
        (2, 5, "com/", True),
    ]


def test_detects_license_at_end_of_text(spark, long_corpus, long_text):
    first_word = len(long_text.split()) - len(FOOTER.split())
    actual = get_long_text_row(
        queries.document_licenses(spark, long_corpus), "first_word", "labels"
    )
    assert actual == (first_word, "mit,reserved")


def test_detects_email_at_end_of_text(spark, long_corpus, long_text):
    span = f"email:{long_text.index('ann@')}:{len(long_text)}"
    assert get_long_text_row(
        queries.personal_data_spans(spark, long_corpus), "spans"
    ) == (span,)
