"""Tests for language identification."""

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from logloom.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from logloom.llm.queries import document_languages
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_words, query_tables
from tests.support import create_df, collect_tuples

# Synthetic languages, each with a distinct set of consonants.
ALPHABETS = dict(
    zip("abcdefgh", ["bdg", "klm", "npr", "stv", "wxz", "бвг", "λμν", "fhj"])
)


def test_held_out_accuracy(spark, generated):
    true_labels = dict(
        query_tables(generated, "SELECT doc_id, lang FROM documents").fetchall()
    )
    rows = document_languages(spark, generated).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in true_labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_edge_case_rows(spark, odd_corpus):
    rows = document_languages(spark, odd_corpus).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    undetermined = [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"]
    assert sorted(undetermined, key=repr) == [
        (doc_id, 0.0) for doc_id in (0, 1, 10, 2, 4, None)
    ]
    assert {row.lang_pred for row in rows} <= {"und", "en", "de"}
    assert not any(row.held_out for row in rows if row.doc_id is None)


def test_empty_table(spark, empty_corpus):
    assert document_languages(spark, empty_corpus).count() == 0


def test_capped_sample_retains_rare_languages_and_mixed_text_is_ambiguous(spark):
    rows = [
        (" ".join(random_words(n, 30, letters)), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(12)
    ]
    rows += [(" ".join(random_words(n, 30, ALPHABETS["a"])), "a") for n in range(2000)]
    model = fit_language_model(
        create_df(spark, "text string, lang string", rows), max_texts=96
    )
    texts = [
        " ".join(random_words(5000, 20, letters)) for letters in ALPHABETS.values()
    ]
    docs_df = documents(spark, [*texts, f"{texts[5]} {texts[6]}"])
    *monolingual, mixed = collect_tuples(
        identify_languages(docs_df, model, min_margin=0.999_999),
        "doc_id",
        "lang_pred",
        "ambiguous",
    )
    assert monolingual == [
        (doc_id, lang, False) for doc_id, lang in enumerate(ALPHABETS)
    ]
    assert mixed[1] in "fg" and mixed[2]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], ("und", 0.0)), (["xx", None], ("xx", 1.0))]
)
def test_fewer_than_two_languages(spark, labels, expected):
    model = fit_language_model(
        create_df(
            spark, "text string, lang string", [("some words", lang) for lang in labels]
        )
    )
    assert collect_tuples(
        identify_languages(documents(spark, ["other"]), model), "lang_pred", "score"
    ) == [expected]


@pytest.mark.parametrize(("count", "errors"), [(4, 1), (6, 7), (40, 7)])
def test_decoding_corrects_bit_errors_and_breaks_ties_by_name(count, errors):
    codewords = build_codewords(count)
    model = LanguageModel(
        [], codewords, np.empty(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    flip_mask = np.random.default_rng(1).permuted(
        np.tile(np.arange(codewords.shape[1]) < errors, (count, 1)), axis=1
    )
    assert model.decode(3.0 * np.where(flip_mask, -codewords, codewords)).argmax(
        axis=1
    ).tolist() == list(range(count))
    assert model.decode(np.zeros((1, codewords.shape[1]))).argmax() == 0


def reference_probabilities(model, text):
    """Compute language probabilities from hashed byte n-gram counts, using loss-weighted decoding of each codeword."""
    normalized = re.sub(rb"[^a-z\x80-\xff]", b" ", f"   {text.lower()} ".encode())
    counts = Counter()
    for end, size in product(range(4, len(normalized) + 1), range(1, 5)):
        if normalized[end - 2 : end] != b"  ":
            counts[
                int.from_bytes(normalized[end - size : end], "little")
                * 0x9E3779B1
                % 2**32
                >> 14
            ] += 1
    logits = sum(
        math.sqrt(count / counts.total()) * model.weights[bucket]
        for bucket, count in counts.items()
    )
    likelihoods = []
    for codeword, weights in zip(model.code, model.bit_weights):
        losses = (
            weight * math.log1p(math.exp(-bit * logit))
            for bit, weight, logit in zip(codeword, weights, logits)
        )
        likelihoods.append(math.exp(-sum(losses) * len(codeword)))
    return {
        language: likelihood / sum(likelihoods)
        for language, likelihood in zip(model.languages, likelihoods)
    }


def test_predictions_match_reference(spark):
    rng = np.random.default_rng(3)
    codewords = build_codewords(4)
    weights = rng.normal(size=(1 << 18, codewords.shape[1])).astype(np.float32)
    model = LanguageModel(
        list("abcd"), codewords, weights, rng.dirichlet(np.ones(codewords.shape[1]), 4)
    )
    texts = [
        "x",
        "Two  Words, 3 signs!",
        *(" ".join(random_words(1, 30, letters)) for letters in ALPHABETS.values()),
    ]
    for row in identify_languages(documents(spark, texts), model).collect():
        expected = reference_probabilities(model, row.text)
        *_, second, best = sorted(expected, key=expected.get)
        assert (row.lang_pred, row.score) == (
            best,
            pytest.approx(expected[best], rel=1e-4),
        )
        assert row.ambiguous == (expected[best] - expected[second] < 0.5)
