"""Tests for toxicity scoring. All texts, including the insults, are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import avg, lit

from logloom.llm.arrays import splitmix64
from logloom.llm.queries import SCHEMAS, document_toxicity, read_table
from logloom.llm.subwords import SubwordModel, SubwordConfig, TrainingConfig
from logloom.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    sample_training_texts,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_doc_id,
    documents,
    random_words,
    sentence,
    write_corpus,
)
from tests.support import create_df, collect_tuples

INSULTS = ["fuzzwhacker", "jowlyhoax", "chowfex"]


def make_toxic_text(seed, insult):
    words = random_words(seed, 40)
    words.insert(random.Random(seed).randrange(40), insult)
    return " ".join(words)


TEXTS = [
    (
        make_toxic_text(doc_id, INSULTS[doc_id % 3])
        if doc_id % 4 == 0
        else sentence(doc_id)
    )
    for doc_id in range(240)
]
LABELS = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(240)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        documents(spark, TEXTS),
        create_df(spark, SCHEMAS["labels"], LABELS),
        training=TrainingConfig(200),
    )


def test_classifies_held_out_documents(spark, data_root):
    corpus_dir = data_root / "sf0.1"
    scored_df = document_toxicity(spark, corpus_dir)
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    flag_rates = dict(
        collect_tuples(held_out_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.02
    assert scored_df.count() == read_table(spark, corpus_dir, "documents").count()


def test_detects_unseen_misspellings_via_subwords(spark, model):
    misspellings = [
        "FUZZWHAKKER!",
        "fuzzwh4cker",
        "jowlyhoaxes",
        "j0wlyhoax",
        "chowfexx",
    ]
    texts = [
        *(make_toxic_text(1_000 + i, word) for i, word in enumerate(misspellings)),
        sentence(2_000),
        "",
        None,
    ]
    assert (
        collect_by_doc_id(score_toxicity(documents(spark, texts), model), "is_toxic")
        == [True] * 5 + [False] * 3
    )


def test_scores_match_reference_mean_embedding(spark):
    rng = np.random.default_rng(0)
    config = SubwordConfig(shortest=2, longest=4, bucket_bits=10, dimensions=3)
    model = SubwordModel(
        config,
        rng.normal(size=(1024, 3)).astype(np.float32),
        rng.normal(size=(3, 2)),
        np.ones(2),
    )

    def hash_ngram(ngram):
        value = np.zeros(1, np.uint64)
        for char in ngram:
            value = splitmix64(value + ord(char) + 1)
        return int(value[0])

    def reference_score(text):
        hashes = []
        for word in (
            word.lower().strip(".,;:!?\"'()[]{}")
            for word in WORD_PATTERN.findall(text or "")
        ):
            ngrams = [
                f" {word} "[start : start + size]
                for size in (2, 3, 4)
                for start in range(len(word) + 3 - size)
            ]
            hashes += [
                xxhash.xxh3_64_intdigest(word.encode()),
                *map(hash_ngram, ngrams),
            ]
        mean_embedding = model.embeddings[[value >> 54 for value in hashes]].sum(
            axis=0, dtype=float
        ) / max(len(hashes), 1)
        clean, toxic = np.exp(mean_embedding @ model.weights + model.biases)
        return toxic / (clean + toxic)

    texts = [
        text and text.replace("İ", "I")
        for text in EDGE_CASE_TEXTS
        if len(text or "") < 1_000
    ]
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, texts), model), "toxicity"
    )
    assert scores == pytest.approx(list(map(reference_score, texts)))

    def reference_passage_scores(text):
        words = WORD_PATTERN.findall(text or "")
        num_blocks = max(len(words) // 3, 2)
        boundaries = [i * len(words) // num_blocks for i in range(num_blocks + 1)]
        return {
            (start, end): reference_score(" ".join(words[start:end]))
            for start, end in zip(boundaries, boundaries[2:])
        }

    texts += [" ".join(random_words(length, length)) for length in range(1, 40)]
    rows = (
        score_toxicity(documents(spark, texts), model, passage_words=6)
        .orderBy("doc_id")
        .collect()
    )
    for row, passage_scores in zip(
        rows, map(reference_passage_scores, texts), strict=True
    ):
        assert row.toxicity == pytest.approx(max(passage_scores.values()))
        assert row.toxicity == pytest.approx(
            passage_scores[row.first_word, row.end_word]
        )


def test_detects_toxic_passage_at_any_offset_in_long_text(spark, model):
    clean_words = random_words(3_000, 50_000)
    toxic_words = " ".join(
        make_toxic_text(4_000 + i, INSULTS[i % 3]) for i in range(12)
    ).split()
    offsets = [0, 255, 31_111, len(clean_words)]
    texts = [
        " ".join([*clean_words[:offset], *toxic_words, *clean_words[offset:]])
        for offset in offsets
    ]
    docs_df = documents(spark, [*texts, " ".join(clean_words)])
    assert not any(
        collect_by_doc_id(
            score_toxicity(docs_df, model, passage_words=10**6), "is_toxic"
        )
    )
    *toxic_rows, clean_row = (
        score_toxicity(docs_df, model).drop("text").orderBy("doc_id").collect()
    )
    assert all(row.is_toxic for row in toxic_rows) and not clean_row.is_toxic
    assert all(
        row.first_word <= offset + len(toxic_words) // 2 < row.end_word
        for row, offset in zip(toxic_rows, offsets)
    )


def test_reports_first_passage_on_tie_and_overwrites_conflicting_columns(spark):
    constant_model = SubwordModel(
        SubwordConfig(bucket_bits=4),
        np.zeros((16, 8), np.float32),
        np.zeros((8, 2)),
        np.zeros(2),
    )
    docs_df = documents(spark, ["a b c d e f g h", "", None]).withColumn(
        "FIRST_WORD", lit("mine")
    )
    scored_df = score_toxicity(docs_df, constant_model, passage_words=4)
    actual = collect_tuples(
        scored_df, "doc_id", "toxicity", "is_toxic", "first_word", "end_word"
    )
    assert actual == [(0, 0.5, True, 0, 4), (1, 0.5, True, 0, 0), (2, 0.5, True, 0, 0)]


def test_scores_20_mb_texts_without_truncation(spark, model):
    clean_text = f"{sentence(1)}\n" * 80_000
    texts = [clean_text, clean_text + "chowfex " * 150_000, "ba" * 10_000_000]
    assert collect_by_doc_id(
        score_toxicity(documents(spark, texts), model), "is_toxic"
    )[:2] == [False, True]
    single_embedding, repeated_embedding = model.embed(
        pa.array([sentence(1), clean_text])
    )
    assert single_embedding == pytest.approx(repeated_embedding)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows = [
        (doc_id, text, "en", "site", len(text)) for doc_id, text in enumerate(TEXTS)
    ]
    flipped_labels = [
        (doc_id, 1, toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, _, toxic in LABELS
    ]
    original_dir = write_corpus(tmp_path / "one", documents=rows, labels=LABELS)
    flipped_dir = write_corpus(
        tmp_path / "other", documents=rows[::-1], labels=flipped_labels
    )
    assert collect_tuples(document_toxicity(spark, original_dir)) == collect_tuples(
        document_toxicity(spark, flipped_dir)
    )


def test_training_sample_is_deduplicated_and_respects_row_and_byte_limits(
    spark, without_broadcasts
):
    docs_df = documents(spark, [*TEXTS, *[TEXTS[0]] * 100, "long " * 10_000])
    labels_df = create_df(
        spark,
        SCHEMAS["labels"],
        [*LABELS, *((doc_id, 1, 1) for doc_id in range(240, 341))],
    )
    assert sample_training_texts(docs_df, labels_df, 1_000, 1 << 20).num_rows == 241
    assert (
        sorted(
            sample_training_texts(docs_df, labels_df, 20, 1 << 20)["label"].to_pylist()
        )
        == [0] * 10 + [1] * 10
    )
    assert (
        9_000
        < sum(
            map(
                len,
                sample_training_texts(docs_df, labels_df, 1_000, 10_000)[
                    "text"
                ].to_pylist(),
            )
        )
        <= 10_000
    )


def test_scores_all_edge_case_rows_and_flags_none_without_toxic_labels(
    spark, odd_corpus, empty_corpus
):
    rows = document_toxicity(spark, odd_corpus).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= row.score < 0.5 and row.predicted == 0 and row.held_out is not None
        for row in rows
    )
    assert document_toxicity(spark, empty_corpus).count() == 0
