"""Tests for the corpus pipeline, both per stage and end to end."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from logloom.llm import near_duplicates, neighbourhoods
from logloom.llm.bpe import decode_tokens
from logloom.llm.queries import SCHEMAS, load_tokenizer, read_table
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    random_words,
    sentence,
    write_corpus,
)
from tests.llm.test_near_duplicates import (
    generate_near_duplicates,
    compute_exact_clusters,
)
from tests.support import create_df, collect_tuples

# IDs of the edge-case documents that each stage should drop.
EXPECTED_DROPPED = {
    "quality_rules": [0, 1, 2, 3, 4, 5, 6, 8, 9, None],
    "line_dedup": [],
    "near_dedup": [1, 2, 50, 50, None],
    "decontamination": [3, 13],
    "bpe": [],
}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = [sentence(seed, 100) for seed in range(12)]
    low_quality_texts = [" | ".join(random_words(seed, 100)) for seed in range(20, 30)]
    footer = sentence(40, 30)
    other_texts = [
        clean_texts[0],
        f"{clean_texts[1]} and more",
        f"{sentence(41, 70)} {BENCHMARK_ITEM}",
        footer,
    ]
    texts = [
        *(f"{text}\n{footer}" for text in clean_texts),
        *low_quality_texts,
        *other_texts,
    ]
    write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", f"site{doc_id}", len(text))
            for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, int(doc_id < 12), 0) for doc_id in range(2, 20)],
        benchmark=[(0, BENCHMARK_ITEM)],
    )
    decoded_df = decode_tokens(
        corpus_pipeline.run(spark, str(tmp_path)), load_tokenizer()
    )
    assert collect_tuples(decoded_df, "doc_id", "decoded_text", "is_lossless") == [
        (*pair, True) for pair in enumerate(clean_texts)
    ]


def test_deduplication_across_sources_keeps_one_intact_document(spark):
    # Synthetic data. The near-duplicates differ by one word in a paragraph that makes up most of the article.
    lead_words = random_words(50, 200)
    body = f"{sentence(51)}\n{sentence(52)}"
    footer = sentence(53, 12)
    article = f"{' '.join(lead_words)}\n{body}"
    variants = [
        f"{' '.join([*lead_words[:i], 'changed', *lead_words[i + 1 :]])}\n{body}"
        for i in range(0, 200, 20)
    ]
    unrelated = [sentence(seed, 100) for seed in range(12)]
    texts = [f"{text}\n{footer}" for text in [*[article] * 15, *variants, *unrelated]]
    rows = [
        (doc_id, text, "en", f"site{doc_id % 15}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, create_df(spark, SCHEMAS["documents"], rows), ""
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each_class(spark, stripped_df, "")
    assert dict(collect_tuples(deduplicated_df, "doc_id", "text")) == {
        0: article,
        **dict(enumerate(unrelated, 25)),
    }


def test_removes_near_duplicates_across_many_neighbourhoods(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "band_keys",
        lambda shingles, *_: np.zeros((len(shingles.bounds) - 1, 1), np.int64),
    )
    monkeypatch.setattr(neighbourhoods, "NEIGHBOURHOOD_BYTES", 1 << 13)
    texts = [
        text for seed in range(0, 80, 2) for text in generate_near_duplicates(seed, 8)
    ]
    deduplicated_df = corpus_pipeline.keep_one_of_each_class(
        spark, documents(spark, texts), ""
    )
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (root, texts[root]) for root in sorted(set(compute_exact_clusters(texts)))
    ]


def test_keeps_distinct_short_texts_that_share_long_boilerplate(spark):
    menu = "\n".join(sentence(100 + i, 12) for i in range(40))
    bodies = [*map(sentence, range(20))]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, documents(spark, [f"{menu}\n{text}" for text in bodies]), ""
    )
    assert (
        collect_by_doc_id(
            corpus_pipeline.keep_one_of_each_class(spark, stripped_df, ""), "text"
        )
        == bodies
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, odd_corpus, name, stage):
    result_df = stage(
        spark, read_table(spark, odd_corpus, "documents"), str(odd_corpus)
    )
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    ) - Counter(EXPECTED_DROPPED[name])
    if name == "bpe":
        assert all(row.is_lossless for row in rows)
    else:
        assert result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        changed_rows = [row for row in rows if tuple(row) not in EDGE_CASE_DOCUMENTS]
        assert len(changed_rows) == (10 if name == "line_dedup" else 0)
        assert all(row.n_chars == len(row.text) for row in changed_rows)


def test_pipeline_handles_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, str(empty_corpus)).count() == 0
