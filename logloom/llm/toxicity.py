"""Toxicity scoring with averaged subword embeddings, which are robust to misspellings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, first, octet_length

from logloom.llm.frames import (
    TEXT_HASH,
    LookupTable,
    apply_text_udf,
    checkpoint_df,
    prepare_session,
    share,
    text_hash,
    sanitize_text,
    with_struct_fields,
)
from logloom.llm.sampling import stratified_sample_by_hash
from logloom.llm.subwords import (
    SubwordModel,
    SubwordConfig,
    TrainingConfig,
    fit_subword_model,
)

MIN_TOXIC_SCORE = 0.5
PASSAGE_WORDS = 512
MAX_TRAINING_TEXTS = 8_000
MAX_TRAINING_BYTES = 16 << 20

_NUM_CLASSES = 2
_TOXIC_LABEL = 1
_SCORE_SCHEMA = "toxicity double, is_toxic boolean, first_word bigint, end_word bigint"


def score_toxicity(
    docs_df: DataFrame,
    model: SubwordModel,
    min_score: float = MIN_TOXIC_SCORE,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and an ``is_toxic`` flag to each row, based on its full ``text``.

    A text gets the score of its most toxic passage, so harmless content cannot dilute abuse. Passages overlap by 50%
    and contain 1 to 1.5 times ``passage_words`` words. The most toxic passage (the first on ties) spans
    ``first_word`` (inclusive) to ``end_word`` (exclusive), as zero-based indices of words split on ASCII whitespace.

    The four output columns overwrite existing columns of the same name. A score equal to ``min_score`` is toxic.
    Null, empty and blank texts all get the model's bias-only score. No other column is read, duplicate rows are
    preserved, and empty input produces empty output. There is no shuffle, and a task's memory use scales only with
    its longest text.
    """
    if passage_words < 2:
        raise ValueError("a passage must have at least two words")
    broadcast_model = share(docs_df.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        passages = broadcast_model.value.classify(texts, passage_words)
        most_toxic = passages.likeliest(_TOXIC_LABEL)
        toxicity = passages.probabilities[most_toxic, _TOXIC_LABEL]
        span = {
            "first_word": passages.first_words[most_toxic],
            "end_word": passages.end_words[most_toxic],
        }
        return {"toxicity": toxicity, "is_toxic": toxicity >= min_score, **span}

    return with_struct_fields(
        docs_df, apply_text_udf(score_batch, _SCORE_SCHEMA, sanitize_text())
    )


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    subword_config: SubwordConfig = SubwordConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model on ``labels_df`` (``doc_id``, ``toxic`` as 0 or 1) and the texts from `sample_training_texts`.

    With no labels, the model classifies every text as non-toxic.
    """
    sample = sample_training_texts(docs_df, labels_df, max_texts, max_bytes)
    return fit_subword_model(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        _NUM_CLASSES,
        subword_config,
        training,
    )


def sample_training_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_texts`` distinct, untruncated texts totaling at most ``max_bytes``, each with a ``label``.

    Each class gets half of both limits. Sampling is hash-based and independent of row order. Null labels, IDs and
    texts are ignored. Identical texts are deduplicated into one example, which is toxic unless a majority of their
    labels are non-toxic.
    """
    prepare_session(docs_df.sparkSession)
    targets_df = (
        labels_df.groupBy("doc_id")
        .agg(avg(col("toxic").cast("double")).alias("target"))
        .dropna()
    )
    metadata_df = docs_df.select(
        "doc_id", text_hash(), octet_length("text").alias("bytes")
    ).dropna()
    labeled_df = LookupTable(targets_df, "doc_id").onto(metadata_df, TEXT_HASH)
    examples_df = checkpoint_df(
        labeled_df.groupBy(TEXT_HASH, "bytes").agg(
            (avg("target") >= 0.5).cast("int").alias("label")
        )
    )
    class_dfs = [
        examples_df.filter(col("label") == label) for label in range(_NUM_CLASSES)
    ]
    sample_df = stratified_sample_by_hash(class_dfs, TEXT_HASH, max_texts, max_bytes)
    texts_df = docs_df.select(text_hash(), sanitize_text().alias("text")).join(
        sample_df, TEXT_HASH
    )
    return (
        texts_df.groupBy(TEXT_HASH, "label")
        .agg(first("text").alias("text"))
        .toArrow()
        .sort_by(TEXT_HASH)
    )
