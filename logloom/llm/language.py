"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a binary codeword, and one logistic classifier per bit is trained on hashed byte n-grams.
The predicted language is the one whose codeword is nearest to the classifier outputs, which tolerates a few bit errors.
Decoding uses the loss-weighted distance of Escalera, Pujol and Radeva (2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from logloom.llm.arrays import (
    to_list_array,
    segment_indices,
    run_bounds,
    sigmoid,
    segment_sums,
    to_bytes,
)
from logloom.llm.frames import (
    apply_text_udf,
    prepare_session,
    share,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_TRAINING_TEXTS = 4_000
MIN_MARGIN = 0.5

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_EXCERPT_LENGTHS = (12, 40)
_EPOCHS = 2
_LEARNING_RATE = 0.5
_MAX_LANGUAGES_FOR_EXHAUSTIVE_CODE = 6
_RANDOM_CODE_TRIALS = 100
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class SparseFeatures(NamedTuple):
    """One L2-normalized sparse vector per text, in CSR layout."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets and values of one text."""
        row_slice = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.buckets[row_slice], self.values[row_slice]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the features by ``weights``, returning one row of logits per text."""
        logits = np.zeros((len(self.bounds) - 1, weights.shape[1]))
        for text_idx in range(len(logits)):
            buckets, values = self.of(text_idx)
            logits[text_idx] = values @ weights.take(buckets, axis=0)
        return logits


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC classifier. ``code`` and ``bit_weights`` have one row per language; ``weights`` has one column per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Return each language's probability, which decreases with its codeword's weighted logistic loss."""
        distances = np.logaddexp(0, -logits) @ (self.bit_weights * (self.code > 0)).T
        distances += np.logaddexp(0, logits) @ (self.bit_weights * (self.code < 0)).T
        odds = np.exp(
            (distances.min(axis=1, keepdims=True) - distances) * self.code.shape[1]
        )
        return (odds / odds.sum(axis=1, keepdims=True)).round(12)

    def predict(self, texts: pa.Array, min_margin: float) -> dict[str, np.ndarray]:
        """Compute the prediction columns that `identify_languages` adds."""
        probabilities = np.zeros((len(texts), len(self.languages) + 2))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            probabilities[:, 2:] = (
                self.decode(extract_ngram_features(texts).times(self.weights))
                * has_letter[:, None]
            )
        second_score, best_score = np.sort(probabilities, axis=1)[:, -2:].T
        labels = np.array([UNDETERMINED, UNDETERMINED, *self.languages], object)
        return {
            "lang_pred": labels[probabilities.argmax(axis=1)],
            "score": best_score,
            "ambiguous": best_score - second_score < min_margin,
        }


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of every row of ``docs_df`` from its full ``text``, using no other columns.

    Adds ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, which is true if the margin over the runner-up is
    below ``min_margin``. Existing columns with these names are replaced. Texts that are null or have no letters get
    ``und`` with score 0 and are ambiguous, as are all texts if the model has no languages. Ties go to the language that
    sorts first. Duplicate rows are preserved, and empty input produces empty output. Does not shuffle.
    """
    broadcast_model = share(docs_df.sparkSession, model)
    schema = "lang_pred string, score double, ambiguous boolean"
    return with_struct_fields(
        docs_df,
        apply_text_udf(
            lambda texts: broadcast_model.value.predict(texts, min_margin),
            schema,
            sanitize_text(),
        ),
    )


def fit_language_model(
    labelled_df: DataFrame, max_texts: int = MAX_TRAINING_TEXTS
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    The classifiers are fitted on at most ``max_texts`` distinct texts, sampled by hash and balanced across languages.
    Each text is used in full and augmented with two short excerpts, so that the model also handles short inputs.
    """
    examples = _build_training_examples(_sample_training_texts(labelled_df, max_texts))
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    buckets, values = (
        examples[name].combine_chunks() for name in ("buckets", "values")
    )
    features = SparseFeatures(
        buckets.values.to_numpy(), values.values.to_numpy(), buckets.offsets.to_numpy()
    )
    codewords = build_codewords(len(languages))
    weights = _fit_bit_classifiers(
        features, codewords[labels], np.argsort(examples["draw"].to_numpy())
    )

    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, labels, features.times(weights) * codewords[labels] > 0)
    return LanguageModel(
        languages.tolist(),
        codewords,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for few languages, else the best-separated random one."""
    if num_languages <= _MAX_LANGUAGES_FOR_EXHAUSTIVE_CODE:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        (np.arange(num_languages) % 2 * 2 - 1)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def extract_ngram_features(texts: pa.Array) -> SparseFeatures:
    """Return the square roots of the relative frequencies of hashed UTF-8 byte 1- to 4-grams.

    Texts are lowercased first, and ASCII characters other than letters are replaced with spaces.
    """
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    data, bounds = to_bytes(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts), " ", "")
    )
    letters = _LETTERS_ONLY[data]
    text_bits = segment_indices(bounds).astype(np.uint32) << _BUCKET_BITS
    # Consecutive spaces count once, and the padding stops n-grams from extending into the previous text.
    keep_mask = (letters != _SPACE) | (np.roll(letters, 1) != _SPACE)
    text_bits = text_bits[keep_mask]
    ngrams = np.zeros(len(text_bits), np.uint32)
    keys = []
    for lag in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | np.roll(letters, lag)[keep_mask]
        keys.append(text_bits | ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS)
    keys = np.sort(np.concatenate(keys))
    key_bounds = run_bounds(keys)
    keys = keys[key_bounds[:-1]]
    frequencies = np.diff(key_bounds).astype(np.float32)
    bounds = np.searchsorted(
        keys >> _BUCKET_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    values = np.sqrt(
        frequencies / np.repeat(segment_sums(frequencies, bounds), np.diff(bounds))
    )
    return SparseFeatures(
        (keys & (1 << _BUCKET_BITS) - 1).astype(np.int32), values, bounds
    )


def _sample_training_texts(labelled_df: DataFrame, max_texts: int) -> DataFrame:
    df = labelled_df.select(sanitize_text().alias("text"), col("lang").cast("string"))
    df = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    df = df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    lang_stats_df = df.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts"), F.min("draw").alias("least")
    )
    lang_stats = lang_stats_df.limit(max_texts + 1).toArrow()
    if lang_stats.num_rows > max_texts:
        raise ValueError(
            f"there are more languages than the {max_texts} texts to learn from"
        )
    # Approximate rank of the text within its language. The first text ranks 0, so every language is sampled.
    approx_rank = (col("draw") - col("least")) * col("texts")
    ranked_df = df.join(
        broadcast(labelled_df.sparkSession.createDataFrame(lang_stats)), "lang"
    ).withColumn("place", approx_rank)
    sample_df = ranked_df.filter(
        col("place") < max_texts / max(lang_stats.num_rows, 1)
    ).select("place", "lang", "text")
    return sample_df.distinct().orderBy("place", "lang").limit(max_texts)


def _build_training_examples(sample_df: DataFrame) -> pa.Table:
    """Extract features from the sampled texts and their excerpts, with a ``draw`` hash for shuffling the examples."""
    spark = prepare_session(sample_df.sparkSession)
    text = col("text")
    excerpts = [
        substring(
            text,
            (pmod(F.hash(text, lit(size)), greatest(length(text) - size, lit(1))) + 1),
            size,
        )
        for size in _EXCERPT_LENGTHS
    ]
    repartitioned_df = sample_df.repartition(spark.sparkContext.defaultParallelism)
    texts_df = repartitioned_df.select(
        "lang", explode(array(text, *excerpts)).alias("text")
    )

    def vectorize(chunk: pa.Array) -> dict[str, pa.Array]:
        buckets, values, bounds = extract_ngram_features(chunk)
        return {
            "buckets": to_list_array(buckets, bounds),
            "values": to_list_array(values, bounds),
        }

    features_df = with_struct_fields(
        texts_df,
        apply_text_udf(vectorize, "buckets array<int>, values array<float>", text),
    )
    return features_df.select(
        "lang", "buckets", "values", xxhash64("text", "lang").alias("draw")
    ).toArrow()


def _fit_bit_classifiers(
    features: SparseFeatures, targets: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Fit logistic regressions for all bits at once, using AdaGrad over the examples in the given order."""
    weights = np.zeros((1 << _BUCKET_BITS, targets.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-2)
    for example_idx in np.tile(order, _EPOCHS):
        buckets, values = features.of(example_idx)
        active_weights = weights.take(buckets, axis=0)
        gradient = np.outer(
            values, sigmoid(values @ active_weights) - (targets[example_idx] > 0)
        )
        squared_grad_sums[buckets] = updated_sums = (
            squared_grad_sums.take(buckets, axis=0) + gradient**2
        )
        weights[buckets] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
            updated_sums
        )
    return weights
