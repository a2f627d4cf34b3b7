"""A bag-of-subwords text classifier, based on Joulin et al. (2017) and Bojanowski et al. (2017).

A word is represented by itself and its character n-grams, each of which has an embedding. A text is represented by
the mean of its subword embeddings, which a linear softmax layer classifies. A misspelled, out-of-vocabulary word
still shares most of its n-grams, and therefore most of its vector, with the correct spelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logloom.llm.arrays import (
    TokenizedTexts,
    bounds_from_sizes,
    hash_strings,
    segment_indices,
    ranges,
    run_bounds,
    splitmix64,
    split_words,
    segment_sums,
    to_bytes,
)

# Stripped from both ends of a word. Other symbols are kept because "$" or "*" often replace a letter.
_PUNCTUATION = ".,;:!?\"'()[]{}«»“”‘’¿¡…"
_CHARS_PER_STEP = 1 << 18

# Multiples of this value sum exactly in any order, so a score does not depend on the other texts in its batch.
_LOGIT_UNIT = 2.0**-24


@dataclass(frozen=True)
class SubwordConfig:
    """The range of n-gram lengths and the shape of the embedding table, with 2 ** ``bucket_bits`` hash buckets."""

    shortest: int = 3
    longest: int = 5
    bucket_bits: int = 18
    dimensions: int = 8


@dataclass(frozen=True)
class TrainingConfig:
    """AdaGrad settings. Each of the ``steps`` uses a mini-batch of ``texts_per_class`` texts from every class."""

    steps: int = 600
    texts_per_class: int = 8
    embedding_rate: float = 8.0
    softmax_rate: float = 0.5
    seed: int = 0


class BagsOfWords(NamedTuple):
    """The distinct words of each text in a batch, as indices into ``vocabulary``, with their counts."""

    words: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


class PassageScores(NamedTuple):
    """The passages of each text in a batch, as half-open word ranges, with their class probabilities."""

    first_words: np.ndarray
    end_words: np.ndarray
    probabilities: np.ndarray
    bounds: np.ndarray

    def likeliest(self, label: int) -> np.ndarray:
        """Return the index of each text's highest-scoring passage for ``label``. Ties go to the first passage."""
        return np.lexsort(
            (-self.probabilities[:, label], segment_indices(self.bounds))
        )[self.bounds[:-1]]


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier. ``embeddings`` has one row per bucket, and ``weights`` has one column per class."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding of each text, or a zero vector if it has no words."""
        totals, subword_counts = self._summed(
            build_bags_of_words(split_words(texts)), self.embeddings.T
        )
        return totals / subword_counts.clip(min=1)[:, None]

    def classify(self, texts: pa.Array, passage_words: int) -> PassageScores:
        """Return class probabilities for passages that cover each text with 50% overlap.

        A text is split evenly into as many blocks of at least ``passage_words // 2`` words as possible, and each pair
        of adjacent blocks forms a passage. A text too short for three blocks, even an empty one, is a single passage.
        """
        words = split_words(texts)
        block_bounds, text_bounds = _split_into_blocks(words.bounds, passage_words // 2)
        totals, subword_counts = self._summed(
            build_bags_of_words(words._replace(bounds=block_bounds)), self._logits
        )

        passage_counts = (np.diff(text_bounds) - 1).clip(min=1)
        first = ranges(text_bounds[:-1], passage_counts)
        # If a text has only one block, pair it with itself, which leaves the mean unchanged.
        second = first + np.repeat(np.diff(text_bounds) > 1, passage_counts)
        mean_logits = (totals[first] + totals[second]) / (
            subword_counts[first] + subword_counts[second]
        ).clip(min=1)[:, None]
        text_starts = np.repeat(words.bounds[:-1], passage_counts)
        probabilities = softmax(mean_logits + self.biases)
        return PassageScores(
            block_bounds[first] - text_starts,
            block_bounds[second + 1] - text_starts,
            probabilities,
            bounds_from_sizes(passage_counts),
        )

    @cached_property
    def _logits(self) -> np.ndarray:
        """Per-bucket logits. The output layer is linear, so applying it before averaging is equivalent and cheaper."""
        return np.rint(self.weights.T @ self.embeddings.T / _LOGIT_UNIT) * _LOGIT_UNIT

    def _summed(
        self, bags: BagsOfWords, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's sum of subword vectors (columns of ``vectors``) and its subword count."""
        word_sums = np.zeros((len(vectors) + 1, len(bags.vocabulary)))
        for word_ids, buckets in iter_subword_buckets(bags.vocabulary, self.subwords):
            word_bounds = run_bounds(word_ids)
            partial_sums = [
                *(
                    segment_sums(row[buckets].astype(float, copy=False), word_bounds)
                    for row in vectors
                ),
                np.diff(word_bounds),
            ]
            word_sums[:, word_ids[word_bounds[:-1]]] += np.stack(partial_sums)
        *totals, subword_counts = (
            segment_sums(bags.counts * row[bags.words], bags.bounds)
            for row in word_sums
        )
        return np.column_stack(totals), subword_counts


def fit_subword_model(
    texts: pa.Array,
    labels: np.ndarray,
    num_classes: int,
    subword_config: SubwordConfig = SubwordConfig(),
    training_config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer on ``texts`` and their ``labels`` (0 to ``num_classes`` - 1).

    All classes present are weighted equally. Each subword's learning rate is scaled by the evidence that it
    discriminates between classes; otherwise the model would overfit by memorizing rare words. If only one class is
    present, it is predicted for every text. With no training data, class 0 is predicted.
    """
    rng = np.random.default_rng(training_config.seed)
    present_labels = np.unique(labels)
    embeddings = np.zeros(
        (1 << subword_config.bucket_bits, subword_config.dimensions), np.float32
    )
    weights = rng.normal(size=(subword_config.dimensions, num_classes))
    biases = np.zeros(num_classes)
    if len(present_labels) < 2:
        return SubwordModel(
            subword_config,
            embeddings,
            weights,
            np.eye(num_classes)[present_labels.sum()],
        )

    examples = _TrainingExamples(texts, subword_config)
    indices_by_class = [np.flatnonzero(labels == label) for label in present_labels]
    learning_rates = (
        training_config.embedding_rate
        * _compute_g_scores(examples, indices_by_class, len(embeddings))[:, None]
    )
    embedding_optimizer = _AdaGrad(embeddings, 1e-4)
    weight_optimizer = _AdaGrad(weights)
    bias_optimizer = _AdaGrad(biases)
    for _ in range(training_config.steps):
        batch_indices = np.concatenate(
            [
                rng.choice(indices, training_config.texts_per_class)
                for indices in indices_by_class
            ]
        )
        buckets, pooling_weights, bounds = examples.batch(batch_indices)
        mean_embeddings = segment_sums(
            embeddings.take(buckets, axis=0) * pooling_weights[:, None], bounds
        )
        errors = (
            softmax(mean_embeddings @ weights + biases)
            - np.eye(num_classes)[labels[batch_indices]]
        )

        subword_errors = np.repeat(errors.T, np.diff(bounds), axis=1) * pooling_weights
        bucket_errors = np.stack(
            [np.bincount(buckets, row, len(embeddings)) for row in subword_errors]
        )
        active_buckets = np.flatnonzero(bucket_errors.any(axis=0))
        embedding_optimizer.descend(
            bucket_errors[:, active_buckets].T @ weights.T,
            learning_rates[active_buckets],
            active_buckets,
        )
        weight_optimizer.descend(
            mean_embeddings.T @ errors, training_config.softmax_rate
        )
        bias_optimizer.descend(errors.sum(axis=0), training_config.softmax_rate)
    return SubwordModel(subword_config, embeddings, weights, biases)


def build_bags_of_words(words: TokenizedTexts) -> BagsOfWords:
    """Count the words in each text after lowercasing them and stripping leading and trailing punctuation."""
    normalized = pc.dictionary_encode(
        pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    )
    keys = (
        segment_indices(words.bounds).astype(np.int64) << 32
        | normalized.indices.to_numpy()[words.ids]
    )
    keys, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(keys >> 32, np.arange(len(words.bounds)))
    return BagsOfWords(keys.astype(np.int32), counts, bounds, normalized.dictionary)


def iter_subword_buckets(
    vocabulary: pa.Array, subword_config: SubwordConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks of word indices (ascending within a chunk) and the hash buckets of their subwords.

    Each word is padded with a space on both sides so that prefixes and suffixes differ from interior n-grams.
    """
    shift = 64 - subword_config.bucket_bits
    yield np.arange(len(vocabulary), dtype=np.int32), (
        hash_strings(vocabulary) >> shift
    ).astype(np.int32)
    padded = pc.binary_join_element_wise("", vocabulary, "", " ")
    chars = np.frombuffer(
        to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_ids = segment_indices(bounds_from_sizes(pc.utf8_length(padded).to_numpy()))
    for chunk_start in range(0, len(chars), _CHARS_PER_STEP):
        starts = np.arange(chunk_start, min(chunk_start + _CHARS_PER_STEP, len(chars)))
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(subword_config.longest):
            ends = starts + offset
            within_word = (ends < len(chars)) & (
                word_ids.take(ends, mode="clip") == word_ids[starts]
            )
            starts = starts[within_word]
            hashes = splitmix64(hashes[within_word] + chars[ends[within_word]] + 1)
            if offset + 1 >= subword_config.shortest:
                yield word_ids[starts], (hashes >> shift).astype(np.int32)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _split_into_blocks(
    bounds: np.ndarray, min_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each segment evenly into one or more blocks. Return the block bounds and each segment's block range."""
    lengths = np.diff(bounds)
    block_counts = (lengths // min_size).clip(min=1)
    segment_bounds = bounds_from_sizes(block_counts)
    segment_ids = segment_indices(segment_bounds)
    starts = (
        bounds[segment_ids]
        + (np.arange(segment_bounds[-1]) - segment_bounds[segment_ids])
        * lengths[segment_ids]
        // block_counts[segment_ids]
    )
    return np.append(starts, bounds[-1]), segment_bounds


class _TrainingExamples:
    """Training texts stored as bags of words plus per-word bucket lists, which is far smaller than bags of buckets."""

    def __init__(self, texts: pa.Array, subword_config: SubwordConfig) -> None:
        self._bags = build_bags_of_words(split_words(texts))
        word_ids, buckets = map(
            np.concatenate,
            zip(*iter_subword_buckets(self._bags.vocabulary, subword_config)),
        )
        self._sizes = np.bincount(word_ids)
        self._starts = bounds_from_sizes(self._sizes)
        self._buckets = buckets[np.argsort(word_ids, kind="stable")]

    def batch(
        self, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the subword buckets of the given texts, their mean-pooling weights, and the per-text bounds."""
        word_counts = (
            self._bags.bounds[text_indices + 1] - self._bags.bounds[text_indices]
        )
        entries = ranges(self._bags.bounds[text_indices], word_counts)
        word_ids = self._bags.words[entries]
        sizes = self._sizes[word_ids]
        bounds = bounds_from_sizes(sizes)[bounds_from_sizes(word_counts)]
        counts = np.repeat(self._bags.counts[entries].astype(np.float32), sizes)
        pooling_weights = counts / np.repeat(
            segment_sums(counts, bounds), np.diff(bounds)
        )
        return (
            self._buckets[ranges(self._starts[word_ids], sizes)],
            pooling_weights,
            bounds,
        )


def _compute_g_scores(
    examples: _TrainingExamples, indices_by_class: list[np.ndarray], num_buckets: int
) -> np.ndarray:
    """Return the G-test statistic of each bucket's per-class document frequencies, normalized by the maximum."""
    observed = np.full((len(indices_by_class), num_buckets), 1e-9)
    for counts, indices in zip(observed, indices_by_class):
        for text_index in indices:
            counts[examples.batch(np.array([text_index]))[0]] += 1
    expected = np.outer(observed.sum(axis=1) / observed.sum(), observed.sum(axis=0))
    statistic = 2 * (observed * np.log(observed / expected)).sum(axis=0).clip(min=0)
    return statistic / max(statistic.max(), 1)


class _AdaGrad:
    """Updates ``parameters`` in place, with step sizes that decay as each one's squared gradients accumulate."""

    def __init__(
        self, parameters: np.ndarray, initial_accumulator: float = 1.0
    ) -> None:
        self._parameters = parameters
        self._squares = np.full_like(parameters, initial_accumulator)

    def descend(
        self,
        gradient: np.ndarray,
        learning_rate: float | np.ndarray,
        rows: np.ndarray | slice = slice(None),
    ) -> None:
        self._squares[rows] += gradient**2
        self._parameters[rows] -= (
            learning_rate * gradient / np.sqrt(self._squares[rows])
        )
