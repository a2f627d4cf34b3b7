"""An n-gram language model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state represents a history. It has an arc for each word that followed it in training, and a failure (backoff)
arc to the state without its oldest word. The root state is the empty history and has an arc for every word.

Texts are concatenated into one stream of word ids. The stream begins with `END`, which also follows each text and
so doubles as the start marker of the next. N-grams never extend back past an `END`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from logloom.llm.arrays import find_in_sorted, splitmix64

END = 0

_ROOT = 0
_LANE_TOKENS = 64


class NGrams(NamedTuple):
    """The distinct n-grams of one length in a stream, sorted by ``history`` and then ``word``.

    ``history`` and ``suffix`` index the (n-1)-grams obtained by dropping the last and the first word, respectively.
    ``keys`` are hashes that are stable across streams, and ``counts`` include only the stream's training tokens.
    """

    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. With counts c, N training tokens, vocabulary size V, and h' = h without its oldest word:

    P(w) = (c(w) + addend) / (N + addend * (V + 1)), and P(w | h) = (c(hw) + m * P(w | h')) / (c(h) + m).

    The mass m = prior * c(h) ** growth uses Heaps' law to approximate the number of distinct words following h in
    Witten-Bell smoothing. The probabilities of each state sum to one for any m.
    """

    addend: float = 0.1
    prior: float = 5.0
    growth: float = 0.75


def extract_ngrams(
    stream: np.ndarray, word_keys: np.ndarray, train_mask: np.ndarray, order: int
) -> Iterator[NGrams]:
    """Yield the `NGrams` of each length from 1 to ``order``. ``train_mask`` marks the training tokens."""
    vocab_size = len(word_keys)
    roots = np.zeros(vocab_size, np.int32)
    ngrams = NGrams(
        roots,
        np.arange(vocab_size, dtype=np.int32),
        roots,
        word_keys,
        np.bincount(stream[train_mask], minlength=vocab_size),
    )
    yield ngrams
    ends = np.arange(1, len(stream), dtype=np.int32)
    ngram_ids = stream.copy()
    for _ in range(1, order):
        codes, inverse = np.unique(
            ngram_ids[ends - 1].astype(np.int64) * vocab_size + stream[ends],
            return_inverse=True,
        )
        history, word = (part.astype(np.int32) for part in np.divmod(codes, vocab_size))
        suffix = np.empty_like(word)
        suffix[inverse] = ngram_ids[ends]
        keys = splitmix64(splitmix64(ngrams.keys)[history] + word_keys[word])
        ngrams = NGrams(
            history,
            word,
            suffix,
            keys,
            np.bincount(inverse[train_mask[ends]], minlength=len(codes)),
        )
        yield ngrams
        ngram_ids[ends] = inverse
        ends = ends[stream[ends] != END] + 1


class NGramAutomaton:
    """The part of the corpus-wide automaton that is reachable from one stream.

    ``counts`` are the corpus-wide counts of the stream's ``ngrams``. ``tokens`` is the number of training tokens in
    the corpus and ``kinds`` is its vocabulary size. Weights are log10 probabilities.
    """

    def __init__(
        self,
        ngrams: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        tokens: int,
        kinds: int,
        smoothing: Smoothing,
    ) -> None:
        self._order = len(ngrams)
        self._words = len(ngrams[0].word)
        # States are numbered root first, followed by the n-grams of each length except the longest.
        state_offsets = np.cumsum([0, 1, *(len(level.word) for level in ngrams[:-1])])
        probability = (counts[0] + smoothing.addend) / (
            tokens + smoothing.addend * (kinds + 1)
        )
        self.word_weights = np.log10(probability)

        arcs, failure_arcs = [], [([_ROOT], [0.0])]
        for length, level in enumerate(ngrams, 1):
            if length > 1:
                history_counts = counts[length - 2]
                mass = smoothing.prior * history_counts.clip(min=1) ** smoothing.growth
                failure_arcs.append(
                    (
                        state_offsets[length - 2] + ngrams[length - 2].suffix,
                        np.log10(mass / (history_counts + mass)),
                    )
                )
                probability = (
                    counts[length - 1] + mass[level.history] * probability[level.suffix]
                )
                probability /= (history_counts + mass)[level.history]
            known = np.flatnonzero((counts[length - 1] > 0) | (length == 1))
            is_state = length < self._order
            target = (
                state_offsets[length] + known
                if is_state
                else state_offsets[length - 1] + level.suffix[known]
            )
            target[level.word[known] == END] = (
                state_offsets[1] + END if self._order > 1 else _ROOT
            )
            label = (
                state_offsets[length - 1] + level.history[known]
            ) * self._words + level.word[known]
            arcs.append((label, target, np.log10(probability[known])))
        self._arc_labels, self._arc_targets, self._arc_weights = map(
            np.concatenate, zip(*arcs)
        )
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single left-to-right pass.

        The stream is split into lanes that advance in lockstep. The state depends only on the last ``order - 1``
        tokens, so a lane that starts from the root that many tokens early is in the correct state at its first token.
        """
        weights = np.zeros(len(stream))
        starts = np.arange(0, len(stream), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT, np.int64)
        for step in range(1 - self._order, _LANE_TOKENS):
            positions = starts + step
            lanes = np.flatnonzero((positions >= 0) & (positions < len(stream)))
            states[lanes], step_weights = self._advance(
                states[lanes], stream[positions[lanes]]
            )
            if step >= 0:
                weights[positions[lanes]] = step_weights
        return weights

    def _advance(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs from each state until one has an arc for the word, then take that arc."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = find_in_sorted(
                self._arc_labels, states[pending] * self._words + words[pending]
            )
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return states, weights
