"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

The similarity follows Moulton and Jiang (2018) and reduces to the plain Jaccard index for equally weighted shingles.
The signatures follow Ertl (2020).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logloom.llm.arrays import (
    RollingHash,
    bounds_from_sizes,
    find_in_sorted,
    hash_strings,
    segment_indices,
    ranges,
    run_bounds,
    splitmix64,
    split_unspaced_scripts,
    split_words,
)

_DRAW_STEP = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """Distinct shingle hashes and their weights for a batch of texts, sorted by hash within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of one text."""
        segment = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.hashes[segment], self.weights[segment]


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Split texts into shingles of ``width`` lowercased words. A shorter text, even an empty one, is a single shingle.

    In scripts without spaces, each character counts as a word. A shingle that occurs n times has weight 1 + ln(n), so
    a repeated phrase cannot dominate a text.
    """
    words = split_unspaced_scripts(split_words(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = (word_counts - width + 1).clip(min=1)
    starts = ranges(words.bounds[:-1], shingle_counts)
    bounds = bounds_from_sizes(shingle_counts)
    rolling_hash = RollingHash(
        np.append(
            hash_strings(pc.utf8_lower(words.vocabulary))[words.ids], np.uint64(0)
        )
    )
    hashes = rolling_hash.between(
        starts, starts + np.repeat(word_counts.clip(max=width), shingle_counts)
    )
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    runs = run_bounds(hashes, segment_indices(bounds))
    return Shingles(
        hashes[runs[:-1]], 1 + np.log(np.diff(runs)), np.searchsorted(runs, bounds)
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` shingle hashes for each text.

    Two signatures match at each position with probability equal to the similarity of their texts.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Each arrival is assigned to
    a random register, which keeps the earliest shingle. A shingle stops once its arrival time exceeds that of every
    register of its text, so a text of n shingles costs about n + size * ln(size) arrivals rather than n * size.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    text_indices = segment_indices(shingles.bounds).astype(np.int64)
    last_times, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = np.arange(n_draws + 1, n_draws + n_draws // 2 + 2, dtype=np.uint64)
        draws = splitmix64(hashes + steps[:, None] * _DRAW_STEP)
        times = (
            last_times
            - np.log(((draws >> 24).view(np.int64) + 0.5) * 2.0**-40).cumsum(axis=0)
            / weights
        )
        registers = text_indices * size + (
            (draws & 0xFFFFFF).view(np.int64) * size >> 24
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, size).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_times = times[-1][active]
        n_draws += len(steps)
    return signatures.reshape(n_texts, size)


def band_keys(shingles: Shingles, bands: int, rows_per_band: int) -> np.ndarray:
    """Return one 64-bit LSH key per signature band for each text."""
    banded = compute_signatures(shingles, bands * rows_per_band).reshape(
        -1, bands, rows_per_band
    )
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = splitmix64(keys + banded[:, :, row])
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard similarity of two texts, each given as (hashes, weights).

    This is the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]). The maximum is its
    first argument for every j whose ratio x / y is at least that of i, so sorting by that ratio turns the inner sums
    into cumulative sums.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    positions = find_in_sorted(right_hashes, left_hashes)
    x = left_weights[positions >= 0]
    y = right_weights[positions[positions >= 0]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = left_weights.sum() - x.cumsum()
    y_prefix_sums = right_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())
