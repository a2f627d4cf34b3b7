"""NumPy and Arrow helpers for processing a batch of texts within a task.

The items of all texts are concatenated into one flat array, with one *segment* per text. The array's *bounds* are
the start offset of each segment, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
CHUNK_ITEMS = 1 << 14

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]"
)

_BYTES_PER_ROW = 1024
_ROLLING_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, dictionary-encoded as indices into a vocabulary."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return TokenizedTexts(
        encoded.indices.to_numpy()[is_word],
        bounds_from_sizes(is_word)[tokens.offsets.to_numpy()],
        encoded.dictionary,
    )


def retokenize_words(words: TokenizedTexts, replacements: pa.Array) -> TokenizedTexts:
    """Replace each word with the words of its replacement. ``replacements`` has one string per vocabulary entry."""
    parts = split_words(replacements)
    sizes = np.diff(parts.bounds)[words.ids]
    return TokenizedTexts(
        parts.ids[ranges(parts.bounds[words.ids], sizes)],
        bounds_from_sizes(sizes)[words.bounds],
        parts.vocabulary,
    )


def split_unspaced_scripts(words: TokenizedTexts) -> TokenizedTexts:
    """Treat each character of a script written without spaces as a separate word."""
    if not pc.any(
        pc.match_substring_regex(words.vocabulary, _UNSPACED_SCRIPT_PATTERN)
    ).as_py():
        return words
    return retokenize_words(
        words,
        pc.replace_substring_regex(words.vocabulary, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
    )


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each holding at most ``max_bytes`` excluding its last text."""
    return _slices_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW, max_bytes
    )


def list_chunks(lists: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole lists, each holding at most `CHUNK_ITEMS` items excluding its last list."""
    return _slices_by_size(lists.value_lengths().to_numpy() + 1, CHUNK_ITEMS)


def _slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    chunk_bounds = run_bounds(bounds_from_sizes(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(chunk_bounds.tolist()))


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer of a string or binary array, and its bounds."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from a flat byte buffer and its bounds; the inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive segments with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs over which all ``columns`` are constant."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_bound)


def segment_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each item."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = bounds_from_sizes(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def find_in_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence in ``sorted_keys``, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class RollingHash:
    """Karp-Rabin hashes over a sequence of 64-bit integers, in constant time per window regardless of width."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.full(len(values), _ROLLING_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(values), pow(_ROLLING_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._prefixes[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each window ``[start, end)``. Windows must be non-empty."""
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverse_powers[
            starts
        ]


def sliding_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of all ``width``-item windows that fit within one segment, and their bounds."""
    counts = (np.diff(bounds) - width + 1).clip(min=0)
    return ranges(bounds[:-1], counts), bounds_from_sizes(counts)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
