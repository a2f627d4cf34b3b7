"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), plus tokenization and seed hashing.

A *tile* is a token sequence shared by a document and an item. Tiles are matched longest first, never overlap and can
appear in any order, so an item is detected even if its sentences were reordered or other words were inserted.
A *seed* is the hash of an n-gram of the minimum tile length, so every tile consists of seeds common to both texts.
"""

from __future__ import annotations

from collections import defaultdict, deque
from dataclasses import dataclass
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
    retokenize_words,
    split_unspaced_scripts,
    split_words,
)


@dataclass(frozen=True)
class TilingConfig:
    """A document matches an item if tiles of at least ``min_tile`` tokens cover ``min_coverage`` of the item.

    An item shorter than ``min_tile`` only matches documents that contain all of it contiguously.
    """

    min_tile: int = 5
    min_coverage: float = 0.5

    def widths(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum tile length for items of the given lengths."""
        return lengths.clip(1, self.min_tile)

    def overlap(self, item: np.ndarray, doc: np.ndarray) -> dict | None:
        """Return the ``coverage`` and ``tiles`` if the document matches, else None. ``item`` must not be empty."""
        tiles = find_greedy_tiles(item, doc, min(self.min_tile, len(item)))
        coverage = sum(tile.length for tile in tiles) / len(item)
        return (
            {"coverage": coverage, "tiles": [*map(Tile._asdict, tiles)]}
            if coverage >= self.min_coverage
            else None
        )


class Tile(NamedTuple):
    """A shared token sequence, with its zero-based start offsets in the item and the document."""

    item_start: int
    doc_start: int
    length: int


class TokenHashes(NamedTuple):
    """The token hashes of a batch of texts, with per-text bounds."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the token hashes of one text."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def seeds(
        self, widths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, global start offset and text index of every n-gram, where n is that text's width."""
        counts = (np.diff(self.bounds) - widths + 1).clip(min=0)
        starts = ranges(self.bounds[:-1], counts)
        text_indices = segment_indices(bounds_from_sizes(counts))
        ends = starts + (widths[text_indices] if np.ndim(widths) else widths)
        return RollingHash(self.hashes).between(starts, ends), starts, text_indices


def tokenize_and_hash(texts: pa.Array) -> TokenHashes:
    """Split texts into lowercase alphanumeric tokens and hash them. Unspaced scripts get one token per character."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    tokens = split_unspaced_scripts(retokenize_words(words, normalized))
    return TokenHashes(hash_strings(tokens.vocabulary)[tokens.ids], tokens.bounds)


def find_greedy_tiles(item: np.ndarray, doc: np.ndarray, min_tile: int) -> list[Tile]:
    """Repeatedly mark the longest match unmarked in both texts. Ties go to the lowest item, then document, offset."""
    item_state = _TilingState(item)
    doc_state = _TilingState(doc)
    tiles, max_length = [], min(len(item), len(doc))
    while (
        length := _find_longest_match_length(
            item_state, doc_state, min_tile, max_length
        )
    ) >= min_tile:
        item_starts, item_hashes = item_state.free_windows(length)
        doc_starts, doc_hashes = doc_state.free_windows(length)
        is_shared = find_in_sorted(np.sort(item_hashes), doc_hashes) >= 0
        doc_starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(
            doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
        ):
            doc_starts_by_hash[window_hash].append(start)
        for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            candidates, window = (
                doc_starts_by_hash[window_hash],
                item[start : start + length],
            )
            while candidates and not doc_state.is_free(candidates[0], length):
                candidates.popleft()
            # Compare the tokens themselves to rule out hash collisions.
            matches = (
                pos
                for pos in candidates
                if doc_state.is_free(pos, length)
                and (doc[pos : pos + length] == window).all()
            )
            if (
                item_state.is_free(start, length)
                and (doc_start := next(matches, None)) is not None
            ):
                item_state.marked[start : start + length] = doc_state.marked[
                    doc_start : doc_start + length
                ] = True
                tiles.append(Tile(start, doc_start, length))
        max_length = length - 1
    return tiles


class _TilingState:
    """The marked tokens and rolling hash of one of the two texts being tiled."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.marked = np.zeros(len(tokens), bool)
        self._hash = RollingHash(tokens)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        No existing tile is shorter than the window, so any overlapping tile must cover one of its endpoints.
        """
        return not (self.marked[start] or self.marked[start + length - 1])

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of all unmarked windows of the given length."""
        marked_prefix_sums = bounds_from_sizes(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, self._hash.between(starts, starts + length)


def _find_longest_match_length(
    item_state: _TilingState, doc_state: _TilingState, low: int, high: int
) -> int:
    """Binary search for the length of the longest unmarked match, up to ``high``. Below ``low`` means no match."""
    while low <= high:
        length = (low + high) // 2
        if (
            find_in_sorted(
                np.sort(item_state.free_windows(length)[1]),
                doc_state.free_windows(length)[1],
            )
            >= 0
        ).any():
            low = length + 1
        else:
            high = length - 1
    return high
