"""Byte-level BPE without a merge loop: a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*, meaning the
pair is the encoding of its own bytes. The encoder therefore takes the longest token at each position, tries shorter
ones while the token is incompatible with the previous one, and backtracks if none fits. Each position is abandoned
at most once, so the running time is linear in the length of the text.
"""

from __future__ import annotations

import json
import math
import sys
from array import array
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from tokenizers import Regex, normalizers

from logloom.llm.arrays import to_list_array, from_bytes, to_bytes
from logloom.llm.frames import (
    apply_list_udf,
    apply_text_udf,
    share,
    sanitize_text,
    with_struct_fields,
)

# Splits text into pre-tokens. Byte-level tokenizers only merge within a pre-token.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NUM_BYTE_VALUES = 256
_SEGMENT_CACHE_SIZE = 150_000
_PAIR_CACHE_SIZE = 80_000
_MAX_CACHED_SEGMENT_LENGTH = 64

# Bytes that can start a whitespace character in UTF-8.
_IS_SPACE_LEAD_BYTE = np.isin(
    np.arange(_NUM_BYTE_VALUES), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ASCII = np.arange(_NUM_BYTE_VALUES) < 0x80
_IS_ASCII_LETTER = np.array(
    [bytes([byte]).isalpha() for byte in range(_NUM_BYTE_VALUES)]
)


class Tokenizer:
    """A byte-level BPE tokenizer, built from the contents of a ``tokenizers`` JSON file.

    Only the JSON string is serialized. The much larger lookup tables are built lazily on first use.
    """

    def __init__(self, definition: str) -> None:
        _check_supported(json.loads(definition))
        self._definition = definition

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load the tokenizer file on the driver; executors do not need a copy of it."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        return self._tables.encode(texts)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        return self._tables.decode(token_ids)

    @cached_property
    def _tables(self) -> _BpeTables:
        return _BpeTables(json.loads(self._definition))


class _BpeTables:
    """The Aho-Corasick matcher, pair compatibility cache and offset table for one vocabulary."""

    def __init__(self, definition: dict) -> None:
        vocab = definition["model"]["vocab"]
        self._merged = {
            (vocab[left], vocab[right]): vocab[left + right]
            for left, right in _parse_merges(definition)
        }
        self._parts = [None] * _NUM_BYTE_VALUES + list(self._merged)
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._stand_ins = dict.fromkeys(map(ord, _newer_letters_and_digits()), "\ufffd")
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        # Bytes are stored as Latin-1 strings, one character per byte, because the matcher operates on strings.
        alphabet = _byte_alphabet()
        id_to_bytes = {
            token_id: token.translate(alphabet) for token, token_id in vocab.items()
        }
        self._lengths = [len(id_to_bytes[token]) for token in range(len(self._parts))]
        reachable = {id_to_bytes[token]: token for token in self._reachable_tokens()}
        self._shorter = [
            _longest_prefix(id_to_bytes[token], reachable)
            for token in range(len(self._parts))
        ]
        self._matcher = ahocorasick.Automaton()
        for byte_str, token in reachable.items():
            self._matcher.add_word(byte_str, (token, len(byte_str) - 1))
        self._matcher.make_automaton()

        id_to_bytes |= {
            token: content.encode().decode("latin-1")
            for content, token in self._special.items()
        }
        self._offset_table = pa.array(
            [
                id_to_bytes.get(token, "").encode("latin-1")
                for token in range(max(id_to_bytes) + 2)
            ]
        )

        # Pair compatibility and segment encodings are computed on demand and kept in LRU caches.
        self._look_up_pair = lru_cache(_PAIR_CACHE_SIZE)(self.compatible)
        self._look_up_stretch = lru_cache(_SEGMENT_CACHE_SIZE)(self._encode_stretch)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split texts into segments at word boundaries and encode each distinct segment once."""
        data, bounds = to_bytes(texts)
        split_points = self._cuts(data, bounds)
        segments = pc.dictionary_encode(
            from_bytes(data, split_points).view(pa.string())
        )
        encoded = [
            (
                self._encode_stretch(segment)
                if len(segment) > _MAX_CACHED_SEGMENT_LENGTH
                else self._look_up_stretch(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed, packed_bounds = to_bytes(pa.array(encoded, pa.binary()))
        ids_by_segment = to_list_array(packed.view(np.int32), packed_bounds // 4).take(
            segments.indices
        )
        return to_list_array(
            ids_by_segment.values,
            ids_by_segment.offsets.to_numpy()[np.searchsorted(split_points, bounds)],
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode ids using the offset table. Null and out-of-range ids map to its last entry, which is empty."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._offset_table) - 1
        data, bounds = to_bytes(
            self._offset_table.take(np.where(ids < 0, empty_id, ids.clip(max=empty_id)))
        )
        ends = pc.list_value_length(token_ids).fill_null(0).to_numpy().cumsum()
        texts = from_bytes(data, bounds[np.append(0, ends)]).to_numpy(
            zero_copy_only=False
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def compatible(self, left: int, right: int, before: float = math.inf) -> bool:
        """Return True if no merge ranked earlier than ``before`` joins bytes of ``left`` with bytes of ``right``.

        Undoes the merges that built the two tokens, latest first. At each step, the tokens on either side of the
        boundary must not have a merge that would have been applied earlier.
        """
        while self._merged.get((left, right), math.inf) >= before:
            if left < _NUM_BYTE_VALUES and right < _NUM_BYTE_VALUES:
                return True
            if left > right:
                before, left = left, self._parts[left][1]
            else:
                before, right = right + 1, self._parts[right][0]
        return False

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return ``bounds`` plus the `PRETOKENIZE_PATTERN` boundaries that can be detected from two adjacent bytes.

        These fall before the last space of a whitespace run, around a newline that ends a run, and after a word's
        last letter. Special tokens are never split, nor is whitespace that precedes one or ends a text.
        """
        may_be_special = np.isin(
            np.arange(_NUM_BYTE_VALUES), list("".join(self._special).encode())
        )
        may_begin_special = np.isin(
            np.arange(_NUM_BYTE_VALUES), [token.encode()[0] for token in self._special]
        )
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[bounds] = True
        ends_run = (
            ~(_IS_SPACE_LEAD_BYTE | may_begin_special)[next_bytes] & ~is_split[1:-1]
        )
        is_last_newline = (
            (prev_bytes == ord("\n")) & ends_run & ~may_be_special[ord("\n")]
        )
        ends_word = (
            _IS_ASCII_LETTER[prev_bytes]
            & (_IS_ASCII & ~_IS_ASCII_LETTER & ~may_be_special)[next_bytes]
        )
        is_split[:-2] |= is_last_newline | ((prev_bytes == ord(" ")) & ends_run)
        is_split[1:-1] |= is_last_newline | ends_word
        return np.flatnonzero(is_split)

    def _encode_stretch(self, segment: str) -> bytes:
        if segment.removeprefix(" ").isalpha():
            return self._backtrack(segment)
        encoded = []
        for part in self._special_pattern.split(segment):
            if part in self._special:
                encoded.append(array("i", [self._special[part]]).tobytes())
            else:
                matches = PRETOKENIZE_PATTERN.finditer(part.translate(self._stand_ins))
                encoded += [
                    self._backtrack(part[match.start() : match.end()])
                    for match in matches
                ]
        return b"".join(encoded)

    def _backtrack(self, pretoken: str) -> bytes:
        byte_str = pretoken.encode().decode("latin-1")
        size = len(byte_str)
        lengths = self._lengths
        prefix_token = self._shorter
        compatible = self._look_up_pair
        longest_match = [-1] * (size + 1)
        for last_pos, (token, start_offset) in self._matcher.iter(byte_str):
            longest_match[last_pos - start_offset] = token
        tokens = array("i")
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while pos < size:
            if token < 0:
                dead_ends.add(pos)
                pos -= lengths[tokens[-1]]
                token = prefix_token[tokens.pop()]
            elif (end := pos + lengths[token]) in dead_ends or (
                tokens and not compatible(tokens[-1], token)
            ):
                token = prefix_token[token]
            else:
                tokens.append(token)
                pos, token = end, longest_match[end]
        return tokens.tobytes()

    def _reachable_tokens(self) -> set[int]:
        """Return the tokens that are the encoding of their own bytes. Only these can appear in an encoding."""
        reachable = set(range(_NUM_BYTE_VALUES))
        for (left, right), token in self._merged.items():
            if (
                left in reachable
                and right in reachable
                and self.compatible(left, right, before=token)
            ):
                reachable.add(token)
        return reachable


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, decode_again: bool = False
) -> DataFrame:
    """Add the ``token_ids`` of each row's ``text``, without truncation or padding.

    Special tokens in the text are encoded as such, and none are added. With ``decode_again``, the ids are also
    decoded into ``decoded_text`` in the same pass. Existing columns with these names are overwritten. Null text is
    treated as empty and has no tokens. Ties between merges go to the leftmost. Only ``text`` is read, duplicate
    rows are preserved, and empty input produces empty output. Does not shuffle.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> dict[str, pa.Array | None]:
        ids = shared_tokenizer.value.encode(texts)
        return {
            "token_ids": ids,
            "decoded_text": (
                shared_tokenizer.value.decode(ids) if decode_again else None
            ),
        }

    schema = (
        "token_ids array<int>, decoded_text string"
        if decode_again
        else "token_ids array<int>"
    )
    return with_struct_fields(docs, apply_text_udf(encode, schema, sanitize_text()))


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded_text``, overwriting it if present; see `Tokenizer.decode`.

    A null list decodes to an empty string, and lists are never truncated. Duplicate rows are preserved, and empty
    input produces empty output. Does not shuffle, and a task's memory use scales only with its longest list.
    """
    shared_tokenizer = share(df.sparkSession, tokenizer)
    token_ids = coalesce("token_ids", F.array())
    decoded = apply_list_udf(
        lambda lists: {"decoded_text": shared_tokenizer.value.decode(lists)},
        "decoded_text string",
        token_ids,
    )
    return with_struct_fields(df, decoded)


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "only byte-level BPE with the usual split pattern is supported"
        )
    unsupported = [definition["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in definition["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    if any(unsupported):
        raise ValueError(
            "normalizers, affixes, dropout and special tokens that involve spaces are not supported"
        )
    if any(
        model["vocab"][left + right] != token
        for token, (left, right) in enumerate(
            _parse_merges(definition), _NUM_BYTE_VALUES
        )
    ):
        raise ValueError(
            "token ids must be the 256 bytes, followed by the merges in their order"
        )


def _parse_merges(definition: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in definition["model"]["merges"]
    ]


def _newer_letters_and_digits() -> str:
    """Return the letters and digits that ``tokenizers`` treats as punctuation, as its Unicode tables predate those of ``regex``."""
    strip_known = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "")
    blocks = np.arange(sys.maxunicode + 1, dtype="<u4").reshape(-1, 1 << 12)
    alphanumerics = (
        regex.sub(r"[^\p{L}\p{N}]+", "", block.tobytes().decode("utf-32-le", "ignore"))
        for block in blocks
    )
    return "".join(map(strip_known.normalize_str, alphanumerics))


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary characters from U+0100 onwards back to bytes. Visible Latin-1 bytes are stored as themselves."""
    escaped_bytes = [
        byte
        for byte in range(_NUM_BYTE_VALUES)
        if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, _NUM_BYTE_VALUES))


def _longest_prefix(byte_str: str, vocab: dict[str, int]) -> int:
    return next(
        (
            vocab[byte_str[:size]]
            for size in range(len(byte_str) - 1, 0, -1)
            if byte_str[:size] in vocab
        ),
        -1,
    )
