"""Corpus scoring with a distributed n-gram model that is trained on the full corpus and never collected.

1. Texts are split into *blocks* of a few megabytes and stored as streams of word ids.
2. Each block sends its distinct n-grams and their local counts to *shards*, which each own a hash range.
3. Each shard sums the counts and responds to every block with the totals it requested. Unigrams are processed first
   and also receive global word ids (smaller for frequent words), which are then used to encode longer n-grams.
4. Each block builds the part of the backoff automaton that it needs and runs it over its texts.

A frequent word costs a shard only one entry per block, and the shard and task counts scale with the corpus.
Nothing is pruned or broadcast. A bigram is encoded in about three bytes, half of what a hash needs.

With very many shards, a block would send only one or two n-grams to each. In that case it uses *relays*: each relay
merges several blocks' requests for a range of shards, queries those shards once, and routes the responses back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from logloom.llm import varints
from logloom.llm.arrays import (
    to_list_array,
    bounds_from_sizes,
    chunks,
    hash_strings,
    segment_indices,
    run_bounds,
    splitmix64,
    split_words,
    segment_sums,
)
from logloom.llm.automaton import END, NGramAutomaton, NGrams, Smoothing, extract_ngrams
from logloom.llm.frames import checkpoint_df, prepare_session, sanitize_text
from logloom.session import get_parallelism

ORDER = 2
BLOCK_BYTES = 10 << 20
SHARD_TOKENS = 2_000_000
MAX_REQUESTS_PER_BLOCK = 16_384

_REQUEST_SCHEMA = (
    "block bigint, shard bigint, firsts binary, others binary, counts binary"
)
_RESPONSE_SCHEMA = "block bigint, length int, shard bigint, counts binary, numbers binary, kinds bigint, tokens bigint"


class ShardRouting(NamedTuple):
    """Shard layout in which a block sends one request per range. A multi-shard range has as many relays as shards."""

    ranges: int
    shards_per_range: int

    @classmethod
    def to(cls, shards: int, max_requests: int) -> ShardRouting:
        """Return the routing with the smallest ranges that covers at least ``shards`` shards."""
        shards_per_range = math.ceil(shards / max_requests)
        return cls(math.ceil(shards / shards_per_range), shards_per_range)

    @property
    def shards(self) -> int:
        """The total number of shards."""
        return self.ranges * self.shards_per_range


def score_texts(
    docs: DataFrame,
    learn_from: Column | None = None,
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    max_requests: int = MAX_REQUESTS_PER_BLOCK,
) -> DataFrame:
    """Score each row of ``docs`` with a model trained on the rows where ``learn_from`` is true (default: all).

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Tokens and n-grams are
    identified by 64-bit hashes. The output columns are ``doc_id``, ``learned_from``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``unigram_score`` and ``score`` (the log10 probability of the full
    text at order one and at ``order``), and ``perplexity``. Other columns of ``docs`` are dropped.

    Null text is treated as empty and has only the end token. Duplicate rows are each counted and returned, and null
    or non-unique ids pass through unchanged. With no training rows, every score is 0. Empty input produces empty
    output. Rows are not ranked, so no tie-breaking is needed.
    ``block_bytes`` and ``shard_tokens`` control task memory, and relays are used above ``max_requests`` shards.
    None of the three affects the result.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = prepare_session(docs.sparkSession)
    is_training = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    texts = docs.select(
        col("doc_id").alias("doc_id"),
        is_training.alias("learn"),
        sanitize_text().alias("text"),
    )
    id_type = texts.dtypes[0][1]
    block_schema = f"doc_ids array<{id_type}>, learn array<boolean>, word_keys binary, stream binary, tokens bigint"
    encoded = texts.mapInArrow(partial(_split_into_blocks, block_bytes), block_schema)
    blocks = checkpoint_df(encoded.withColumn("block", monotonically_increasing_id()))
    num_words, num_tokens = (
        blocks.agg(F.sum(F.length("word_keys") / 8), F.sum("tokens")).fillna(0).first()
    )
    word_routing, ngram_routing = (
        ShardRouting.to(int(size) // shard_tokens + 1, max_requests)
        for size in (num_words, num_tokens)
    )
    num_partitions = max(get_parallelism(spark), ngram_routing.shards)

    def apply_per_block(
        func: Callable[[pa.Table, pa.Table], pa.Table],
        responses: DataFrame,
        schema: str,
    ) -> DataFrame:
        grouped_blocks, grouped_responses = (
            df.repartition(num_partitions, "block").groupBy("block")
            for df in (blocks, responses)
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(func, schema)

    word_requests = blocks.mapInArrow(
        partial(_build_word_requests, word_routing.ranges), _REQUEST_SCHEMA
    )
    word_responses = checkpoint_df(
        _serve_requests(word_requests, 1, word_routing, num_partitions)
    )
    totals = word_responses.agg(F.sum("tokens"), F.sum("kinds")).fillna(0).first()

    def fetch_ngram_counts(length: int) -> DataFrame:
        def build_requests(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _build_ngram_requests(block, responses, length, ngram_routing.ranges)

        return _serve_requests(
            apply_per_block(build_requests, word_responses, _REQUEST_SCHEMA),
            length,
            ngram_routing,
            num_partitions,
        )

    scored = apply_per_block(
        lambda block, responses: _score_block(
            block, responses, order, ngram_routing.ranges, smoothing, *totals
        ),
        reduce(
            DataFrame.unionByName,
            map(fetch_ngram_counts, range(2, order + 1)),
            word_responses,
        ),
        f"doc_id {id_type}, learned_from boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "unigram_score double, score double",
    )
    return scored.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_tokens"))
    )


def _serve_requests(
    requests: DataFrame, length: int, routing: ShardRouting, num_partitions: int
) -> DataFrame:
    """Return one response per request for n-grams of the given ``length``."""

    def group_by(rows: DataFrame, key: str) -> GroupedData:
        return rows.repartition(num_partitions, key).groupBy(key)

    def query_shards(df: DataFrame) -> DataFrame:
        return group_by(df, "shard").applyInArrow(
            lambda group: _MergedRequests(group, length).answer(routing.shards),
            _RESPONSE_SCHEMA,
        )

    range_size = routing.shards_per_range
    if range_size == 1:
        return query_shards(requests)
    relayed = checkpoint_df(
        requests.withColumn(
            "relay", col("shard") * range_size + pmod(xxhash64("block"), range_size)
        )
    )
    forwarded = group_by(relayed, "relay").applyInArrow(
        lambda group: _MergedRequests(group, length).pass_on(range_size),
        _REQUEST_SCHEMA,
    )
    cogrouped = group_by(relayed, "relay").cogroup(
        group_by(query_shards(forwarded), "block")
    )
    return cogrouped.applyInArrow(
        lambda group, responses: _MergedRequests(group, length).pass_back(
            responses, range_size
        ),
        _RESPONSE_SCHEMA,
    )


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch]) if remainder else batch
        parts = [rows[chunk] for chunk in chunks(rows["text"], block_bytes)]
        yield from map(_encode_block, parts[:-1])
        remainder = parts[-1:]
    yield from map(_encode_block, remainder)


def _encode_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Encode rows as a block. Frequent words get small ids that fit in one byte; `END` uses the empty string's hash."""
    words = split_words(pc.ascii_lower(rows["text"]))
    frequency = np.bincount(words.ids)
    ranked = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    local_ids = np.zeros(len(frequency), np.int32)
    local_ids[ranked] = np.arange(1, len(ranked) + 1)
    stream = np.insert(local_ids[words.ids], words.bounds, END)
    keys = np.append(
        hash_strings(pa.array([""])), hash_strings(words.vocabulary.take(ranked))
    )
    return pa.record_batch(
        {
            "doc_ids": to_list_array(rows["doc_id"], [0, rows.num_rows]),
            "learn": to_list_array(rows["learn"], [0, rows.num_rows]),
            "word_keys": [keys.tobytes()],
            "stream": varints.pack(stream, np.array([0, len(stream)])),
            "tokens": [len(stream)],
        }
    )


def _decode_block(
    block: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, list[NGrams]]:
    """Decode a single-row block into its token stream, the token count of each text, and its n-grams."""
    stream = varints.unpack(block["stream"])[0].astype(np.int32)
    sizes = np.diff(np.flatnonzero(stream == END))
    train_mask = np.append(
        False, np.repeat(block["learn"].flatten().to_numpy(zero_copy_only=False), sizes)
    )
    word_keys = np.frombuffer(block["word_keys"][0].as_py(), np.uint64)
    return stream, sizes, list(extract_ngrams(stream, word_keys, train_mask, order))


def _build_word_requests(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            block = batch.slice(row_index, 1)
            (unigrams,) = _decode_block(block, 1)[2]
            yield _requests(
                block["block"][0],
                unigrams.keys,
                unigrams.keys[:, None],
                unigrams.counts,
                shards,
            )


def _build_ngram_requests(
    block: pa.Table, word_responses: pa.Table, length: int, shards: int
) -> pa.Table:
    (block,) = block.combine_chunks().to_batches()
    ngrams = _decode_block(block, length)[2]
    word_ids = _spelled(ngrams, word_responses)
    return pa.table(
        _requests(
            block["block"][0], ngrams[-1].keys, word_ids, ngrams[-1].counts, shards
        )
    )


def _spelled(ngrams: Sequence[NGrams], responses: pa.Table) -> np.ndarray:
    """Return one row of global word ids for each of the highest-order ``ngrams``."""
    global_ids = _unpack_responses(responses, 1, "numbers", np.argsort(ngrams[0].keys))
    word_ids = global_ids[:, None]
    for level in ngrams[1:]:
        word_ids = np.column_stack([word_ids[level.history], global_ids[level.word]])
    return word_ids


def _assign_shards(
    keys: np.ndarray, word_ids: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the request order of the n-grams (by shard, then first word id) and their shard ids in that order."""
    shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).astype(
        np.min_scalar_type(shards)
    )
    request_order = np.lexsort((word_ids[:, 0], shard_ids))
    return request_order, shard_ids[request_order]


def _requests(
    sender: pa.Scalar,
    keys: np.ndarray,
    word_ids: np.ndarray,
    counts: np.ndarray,
    shards: int,
    first_shard: int = 0,
) -> pa.RecordBatch:
    """Build one request per target shard with its n-grams' word ids (the first delta-encoded) and counts."""
    request_order, shard_ids = _assign_shards(keys, word_ids, shards)
    first_ids = word_ids[request_order, 0]
    other_ids = word_ids[request_order, 1:]
    bounds = run_bounds(shard_ids)
    deltas = np.diff(first_ids, prepend=first_ids[:1])
    deltas[bounds[:-1]] = first_ids[bounds[:-1]]
    return pa.record_batch(
        {
            "block": pa.repeat(sender, len(bounds) - 1),
            "shard": shard_ids[bounds[:-1]].astype(np.int64) + first_shard,
            "firsts": varints.pack(deltas, bounds),
            "others": varints.pack(other_ids.ravel(), bounds * other_ids.shape[1]),
            "counts": varints.pack(counts[request_order], bounds),
        }
    )


class _MergedRequests:
    """The distinct n-grams in the ``requests`` to one shard or relay, with their counts summed."""

    def __init__(self, requests: pa.Table, length: int) -> None:
        self._requests, self._length = requests, length
        deltas, self._bounds = self._unpacked("firsts")
        starts = self._bounds[:-1]
        first_ids = deltas.cumsum()
        first_ids -= np.repeat(
            first_ids[starts] - deltas[starts], np.diff(self._bounds)
        )
        other_ids = self._unpacked("others")[0].reshape(len(first_ids), length - 1)
        keys = reduce(
            lambda acc, word_id: splitmix64(acc) + word_id, other_ids.T, first_ids
        )
        key_order = np.argsort(keys)
        key_bounds = run_bounds(keys[key_order])
        unique_idx = key_order[key_bounds[:-1]]
        self._keys = splitmix64(keys[unique_idx])
        self._names = np.column_stack([first_ids[unique_idx], other_ids[unique_idx]])
        self._counts = segment_sums(
            self._unpacked("counts")[0].view(np.int64)[key_order], key_bounds
        )
        self._kind = np.empty(len(keys), np.int32)
        self._kind[key_order] = segment_indices(key_bounds)

    def answer(self, shards: int) -> pa.Table:
        """Return a shard's total counts for each request, plus global word ids for unigrams."""
        totals, global_ids = self._counts, None
        if self._length == 1:
            global_ids = (
                np.argsort(np.argsort(-totals, kind="stable")) * shards
                + self._requests["shard"][0].as_py()
            )
        return self._replies(totals, global_ids, np.count_nonzero(totals), totals.sum())

    def pass_on(self, shards: int) -> pa.Table:
        """Build the requests that a relay forwards to the ``shards`` in its range."""
        relay = self._requests["relay"][0]
        first_shard = self._requests["shard"][0].as_py() * shards
        return pa.table(
            _requests(relay, self._keys, self._names, self._counts, shards, first_shard)
        )

    def pass_back(self, responses: pa.Table, shards: int) -> pa.Table:
        """Combine the ``responses`` to `pass_on` into what a single shard owning the whole range would return."""
        request_order, _ = _assign_shards(self._keys, self._names, shards)
        global_ids = (
            _unpack_responses(responses, 1, "numbers", request_order)
            if self._length == 1
            else None
        )
        num_distinct, num_tokens = (
            pc.sum(responses[name]).as_py() for name in ("kinds", "tokens")
        )
        return self._replies(
            _unpack_responses(responses, self._length, "counts", request_order),
            global_ids,
            num_distinct,
            num_tokens,
        )

    def _replies(
        self,
        totals: np.ndarray,
        global_ids: np.ndarray | None,
        num_distinct: int,
        num_tokens: int,
    ) -> pa.Table:
        """Build responses with values in request order. Only the first row carries ``kinds`` and ``tokens``."""
        num_requests = self._requests.num_rows

        def pack_in_request_order(values: np.ndarray | None) -> pa.Array:
            return (
                pa.nulls(num_requests, pa.binary())
                if values is None
                else varints.pack(values[self._kind], self._bounds)
            )

        is_first = np.arange(num_requests) == 0
        return pa.table(
            {
                "block": self._requests["block"],
                "length": np.full(num_requests, self._length, np.int32),
                "shard": self._requests["shard"],
                "counts": pack_in_request_order(totals),
                "numbers": pack_in_request_order(global_ids),
                "kinds": is_first * num_distinct,
                "tokens": is_first * num_tokens,
            }
        )

    def _unpacked(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        return varints.unpack(self._requests[column].combine_chunks())


def _unpack_responses(
    responses: pa.Table, length: int, column: str, request_order: np.ndarray
) -> np.ndarray:
    """Unpack a response ``column`` for n-grams of one length, mapping ``request_order`` back to the original order."""
    packed = responses.filter(pc.equal(responses["length"], length)).sort_by("shard")[
        column
    ]
    values = np.empty(len(request_order), np.int64)
    values[request_order] = varints.unpack(packed.combine_chunks())[0]
    return values


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    order: int,
    shards: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    (block,) = block.combine_chunks().to_batches()
    stream, sizes, ngrams = _decode_block(block, order)
    counts = [_unpack_responses(responses, 1, "counts", np.argsort(ngrams[0].keys))]
    for length, level in enumerate(ngrams[1:], 2):
        request_order, _ = _assign_shards(
            level.keys, _spelled(ngrams[:length], responses), shards
        )
        counts.append(_unpack_responses(responses, length, "counts", request_order))
    automaton = NGramAutomaton(ngrams, counts, train_tokens, vocab_size, smoothing)
    bounds = bounds_from_sizes(sizes)
    return pa.table(
        {
            "doc_id": block["doc_ids"].flatten(),
            "learned_from": block["learn"].flatten(),
            "n_tokens": sizes,
            "n_known": segment_sums((counts[0] > 0)[stream[1:]], bounds),
            "train_tokens": np.full(len(sizes), train_tokens),
            "unigram_score": segment_sums(automaton.word_weights[stream[1:]], bounds),
            "score": segment_sums(automaton.traverse(stream)[1:], bounds),
        }
    )
