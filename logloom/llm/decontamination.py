"""Benchmark contamination detection: generate candidates by joining on seed n-grams, then verify them with `tiling`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from logloom.llm.arrays import (
    to_list_array,
    bounds_from_sizes,
    chunks,
    find_in_sorted,
    ranges,
    run_bounds,
    segment_sums,
)
from logloom.llm.frames import (
    DOC_KEY,
    LookupTable,
    doc_key,
    apply_text_udf,
    checkpoint_df,
    share,
    sanitize_text,
    with_struct_fields,
    join_doc_results,
)
from logloom.llm.tiling import Tile, TilingConfig, TokenHashes, tokenize_and_hash
from logloom.operators.skew import salted_join

MAX_INDEX_BYTES = 8 << 20

_BYTES_PER_ITEM = 32
_MAX_FILTER_BITS = 30
_MAX_RARE_SEED_OCCURRENCES = 32
_OVERLAP_SCHEMA = (
    "coverage double, tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Annotate every row of ``docs_df`` with its overlap with ``benchmark_df`` (``item_id``, ``text``).

    Adds ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and ``tiles`` of the item with the highest
    coverage (null, 0 and an empty array if none match). Ties go to the smaller id. Existing columns with these names
    are replaced. Duplicate rows and rows with a null or non-unique id are each evaluated on their own text, and empty
    input produces empty output. See `find_overlaps` for the matching rules.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    overlaps_df = find_overlaps(docs_df, benchmark_df, tiling, max_index_bytes)
    results_df = overlaps_df.groupBy(DOC_KEY).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return join_doc_results(
        docs_df,
        LookupTable(results_df, DOC_KEY, weight=size("best.tiles")),
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        item_id=col("best.item_id"),
        coverage=coalesce("best.coverage", lit(0.0)),
        tiles=coalesce("best.tiles", array()),
    )


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per matching document and item, with ``doc_key``, ``item_id``, ``coverage`` and ``tiles``.

    Full texts are compared using the tokens from `tokenize_and_hash`. On either side, texts that are null or have no
    tokens never match, and duplicate rows count once. Even single-word items are searched for, so filter out items
    that are too short to be meaningful.

    A benchmark of up to ``max_index_bytes`` is broadcast; a larger one uses a shuffle join, with the same result.
    Either way, the corpus is scanned for seeds only once, regardless of benchmark size.
    """
    items_df = benchmark_df.select("item_id", sanitize_text().alias("text")).distinct()
    items_df = checkpoint_df(
        items_df.select(
            struct("item_id", xxhash64("text").alias("item_hash")).alias("item"), "text"
        )
    )
    if (
        items_df.agg(zeroifnull(F.sum(octet_length("text") + _BYTES_PER_ITEM))).first()[
            0
        ]
        <= max_index_bytes
    ):
        broadcast_index = share(
            docs_df.sparkSession, _SeedIndex(items_df.toArrow(), tiling)
        )
        schema = (
            f"overlaps array<struct<item {items_df.dtypes[0][1]}, {_OVERLAP_SCHEMA}>>"
        )
        matches = apply_text_udf(
            lambda texts: {"overlaps": broadcast_index.value.overlaps(texts)},
            schema,
            sanitize_text(),
        )
        overlaps_df = docs_df.select(doc_key(), inline(matches["overlaps"]))
    else:
        overlaps_df = _find_overlaps_by_join(
            docs_df.select(doc_key(), sanitize_text().alias("doc_text")),
            items_df,
            tiling,
        )
    return overlaps_df.distinct().select(DOC_KEY, "item.item_id", "coverage", "tiles")


class _SeedFilter:
    """A bitmap prefilter indexed by the leading bits of benchmark seeds of the given ``widths``. At most 128 MiB."""

    def __init__(self, seeds: int, widths: Sequence[int]) -> None:
        prefix_bits = min(_MAX_FILTER_BITS, seeds.bit_length() + 6)
        self.shift = 64 - prefix_bits
        self.words = np.zeros(1 << prefix_bits - 6, np.uint64)
        self._widths = list(widths) or [1]

    def add(self, seeds: np.ndarray) -> None:
        bit_indices = seeds >> self.shift
        np.bitwise_or.at(self.words, bit_indices >> 6, 1 << (bit_indices & 63))

    def passing(self, tokens: TokenHashes) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct seeds that may occur in the benchmark, along with the per-text bounds."""
        matches = []
        for width in self._widths:
            seeds, _, text_indices = tokens.seeds(width)
            bit_indices = seeds >> self.shift
            match_indices = np.flatnonzero(
                self.words[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            matches.append((seeds[match_indices], text_indices[match_indices]))
        seeds, text_indices = map(np.concatenate, zip(*matches))
        order = np.lexsort([seeds, text_indices])
        unique_indices = order[run_bounds(seeds[order], text_indices[order])[:-1]]
        return seeds[unique_indices], bounds_from_sizes(
            np.bincount(text_indices[unique_indices], minlength=len(tokens.bounds) - 1)
        )


class _SeedIndex:
    """The tokens of a small benchmark, with an inverted index from each distinct seed to its start positions."""

    def __init__(self, items: pa.Table, tiling: TilingConfig) -> None:
        self._tiling = tiling
        self._items = items["item"]
        self._tokens = tokenize_and_hash(items["text"].combine_chunks())
        self._lengths = np.diff(self._tokens.bounds)
        self._widths = tiling.widths(self._lengths)
        seeds, starts, item_indices = self._tokens.seeds(self._widths)
        order = np.argsort(seeds)
        self._places = starts[order].astype(np.int32)
        self._seed_bounds = run_bounds(seeds[order])
        self._seeds = seeds[order][self._seed_bounds[:-1]]
        self._filter = _SeedFilter(
            len(self._seeds), np.unique(self._widths[item_indices])
        )
        self._filter.add(self._seeds)

    def overlaps(self, texts: pa.Array) -> list[list[dict]]:
        """Return the benchmark items found in each text."""
        tokens = tokenize_and_hash(texts)
        filtered_seeds, bounds = self._filter.passing(tokens)
        seed_indices = find_in_sorted(self._seeds, filtered_seeds)
        matches = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(segment_sums(seed_indices >= 0, bounds)):
            text_seed_indices = seed_indices[bounds[text_idx] : bounds[text_idx + 1]]
            for item_idx in self._candidates(text_seed_indices[text_seed_indices >= 0]):
                if overlap := self._tiling.overlap(
                    self._tokens.of(item_idx), tokens.of(text_idx)
                ):
                    matches[text_idx].append(
                        {"item": self._items[item_idx].as_py(), **overlap}
                    )
        return matches

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the items these seeds cover to ``min_coverage``. Tiles consist of seeds, so no other item can match."""
        starts = self._seed_bounds[seeds]
        positions = np.sort(
            self._places[ranges(starts, self._seed_bounds[seeds + 1] - starts)]
        )
        item_indices = np.searchsorted(self._tokens.bounds, positions, "right") - 1
        covered_tokens = np.minimum(
            np.diff(positions, append=self._tokens.bounds[-1]),
            self._widths[item_indices],
        )
        item_bounds = run_bounds(item_indices)
        items = item_indices[item_bounds[:-1]]
        return items[
            segment_sums(covered_tokens, item_bounds) / self._lengths[items]
            >= self._tiling.min_coverage
        ]


def _find_overlaps_by_join(
    texts: DataFrame, items: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Join-based equivalent of `_SeedIndex`. Only seeds that pass the filter and candidate texts are shuffled."""
    seed_struct = apply_text_udf(
        partial(_extract_item_seeds, tiling),
        "length bigint, width bigint, seeds array<bigint>",
        col("text"),
    )
    item_seeds_df = checkpoint_df(with_struct_fields(items, seed_struct).drop("text"))
    positions_df = item_seeds_df.select(
        "item", "length", "width", posexplode("seeds").alias("place", "seed")
    )

    # A seed shared by many items would pair them all with every document that contains it. To avoid this fan-out,
    # assume frequent seeds match, but only for items where those seeds alone cannot reach the minimum coverage.
    frequent_seeds = LookupTable(
        positions_df.groupBy("seed")
        .count()
        .filter(col("count") > _MAX_RARE_SEED_OCCURRENCES),
        "seed",
    )
    with_counts_df = frequent_seeds.onto(positions_df, "item", "left")
    frequent_by_item = with_counts_df.dropna(subset=["count"]).groupBy(
        "item", "length", "width"
    )
    assumed_df = frequent_by_item.agg(collect_list("place").alias("granted")).filter(
        ~_meets_min_coverage("granted", tiling)
    )
    assumed_df = checkpoint_df(assumed_df.select("item", "granted"))
    required_df = with_counts_df.join(assumed_df, "item", "left").filter(
        "count IS NULL OR granted IS NULL"
    )
    index_df = checkpoint_df(required_df.select(positions_df.columns))

    seed_filter = share(texts.sparkSession, _build_seed_filter(index_df))

    def filter_seeds(chunk: pa.Array) -> dict[str, pa.Array]:
        seeds, bounds = seed_filter.value.passing(tokenize_and_hash(chunk))
        return {"seeds": to_list_array(seeds.view(np.int64), bounds)}

    doc_seeds_df = checkpoint_df(
        texts.select(
            DOC_KEY,
            apply_text_udf(filter_seeds, "seeds array<bigint>", col("doc_text")).alias(
                "own"
            ),
        )
    )
    seed_matches_df = salted_join(
        doc_seeds_df.select(DOC_KEY, explode("own.seeds").alias("seed")),
        index_df,
        ["seed"],
        [DOC_KEY],
    )
    pairs_df = checkpoint_df(
        seed_matches_df.groupBy(DOC_KEY, "item", "length", "width").agg(
            collect_set("place").alias("found")
        )
    )
    with_assumed_df = LookupTable(assumed_df, "item", size("granted")).onto(
        pairs_df, DOC_KEY, "left"
    )
    candidates_df = with_assumed_df.filter(
        _meets_min_coverage(concat("found", coalesce("granted", array())), tiling)
    )
    with_text_df = checkpoint_df(
        LookupTable(candidates_df.select(DOC_KEY, "item"), DOC_KEY).onto(texts, DOC_KEY)
    )
    schema = f"{with_text_df.select(DOC_KEY, 'item').schema.toNullable().toDDL()}, {_OVERLAP_SCHEMA}"
    return salted_join(with_text_df, items, ["item"], [DOC_KEY]).mapInArrow(
        partial(_tile_pairs, tiling), schema
    )


def _extract_item_seeds(
    tiling: TilingConfig, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    tokens = tokenize_and_hash(texts)
    lengths = np.diff(tokens.bounds)
    seeds, _, item_indices = tokens.seeds(tiling.widths(lengths))
    seed_lists = to_list_array(
        seeds.view(np.int64),
        bounds_from_sizes(np.bincount(item_indices, minlength=len(texts))),
    )
    return {"length": lengths, "width": tiling.widths(lengths), "seeds": seed_lists}


def _meets_min_coverage(positions: Column | str, tiling: TilingConfig) -> Column:
    """Check whether ``width``-token spans at these distinct positions cover enough of an item's ``length``."""
    sorted_positions = sort_array(positions)
    covered_tokens = zip_with(
        sorted_positions,
        F.slice(sorted_positions, 2, size(sorted_positions)),
        lambda pos, next_pos: least(next_pos - pos, "width"),
    )
    return (
        aggregate(covered_tokens, lit(0.0), lambda acc, x: acc + x) / col("length")
        >= tiling.min_coverage
    )


def _build_seed_filter(index_df: DataFrame) -> _SeedFilter:
    seed_filter = _SeedFilter(*index_df.agg(count("*"), collect_set("width")).first())
    bit_index = shiftrightunsigned("seed", seed_filter.shift).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    word_indices, words = (
        index_df.groupBy(shiftright(bit_index, 6))
        .agg(bit_or(bit_mask))
        .toArrow()
        .columns
    )
    seed_filter.words[word_indices.to_numpy()] = words.to_numpy().view(np.uint64)
    return seed_filter


def _tile_pairs(
    tiling: TilingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_type = pa.struct([(name, pa.int32()) for name in Tile._fields])
    overlap_type = pa.struct(
        [("coverage", pa.float64()), ("tiles", pa.list_(tile_type))]
    )
    for batch in batches:
        for pairs in (batch[chunk] for chunk in chunks(batch["doc_text"])):
            item_tokens, doc_tokens = tokenize_and_hash(
                pairs["text"]
            ), tokenize_and_hash(pairs["doc_text"])
            overlaps = pa.array(
                (
                    tiling.overlap(item_tokens.of(i), doc_tokens.of(i))
                    for i in range(len(pairs))
                ),
                overlap_type,
            )
            columns = {
                DOC_KEY: pairs[DOC_KEY],
                "item": pairs["item"],
                **dict(zip(overlap_type.names, overlaps.flatten())),
            }
            yield pa.record_batch(columns).filter(overlaps.is_valid())
