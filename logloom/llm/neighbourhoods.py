"""Find near-duplicate links among highly similar texts, such as templated pages, without materializing all pairs.

The input is a set of posting lists, where every missing link connects an *outsider* of a list to another text in that
list. Texts are partitioned into *blocks* of bounded size. The texts that could link two blocks, or a block to itself,
form a *neighbourhood*, which one task compares exactly, so the links do not depend on the block boundaries.

Cost is linear in the number of *families*, the connected components of texts that share lists. Within a family it can
be quadratic in the number of blocks, but a task holds only two blocks, and a pass shuffles a text at most 16 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    least,
    octet_length,
    shiftleft,
    struct,
)

from logloom.llm.arrays import segment_indices, run_bounds, splitmix64, segment_sums
from logloom.llm.components import connected_components
from logloom.llm.frames import LookupTable, packed, checkpoint_df
from logloom.llm.probminhash import Shingles, probability_jaccard, weighted_shingles
from logloom.operators.running import running_sum, with_running_aggregates
from logloom.session import get_parallelism

NEIGHBOURHOOD_BYTES = 16 << 20

_DISTANCES_PER_PASS = 8
_BYTES_PER_TEXT = 8 << 10
_COLUMNS_PER_STEP = 1024


def assign_blocks(postings: DataFrame, texts: DataFrame) -> LookupTable:
    """Assign a ``family`` and ``block`` to each ``node`` in ``postings``. The blocks of a family are consecutive.

    ``postings`` has ``shingle`` (the posting list key), ``node``, ``class`` and ``is_outsider``; ``texts`` has ``node``
    and ``text``. A family's outsiders are sorted together, because two blocks without outsiders need no comparison.
    """
    min_nodes = LookupTable(
        postings.groupBy("shingle").agg(F.min("node").alias("first")), "shingle"
    )
    families = connected_components(
        min_nodes.onto(postings, "node").select("node", "first").distinct()
    )
    nodes = postings.groupBy("node", "class").agg(
        F.max("is_outsider").alias("is_outsider")
    )
    sizes = texts.select("node", (octet_length("text") + _BYTES_PER_TEXT).alias("size"))
    sized_nodes = (
        nodes.join(sizes, "node")
        .join(families, "node", "left")
        .withColumn("family", coalesce("root", "node"))
    )
    with_offsets = with_running_aggregates(
        checkpoint_df(sized_nodes),
        [],
        ["family", "is_outsider", "class", "node"],
        end=running_sum("size"),
    )
    block = floor((col("end") - col("size")) / (NEIGHBOURHOOD_BYTES // 2))
    return LookupTable(
        with_offsets.select("node", "family", block.alias("block")), "node"
    )


def plan_passes(blocks: LookupTable) -> list[range]:
    """Split all possible distances between two blocks of the same family into ranges, one per pass."""
    spans = blocks.rows.groupBy("family").agg(
        (F.max("block") - F.min("block") + 1).alias("span")
    )
    max_span = spans.agg(F.max("span")).first()[0] or 0
    return [
        range(start, start + _DISTANCES_PER_PASS)
        for start in range(0, max_span, _DISTANCES_PER_PASS)
    ]


def assign_neighbourhoods(
    postings: DataFrame, texts: DataFrame, blocks: LookupTable, distances: range
) -> DataFrame:
    """Return each text with its ``class`` and a ``neighbourhood``, once per candidate block at these ``distances``."""
    entries = blocks.onto(postings, "shingle")
    list_blocks = entries.groupBy("shingle", "block").agg(
        F.max("is_outsider").alias("has_outsider")
    )
    list_window = Window.partitionBy("shingle").orderBy("block")
    other_blocks = collect_list(struct(col("block").alias("other"), "has_outsider"))
    preceding = other_blocks.over(
        list_window.rangeBetween(-distances[-1], -distances[0])
    )
    following = other_blocks.over(list_window.rangeBetween(distances[0], distances[-1]))
    with_nearby = entries.join(
        list_blocks.select(
            "shingle", "block", concat(preceding, following).alias("near")
        ),
        ["shingle", "block"],
    )
    candidates = with_nearby.select(
        "node", "class", "block", "is_outsider", inline("near")
    ).filter("is_outsider OR has_outsider")
    neighbourhood = shiftleft(least("block", "other"), 32) + greatest("block", "other")
    return texts.join(
        candidates.select(
            "node", "class", neighbourhood.alias("neighbourhood")
        ).distinct(),
        "node",
    )


def find_neighbourhood_links(
    placed: DataFrame, shingle_width: int, threshold: float
) -> DataFrame:
    """Return enough verified pairs (``node``, ``other``) to connect all classes linked within a neighbourhood."""

    def find_links(members: pa.Table) -> pa.Table:
        shingles = weighted_shingles(members["text"].combine_chunks(), shingle_width)
        pairs = np.array(
            list(
                _find_spanning_links(
                    shingles, members["class"].to_numpy().copy(), threshold
                )
            ),
            int,
        )
        return pa.table(
            list(members["node"].to_numpy()[pairs.reshape(-1, 2).T]),
            names=["node", "other"],
        )

    # Repartition explicitly: similar texts compress so well that Spark's size-based partitioning would use too few tasks.
    repartitioned = placed.repartition(
        get_parallelism(placed.sparkSession), "neighbourhood"
    )
    return packed(
        repartitioned.groupBy("neighbourhood").applyInArrow(
            find_links, "node bigint, other bigint"
        )
    )


def _find_spanning_links(
    shingles: Shingles, classes: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield verified pairs of text indices that merge two classes, updating ``classes`` in place.

    Pairs are pruned by an upper bound: if shared shingles make up fractions p and q of two texts' weights, their
    similarity is at most 1 / (1/p + 1/q - 1). The bound is exact for equal weights, so nearly every pair that reaches
    verification merges two classes.
    """
    overlap = _shared_weight_matrix(shingles)
    is_candidate = overlap * overlap.T * (1 + threshold) > threshold * (
        overlap + overlap.T
    )
    for i, row in enumerate(is_candidate):
        for j in np.flatnonzero(row[:i] & (classes[:i] != classes[i])):
            classes_differ = classes[i] != classes[j]
            if (
                classes_differ
                and probability_jaccard(shingles.of(i), shingles.of(j)) > threshold
            ):
                classes[classes == classes[j]] = classes[i]
                yield i, j


def _shared_weight_matrix(shingles: Shingles) -> np.ndarray:
    """For each pair of distinct texts, compute the fraction of the first's weight in shingles shared with the second.

    This is a matrix product in which shingles that occur in the same set of texts are collapsed into one column.
    """
    n_texts = len(shingles.bounds) - 1
    order = np.argsort(shingles.hashes)
    text_indices = segment_indices(shingles.bounds)[order]
    runs = run_bounds(shingles.hashes[order])
    weights = (
        shingles.weights[order]
        / segment_sums(shingles.weights, shingles.bounds)[text_indices]
    )
    text_set_hashes = np.add.reduceat(
        splitmix64(text_indices.astype(np.uint64) + 1), runs[:-1]
    )
    is_shared = np.repeat(np.diff(runs) > 1, np.diff(runs))
    columns = np.unique(
        np.repeat(text_set_hashes, np.diff(runs))[is_shared], return_inverse=True
    )[1]
    steps = columns // _COLUMNS_PER_STEP
    cells = text_indices[is_shared] * _COLUMNS_PER_STEP + columns % _COLUMNS_PER_STEP

    overlap = np.zeros((n_texts, n_texts))
    weights = weights[is_shared]
    for step in np.unique(steps):
        step_weights = np.bincount(
            cells[steps == step], weights[steps == step], n_texts * _COLUMNS_PER_STEP
        ).reshape(n_texts, -1)
        overlap += step_weights @ np.sign(step_weights).T
    return overlap
