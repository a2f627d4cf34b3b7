"""Near-duplicate document clustering using banded ProbMinHash signatures (LSH) and exact verification.

1. Identical texts collapse into one *node*, their 64-bit hash, so exact duplicates add no cost to later steps.
2. Nodes whose signatures agree in a band share a bucket. Each is compared only with the bucket's smallest node,
   which keeps the number of pairs linear in the bucket size.
3. If that does not connect a whole bucket, its remaining nodes may still match each other. `_PrefixFilter` prunes
   most of them with exact filters and pairs each of the rest with its most likely matches.
4. `assign_neighbourhoods` co-locates any two texts that could still merge two clusters, without generating pairs.
5. The clusters are the connected components of the verified links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    rank,
    struct,
    when,
)

from logloom.llm.arrays import to_list_array, chunks, segment_sums
from logloom.llm.components import connected_components
from logloom.llm.frames import (
    DOC_KEY,
    TEXT_HASH,
    LookupTable,
    packed,
    apply_text_udf,
    prepare_session,
    text_hash,
    sanitize_text,
    join_doc_results,
)
from logloom.llm.neighbourhoods import (
    assign_blocks,
    find_neighbourhood_links,
    assign_neighbourhoods,
    plan_passes,
)
from logloom.llm.probminhash import band_keys, probability_jaccard, weighted_shingles
from logloom.operators.skew import salted_join

_ROUNDING = 1e-9
_PROFILE = ("share", "left", "unit", "excess")


@dataclass(frozen=True)
class MatchConfig:
    """Texts are linked if the probability Jaccard similarity of their weighted shingles is at least ``threshold``.

    A pair with similarity s shares no band, and may be missed, with probability (1 - s ** rows_per_band) ** bands.
    With the defaults, that is 6e-5 at 0.8 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6


def group_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Assign each row of ``docs`` to a cluster of rows that are transitively linked by full-text similarity.

    Adds ``class_id`` (the smallest ``doc_id`` in the cluster), ``class_size`` (its row count) and ``is_first``
    (whether this is that document), replacing any columns with those names. Null ids sort last, and ties between
    texts with the same id go to the smaller hash. Duplicate rows are all returned with the same result. Null, empty
    and blank texts form one cluster, a text shorter than a shingle matches only texts with the same words, and empty
    input produces empty output.
    """
    prepare_session(docs.sparkSession)
    bands = apply_text_udf(
        partial(_compute_lsh_bands, matching), "bands array<bigint>", sanitize_text()
    )["bands"]
    signatures = docs.select(
        text_hash().alias("node"), col("doc_id").alias("id"), bands.alias("bands")
    )
    node_aggs = (
        F.min("id").alias("id"),
        count("*").alias("rows"),
        first("bands").alias("bands"),
    )
    nodes = packed(signatures.groupBy("node").agg(*node_aggs))

    clustered = _with_class(
        nodes.drop("bands"), _cluster_texts(docs, nodes, matching), "id"
    )
    representative = F.min(struct(col("id").isNull(), "id", "node")).alias("first")
    clusters = (
        clustered.groupBy("class")
        .agg(F.sum("rows").alias("size"), representative)
        .filter(col("size") > 1)
    )
    assignments = (
        LookupTable(clusters, "class")
        .onto(clustered, "node")
        .select(col("node").alias(TEXT_HASH), "size", "first")
    )
    is_singleton = col("size").isNull()
    doc_id = col(DOC_KEY)["doc_id"]
    return join_doc_results(
        docs,
        LookupTable(assignments, TEXT_HASH),
        class_id=when(is_singleton, doc_id).otherwise(col("first.id")),
        class_size=coalesce("size", lit(1)),
        is_first=is_singleton
        | (doc_id.eqNullSafe(col("first.id")) & (col(TEXT_HASH) == col("first.node"))),
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep a single copy of the first row of each `group_near_duplicates` cluster, with its original columns."""
    clustered = group_near_duplicates(
        docs.select("doc_id", "text", struct("*").alias("row")), matching
    )
    first_rows = clustered.filter("is_first")
    singletons = first_rows.filter(col("class_size") == 1)
    representatives = first_rows.filter(col("class_size") > 1)
    deduplicated = representatives.groupBy("doc_id", text_hash()).agg(
        first("row").alias("row")
    )
    return singletons.select("row.*").union(deduplicated.select("row.*"))


def _cluster_texts(
    docs: DataFrame, nodes: DataFrame, matching: MatchConfig
) -> LookupTable:
    """Return the component ``root`` of each ``node`` that is connected to a smaller one."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("other"), count("*").alias("size")
    )
    shared_buckets = LookupTable(buckets.filter(col("size") > 1), "bucket")
    candidates = packed(
        shared_buckets.onto(members, "node").filter(col("node") != col("other"))
    )

    candidate_nodes = LookupTable(
        candidates.select(explode(array("node", "other")).alias("node")).distinct(),
        "node",
    )
    candidate_docs = candidate_nodes.onto(
        docs.select(text_hash().alias("node"), "doc_id", sanitize_text().alias("text")),
        "doc_id",
    )
    texts = packed(candidate_docs.groupBy("node").agg(first("text").alias("text")))
    links = _verified(candidates, texts, matching)
    roots = LookupTable(connected_components(links), "node")

    by_bucket = _with_class(candidates, roots, "bucket").groupBy("bucket")
    mixed_buckets = by_bucket.agg(
        (F.min("class") != F.max("class")).alias("is_mixed")
    ).filter("is_mixed")
    unresolved = LookupTable(
        LookupTable(mixed_buckets, "bucket")
        .onto(candidates, "node")
        .select("node")
        .distinct(),
        "node",
    )
    if unresolved.size:
        texts = packed(unresolved.onto(texts, "node"))
        prefix_filter = _PrefixFilter(texts, matching)
        roots = _merge_components(
            roots, _verified(prefix_filter.with_best_partner(roots), texts, matching)
        )
        roots = _resolve_remaining_links(roots, prefix_filter, texts, matching)
    return roots


def _resolve_remaining_links(
    roots: LookupTable,
    prefix_filter: _PrefixFilter,
    texts: DataFrame,
    matching: MatchConfig,
) -> LookupTable:
    """Merge all remaining links among ``texts`` into ``roots``. Clusters merged in one pass are not compared again."""
    candidates = packed(prefix_filter.still_hopeful(roots))
    roots_snapshot = roots
    if candidates.isEmpty():
        return roots
    blocks = assign_blocks(candidates, texts)
    for distances in plan_passes(blocks):
        if roots is not roots_snapshot:
            candidates = packed(prefix_filter.still_hopeful(roots))
            roots_snapshot = roots
        assignments = assign_neighbourhoods(candidates, texts, blocks, distances)
        roots = _merge_components(
            roots,
            find_neighbourhood_links(
                assignments, matching.shingle_words, matching.threshold - _ROUNDING
            ),
        )
    return roots


def _merge_components(roots: LookupTable, links: DataFrame) -> LookupTable:
    return (
        LookupTable(connected_components(roots.rows.union(links)), "node")
        if links.count()
        else roots
    )


class _PrefixFilter:
    """Exact prefix and positional filters for links between different clusters among ``texts``.

    Each text's shingles are sorted by ascending frequency. Two texts share nothing before their first common
    shingle, which bounds their similarity (`_could_match`). A text is therefore indexed only under its prefix, with
    a *profile* of the shingles remaining at each position. Common passages sort last and are rarely indexed, and a
    posting list within a single cluster, as is typical for a large group of near-duplicates, yields no pairs.
    """

    def __init__(self, texts: DataFrame, matching: MatchConfig) -> None:
        self._threshold = matching.threshold - _ROUNDING
        schema = "total double, shingles array<struct<shingle: bigint, weight: double>>"
        shingles_col = apply_text_udf(
            partial(_compute_shingle_lists, matching), schema, col("text")
        ).alias("listed")
        shingle_lists = packed(texts.select("node", shingles_col))
        shingles = shingle_lists.select(
            "node", (1 / col("listed.total")).alias("unit"), inline("listed.shingles")
        )
        frequencies = shingles.groupBy("shingle").count().filter(col("count") > 1)
        shared_shingles = salted_join(shingles, frequencies, ["shingle"], ["node"])

        frequency_window = Window.partitionBy("node").orderBy(
            desc("count"), desc("shingle")
        )
        share = F.sum("weight").over(
            frequency_window.rowsBetween(Window.unboundedPreceding, 0)
        ) * col("unit")
        ranked = shared_shingles.withColumns(
            {"share": share, "left": rank().over(frequency_window)}
        )
        prefixes = ranked.withColumn("excess", col("share") - col("left") * col("unit"))
        self._prefixes = packed(
            prefixes.filter(col("share") >= self._threshold).select(
                "shingle", "node", *_PROFILE
            )
        )

    def with_best_partner(self, roots: LookupTable) -> DataFrame:
        """Pair each text with the one in its posting list with the largest remaining share. This finds most merges."""
        _, mixed_postings = self._mixed_lists(roots)
        best = col("best")
        pairs = mixed_postings.filter(
            (col("class") != best["class"]) & self._could_match(struct(*_PROFILE), best)
        )
        return pairs.select("node", best["node"].alias("other"))

    def still_hopeful(self, roots: LookupTable) -> DataFrame:
        """Return the postings (``shingle``, ``node``, ``class``) that could still link to another cluster.

        One end of such a link is flagged ``is_outsider``: it is outside the largest cluster in its posting list and
        could match the list's upper-bound profile (the maximum of each field). The other end could match the
        upper-bound profile of the list's outsiders.
        """
        postings, mixed_postings = self._mixed_lists(roots)
        profile = struct(*_PROFILE)
        max_profile = struct(*(F.max(name).alias(name) for name in _PROFILE))
        outsiders = mixed_postings.filter(
            (col("class") != col("largest")) & self._could_match(profile, col("ideal"))
        )
        upper_bounds = LookupTable(
            outsiders.groupBy("shingle").agg(max_profile.alias("outsider")), "shingle"
        )
        partners = upper_bounds.onto(postings, "node").filter(
            self._could_match(profile, col("outsider"))
        )
        columns = ("shingle", "node", "class")
        return partners.select(*columns, lit(False).alias("is_outsider")).union(
            outsiders.select(*columns, lit(True))
        )

    def _mixed_lists(self, roots: LookupTable) -> tuple[DataFrame, DataFrame]:
        """Return all postings with their cluster, and those in multi-cluster lists joined with per-list statistics."""
        postings = _with_class(self._prefixes, roots, "shingle")
        max_aggs = [F.max(name).alias(name) for name in _PROFILE]
        best = F.max(struct(*_PROFILE, "node", "class")).alias("best")
        cluster_stats = postings.groupBy("shingle", "class").agg(
            count("*").alias("size"), best, *max_aggs
        )
        list_stats = cluster_stats.groupBy("shingle").agg(
            count("*").alias("classes"),
            max_by("class", struct("size", "class")).alias("largest"),
            F.max("best").alias("best"),
            struct(*max_aggs).alias("ideal"),
        )
        return postings, LookupTable(
            list_stats.filter(col("classes") > 1), "shingle", lit(3)
        ).onto(postings, "node")

    def _could_match(self, profile_a: Column, profile_b: Column) -> Column:
        """Check whether the upper bound on the similarity of two profiles reaches the threshold.

        If shared shingles make up fractions p and q of two texts' weights, the bound is 1 / (1/p + 1/q - 1).
        A profile has ``left`` remaining shingles, which make up a ``share`` of its text's weight. Each weighs at
        least one ``unit``, and ``excess`` is their total weight above that minimum. A text cannot share more
        shingles than the other has remaining.
        """
        p = least(
            profile_a["share"],
            profile_a["excess"] + profile_a["unit"] * profile_b["left"],
        )
        q = least(
            profile_b["share"],
            profile_b["excess"] + profile_b["unit"] * profile_a["left"],
        )
        return 1 / p + 1 / q - 1 <= 1 / self._threshold


def _with_class(df: DataFrame, roots: LookupTable, salt_col: str) -> DataFrame:
    return (
        roots.onto(df, salt_col, "left")
        .withColumn("class", coalesce("root", "node"))
        .drop("root")
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the candidate pairs (``node``, ``other``) whose exact similarity meets the threshold."""
    ordered = candidates.select(greatest("node", "other"), least("node", "other")).toDF(
        "node", "other"
    )
    pairs = packed(ordered.distinct())
    if pairs.isEmpty():
        return pairs
    with_node_text = salted_join(pairs, texts, ["node"], ["other"])
    with_both_texts = salted_join(
        with_node_text,
        texts.toDF("other", "other_text"),
        ["other"],
        ["node"],
        sample_from=pairs,
    )
    return packed(
        with_both_texts.mapInArrow(
            partial(_filter_similar_pairs, matching), "node bigint, other bigint"
        )
    )


def _filter_similar_pairs(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            pairs = batch[chunk]
            texts = pc.dictionary_encode(
                pa.concat_arrays([pairs["text"], pairs["other_text"]])
            )
            shingles = weighted_shingles(texts.dictionary, matching.shingle_words)
            pair_indices = texts.indices.to_numpy().reshape(2, -1)
            similarities = [
                probability_jaccard(shingles.of(left), shingles.of(right))
                for left, right in pair_indices.T
            ]
            yield pairs.select(["node", "other"]).filter(
                pc.greater(similarities, matching.threshold - _ROUNDING)
            )


def _compute_lsh_bands(matching: MatchConfig, texts: pa.Array) -> dict[str, list]:
    shingles = weighted_shingles(texts, matching.shingle_words)
    return {"bands": list(band_keys(shingles, matching.bands, matching.rows_per_band))}


def _compute_shingle_lists(
    matching: MatchConfig, texts: pa.Array
) -> dict[str, pa.Array]:
    hashes, weights, bounds = weighted_shingles(texts, matching.shingle_words)
    shingles = pa.StructArray.from_arrays(
        [hashes.view("int64"), weights], ["shingle", "weight"]
    )
    return {
        "total": segment_sums(weights, bounds),
        "shingles": to_list_array(shingles, bounds),
    }
