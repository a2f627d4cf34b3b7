"""Build a trie of shared conversation prefixes and compute the tokens saved by processing each prefix only once.

A node ID is a 128-bit hash of its turns, the XOR of one hash per (turn, depth) pair, so it can be computed without
traversing from the root. Subtree totals are rolled up in depth bands. Everything runs in native Spark operators,
and no step materializes a whole conversation, or all the members or children of a node.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lead,
    length,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from logloom.llm.frames import checkpoint_df, prepare_session, sanitize_text
from logloom.operators.running import (
    RunningAggregate,
    row_number,
    with_running_aggregates,
)
from logloom.operators.skew import salted_join

BAND_HEIGHT = 16

_HASH_FIELDS = ("high", "low")
_NODE_COLUMNS = ("node", "depth", "ancestors")


class Trie(NamedTuple):
    """The output DataFrames of `build_trie`, which documents their columns."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    band_height: int = BAND_HEIGHT,
) -> Trie:
    """Build a trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and any ``conversations`` without turns.

    Each distinct prefix of turns, compared by role and full text, is a node; the root is the empty prefix. A node's
    members are the conversations that start with its prefix. ``nodes`` has one row per ``node``, with:

    - its ``parent`` and ``depth``, its minimum member ``conv_id`` and that of its parent, ``parent_conv_id``;
    - the member count ``n_convs``, ``n_children``, and ``n_leaves``, the leaf count of its subtree, itself included;
    - ``n_tokens`` of its last turn, from the ``tokens`` expression over role and text (default: text size in bytes);
    - ``saved_tokens``, the sum of (``n_convs`` - 1) * ``n_tokens`` over its subtree.

    ``ends`` maps each ``conv_id`` to its terminal ``node``, which it shares with its exact duplicates.

    Null turns sort first, and ties are broken by role, then by a hash of the text. A duplicate row counts as another
    turn. A null role or text is treated as empty, and all null IDs form one conversation. Other columns are ignored.
    If there are no conversations, there are no nodes, not even a root.
    """
    if band_height < 2:
        raise ValueError("a band must be at least two levels high")
    prepare_session(turns.sparkSession)
    hashed_turns = checkpoint_df(
        _hash_turns(turns, octet_length(sanitize_text()) if tokens is None else tokens)
    )
    terminal_nodes = checkpoint_df(_find_terminal_nodes(hashed_turns, conversations))
    segments = checkpoint_df(_stretches(hashed_turns, band_height))
    nodes = checkpoint_df(
        _build_nodes(
            _assign_turn_nodes(hashed_turns, segments, band_height), terminal_nodes
        )
    )

    saved_tokens = ((col("n_convs") - 1) * col("n_tokens")).alias("saved_tokens")
    node_metrics = nodes.select(
        *_NODE_COLUMNS, col("is_leaf").cast("bigint").alias("n_leaves"), saved_tokens
    )
    max_depth = segments.agg(F.max("depth")).first()[0] or 0
    subtree_totals = aggregate_subtrees(
        node_metrics,
        segments.filter(col("depth") % band_height == 0),
        max_depth,
        band_height,
    )

    children = nodes.withColumn("parent", try_element_at("ancestors", lit(-1))).drop(
        "ancestors"
    )
    child_counts = children.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    # A single-member parent has the same conv_id as its child, so it needs no lookup.
    shared_parents = (
        nodes.filter("n_convs > 1 AND NOT is_leaf")
        .select("node", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    with_parents = salted_join(children, shared_parents, ["parent"], ["node"], "left")
    enriched = (
        with_parents.join(subtree_totals, "node")
        .join(child_counts, "node", "left")
        .fillna(0, ["n_children"])
    )
    parent_conv_id = when(
        col("depth") > 0, coalesce("parent_conv_id", "conv_id")
    ).alias("parent_conv_id")
    count_columns = ("n_convs", "n_children", "n_leaves", "n_tokens", "saved_tokens")
    return Trie(
        enriched.select(
            "node", "parent", "depth", "conv_id", parent_conv_id, *count_columns
        ),
        terminal_nodes.drop("depth"),
    )


def aggregate_subtrees(
    nodes: DataFrame, band_edges: DataFrame, max_depth: int, band_height: int
) -> DataFrame:
    """Sum the columns of ``nodes``, other than ``depth`` and ``ancestors``, over the subtree of each ``node``.

    Depths are split into bands of ``band_height`` levels, and a node at the top of a band is a *band root*. A node's
    ``ancestors`` run from the nearest band root above it to its parent. ``band_edges`` holds paths (``conv_id``) that
    together cover the tree, with one row per complete band: from the band root ``top`` to ``node`` at ``depth``.

    1. Every node except the band roots propagates its values to its ancestors.
    2. The band roots form a tree that is ``band_height`` times shallower, which is aggregated recursively.
    3. Each band root propagates its subtree total to its ancestors in the band above.

    Each node therefore emits at most ``band_height`` rows, and the number of rounds is logarithmic in the depth.
    """
    value_columns = [name for name in nodes.columns if name not in _NODE_COLUMNS]
    depth = col("depth")
    is_band_root = depth % band_height == 0
    target_nodes = when(is_band_root, array("node")).otherwise(
        array_append("ancestors", col("node"))
    )
    within_band = nodes.select(explode(target_nodes).alias("node"), *value_columns)
    if max_depth < band_height:
        return _summed(within_band, value_columns)

    band_root = (
        when(is_band_root, col("node")).otherwise(get("ancestors", 0)).alias("node")
    )
    band_totals = _summed(nodes.select(band_root, *value_columns), value_columns)
    coarse_edges = band_edges.select(
        "conv_id", "top", "node", floor(depth / band_height).alias("depth")
    )
    segment_window = Window.partitionBy(_build_segment_key(band_height)).orderBy(depth)
    with_ancestors = checkpoint_df(
        coarse_edges.withColumn("ancestors", collect_list("top").over(segment_window))
    )
    coarse_nodes = (
        with_ancestors.select(*_NODE_COLUMNS)
        .distinct()
        .union(nodes.filter(depth == 0).select(*_NODE_COLUMNS))
    )
    coarse_band_edges = with_ancestors.filter(is_band_root).withColumn(
        "top", get("ancestors", 0)
    )
    coarse_tree = checkpoint_df(coarse_nodes.join(band_totals, "node"))
    band_root_totals = aggregate_subtrees(
        coarse_tree, coarse_band_edges, max_depth // band_height, band_height
    )

    band_roots = nodes.filter(is_band_root).select("node", "ancestors")
    from_lower_bands = band_root_totals.join(band_roots, "node").select(
        explode("ancestors").alias("node"), *value_columns
    )
    return _summed(within_band.unionByName(from_lower_bands), value_columns)


def _hash_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    """Compute each turn's ``depth``, ``n_tokens`` and both halves of its hash at that depth, without shuffling text."""
    role = sanitize_text("role")
    text = sanitize_text()
    digests = (
        xxhash64(lit(field), length(role), role, text).alias(field)
        for field in _HASH_FIELDS
    )
    token_count = zeroifnull(tokens).cast("bigint").alias("n_tokens")
    # Use the partition ID as the last sort key so that even identical rows can be split across tasks.
    partition_id = spark_partition_id().alias("origin")
    turn_digests = checkpoint_df(
        turns.select(
            "conv_id", "turn", role.alias("role"), *digests, token_count, partition_id
        )
    )
    numbered = with_running_aggregates(
        turn_digests,
        ["conv_id"],
        ["turn", "role", *_HASH_FIELDS, "origin"],
        depth=row_number(),
    )
    return numbered.select(
        "conv_id",
        "depth",
        "n_tokens",
        *(xxhash64(field, "depth").alias(field) for field in _HASH_FIELDS),
    )


def _find_terminal_nodes(
    hashed_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return the terminal ``node`` and ``depth`` of each conversation."""
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    node = _build_node_id(lambda field: zeroifnull(bit_xor(field)))
    return hashed_turns.groupBy("conv_id").agg(
        node.alias("node"), zeroifnull(F.max("depth")).alias("depth")
    )


def _stretches(hashed_turns: DataFrame, band_height: int) -> DataFrame:
    """Return each segment's ``top`` and its last ``node`` and ``depth``, for conversations at least one band deep."""
    by_segment = hashed_turns.groupBy(
        "conv_id", _build_segment_key(band_height).alias("stretch")
    )
    segments = by_segment.agg(
        F.max("depth").alias("depth"),
        *(bit_xor(field).alias(field) for field in _HASH_FIELDS),
    )
    prefix_xors = {f"prefix_{field}": _running_xor(field) for field in _HASH_FIELDS}
    hashed = with_running_aggregates(
        checkpoint_df(segments.filter(col("depth") >= band_height)),
        ["conv_id"],
        ["depth"],
        **prefix_xors,
    )
    top = _build_node_id(lambda field: col(f"prefix_{field}").bitwiseXOR(col(field)))
    node = _build_node_id(lambda field: col(f"prefix_{field}"))
    return hashed.select(
        "conv_id", "stretch", "depth", top.alias("top"), node.alias("node")
    )


def _assign_turn_nodes(
    hashed_turns: DataFrame, segments: DataFrame, band_height: int
) -> DataFrame:
    """Add each turn's trie ``node``, that node's ``ancestors``, and an ``is_last`` flag for the final turn."""
    lower_segments = segments.filter(col("depth") > band_height)
    continued = lower_segments.select(
        _build_segment_key(band_height, bands_up=1).alias("stretch"),
        lit(True).alias("is_continued"),
    )
    segmented = hashed_turns.withColumn("stretch", _build_segment_key(band_height))
    segmented = segmented.join(
        lower_segments.select("stretch", "top"), "stretch", "left"
    ).join(continued, "stretch", "left")

    segment_window = Window.partitionBy("stretch").orderBy("depth")
    running_window = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    node = _build_node_id(
        lambda field: bit_xor(field)
        .over(running_window)
        .bitwiseXOR(zeroifnull(col("top")[field]))
    )
    is_last = lead("depth").over(segment_window).isNull() & col("is_continued").isNull()
    parent = _build_node_id(lambda field: col("node")[field].bitwiseXOR(col(field)))
    turn_nodes = segmented.withColumns({"node": node, "is_last": is_last})
    return turn_nodes.withColumn("ancestors", collect_list(parent).over(running_window))


def _build_nodes(turn_nodes: DataFrame, terminal_nodes: DataFrame) -> DataFrame:
    """Aggregate turns into one row per node, and add the root, which has every conversation as a member."""
    member_aggs = (
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.max("n_tokens").alias("n_tokens"),
    )
    root_columns = {
        "is_last": col("depth") == 0,
        "node": _build_node_id(lambda _: lit(0)),
        "depth": lit(0),
        "ancestors": array(),
        "n_tokens": lit(0),
    }
    root_rows = terminal_nodes.withColumns(root_columns)
    by_node = (
        turn_nodes.select(root_rows.columns)
        .unionByName(root_rows)
        .groupBy(*_NODE_COLUMNS)
    )
    return by_node.agg(*member_aggs, bool_and("is_last").alias("is_leaf"))


def _build_segment_key(band_height: int, bands_up: int = 0) -> Column:
    """Build the key of a segment: the turns of a conversation below one band root, down to and including the next."""
    return struct(
        "conv_id", (floor((col("depth") - 1) / band_height) - bands_up).alias("band")
    )


def _build_node_id(field_expr: Callable[[str], Column]) -> Column:
    return struct(
        *(field_expr(field).cast("bigint").alias(field) for field in _HASH_FIELDS)
    )


def _running_xor(column: str) -> RunningAggregate:
    def xor_over_window(window: WindowSpec) -> Column:
        return bit_xor(column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    return RunningAggregate(
        xor_over_window,
        lambda _: bit_xor(column),
        bit_xor,
        lambda local, carry: local.bitwiseXOR(zeroifnull(carry)),
    )


def _summed(contributions: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    return contributions.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
