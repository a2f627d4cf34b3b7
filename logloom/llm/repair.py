"""Repair conversations with blank, duplicate, truncated or out-of-order turns.

The minimum-cost edit sequence that makes a conversation follow a `RoleGrammar` is a path through its `EditGraph`.
`find_shortest_paths` breaks ties, so repairs are deterministic. Only one small integer per turn is sent to Python;
the texts stay in Spark. A conversation too large for one task is split into parts. Each part is collapsed into a
single layer of a smaller graph, whose shortest path gives the entry and exit state of every part.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from logloom.llm.arrays import (
    to_list_array,
    bounds_from_sizes,
    from_bytes,
    segment_sums,
)
from logloom.llm.edits import (
    BLANK,
    CHAT_GRAMMAR,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    TRUNCATED,
    EditGraph,
    RoleGrammar,
    EditCosts,
)
from logloom.llm.frames import (
    LookupTable,
    apply_list_udf,
    checkpoint_df,
    prepare_session,
    sanitize_text,
    with_struct_fields,
)
from logloom.llm.least_paths import Trellis, collapse_layers, find_shortest_paths
from logloom.operators.running import previous_row, running_sum, with_running_aggregates

PART_BYTES = 4 << 20
LAYERS_PER_TASK = 2048

_BYTES_PER_TURN = 2048
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = [".", "!", "?"]

_LAYER_SCHEMA = "costs array<double>, labels array<bigint>"
_STATES_SCHEMA = "states array<struct<entry: int, exit: int>>"
_EDITS_SCHEMA = (
    "audit string, cost bigint, results array<struct<source: int, role: int>>"
)


def repair_conversations(
    turns_df: DataFrame,
    grammar: RoleGrammar = CHAT_GRAMMAR,
    edit_costs: EditCosts = EditCosts(),
    part_bytes: int = PART_BYTES,
    layers_per_task: int = LAYERS_PER_TASK,
) -> DataFrame:
    """Repair each conversation in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) at minimum edit cost.

    Returns one row per conversation if ``is_whole`` is true, otherwise roughly one row per ``part_bytes``, numbered
    by ``part_no``. Summing the counts and concatenating the lists across parts gives the same result wherever the
    conversation is split.

    - ``turns``: the repaired (``role``, ``text``) pairs. Inserted turns have empty text.
    - ``audit``: the initials of the edits (Keep, Rerole, Delete, Insert) in order, with their total in ``cost``.
      Ties on cost go to the lexicographically smallest audit string.
    - ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as an earlier turn) and ``truncated`` (no
      trailing ".", "!" or "?"): turn counts by first matching fault. Blank and duplicate turns are always deleted.
    - ``gaps``: the count of skipped turn numbers.
    - ``illegal``: the count of adjacent role pairs that the grammar never allows.

    Null turn numbers sort first, and ties are broken by role, then text. A null role or text is treated as empty,
    all null IDs form one conversation, and repeated rows count as duplicates. Texts are read in full regardless of
    length, other columns are ignored, and empty input produces empty output.
    """
    if layers_per_task < 2:
        raise ValueError("a task must be able to join two layers")
    prepare_session(turns_df.sparkSession)
    graph = EditGraph(grammar, edit_costs)
    normalized_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sizes_df = normalized_df.groupBy("conversation").agg(
        F.sum(_estimate_turn_bytes()).alias("size")
    )
    oversized_lookup = LookupTable(
        sizes_df.filter(col("size") > part_bytes), "conversation"
    )
    if not oversized_lookup.size:
        return _repair_parts(
            _group_whole_conversations(normalized_df, grammar, graph), graph
        )
    sized_df = oversized_lookup.onto(normalized_df, "turn", "left")
    whole_df = _group_whole_conversations(
        sized_df.filter(col("size").isNull()).drop("size"), grammar, graph
    )
    split_df = _cut(
        sized_df.filter(col("size").isNotNull()).drop("size"),
        grammar,
        graph,
        part_bytes,
        layers_per_task,
    )
    return _repair_parts(whole_df, graph).unionByName(_repair_parts(split_df, graph))


def _group_whole_conversations(
    turns_df: DataFrame, grammar: RoleGrammar, graph: EditGraph
) -> DataFrame:
    """Group each size-bounded conversation into a single part, using one shuffle."""
    turn_window = Window.partitionBy("conversation").orderBy(*_TURN_SORT_COLUMNS)
    previous_turn = lag(struct("turn", "role")).over(turn_window)
    indexed_df = turns_df.withColumns(
        {
            "place": row_number().over(turn_window),
            "before": previous_turn,
            "part_no": lit(0),
        }
    )
    first_position = F.min("place").over(
        Window.partitionBy("conversation", "role", "text")
    )
    parts_df = _group_turns_into_parts(
        indexed_df.withColumn("first_place", first_position), grammar, graph
    )
    terminated_kinds = array_append("kinds", graph.end)
    return parts_df.withColumns(
        {
            "kinds": terminated_kinds,
            "entry": lit(0),
            "exit": lit(0),
            "is_whole": lit(True),
        }
    )


def _cut(
    turns_df: DataFrame,
    grammar: RoleGrammar,
    graph: EditGraph,
    part_bytes: int,
    layers_per_task: int,
) -> DataFrame:
    """Split conversations of any size into parts, each with its entry and exit state on the overall repair path."""
    # The last sort key lets identical rows be spread across tasks.
    sorted_df = turns_df.withColumn("origin", spark_partition_id()).orderBy(
        "conversation", *_TURN_SORT_COLUMNS, "origin"
    )
    content_hash = unhex(
        sha2(concat_ws(":", length("role"), "role", "text"), 256)
    ).alias("content")
    dedup_key = struct("conversation", content_hash).alias("saying")
    indexed_df = checkpoint_df(
        sorted_df.select(
            *turns_df.columns, monotonically_increasing_id().alias("place"), dedup_key
        )
    )

    occurrences_df = indexed_df.groupBy("saying").agg(
        F.min("place").alias("first_place"), count("*").alias("times")
    )
    duplicates_lookup = LookupTable(
        occurrences_df.filter(col("times") > 1), "saying", weight=lit(3)
    )
    running_aggs = {
        "before": previous_row("turn", "role"),
        "end": running_sum(_estimate_turn_bytes()),
    }
    offsets_df = with_running_aggregates(
        indexed_df, ["conversation"], ["place"], **running_aggs
    )
    numbered_df = offsets_df.withColumn(
        "part_no", floor((col("end") - _estimate_turn_bytes()) / part_bytes)
    )
    parts_df = checkpoint_df(
        _group_turns_into_parts(
            duplicates_lookup.onto(numbered_df, "place", "left"), grammar, graph
        )
    )

    last_part_lookup = LookupTable(
        parts_df.groupBy("conversation").agg(F.max("part_no").alias("last_no")),
        "conversation",
    )
    kinds = when(
        col("part_no") == col("last_no"), array_append("kinds", graph.end)
    ).otherwise(col("kinds"))
    terminated_df = last_part_lookup.onto(parts_df, "part_no").withColumn(
        "kinds", kinds
    )
    collapsed_layer = apply_list_udf(
        lambda batch: _collapse_trellis(_trellis_from_kinds(graph, batch)),
        _LAYER_SCHEMA,
        col("kinds"),
    )
    layers_df = with_struct_fields(
        terminated_df.select("conversation", "part_no", "kinds"), collapsed_layer
    ).drop("kinds")
    states_df = _states(
        checkpoint_df(layers_df),
        last_part_lookup.rows.agg(F.max("last_no")).first()[0],
        layers_per_task,
    )
    return terminated_df.join(states_df, ["conversation", "part_no"]).withColumn(
        "is_whole", lit(False)
    )


def _states(layers_df: DataFrame, max_part_no: int, layers_per_task: int) -> DataFrame:
    """Return the ``entry`` and ``exit`` state of each layer on its conversation's shortest path.

    Layers are collapsed recursively when there are too many for one task.
    """
    members = sort_array(collect_list(struct("part_no", "costs", "labels"))).alias(
        "members"
    )
    groups_df = layers_df.groupBy(
        "conversation", floor(col("part_no") / layers_per_task).alias("group_no")
    ).agg(members)
    groups_df = groups_df.withColumnRenamed("group_no", "part_no")
    if max_part_no < layers_per_task:
        endpoints_df = groups_df.withColumns({"entry": lit(0), "exit": lit(0)})
    else:
        collapsed_df = with_struct_fields(
            groups_df,
            apply_list_udf(
                lambda batch: _collapse_trellis(_trellis_from_layers(batch)),
                _LAYER_SCHEMA,
                col("members"),
            ),
        )
        group_states_df = _states(
            checkpoint_df(collapsed_df.drop("members")),
            max_part_no // layers_per_task,
            layers_per_task,
        )
        endpoints_df = groups_df.join(group_states_df, ["conversation", "part_no"])
    paths_df = with_struct_fields(
        endpoints_df,
        apply_list_udf(
            _compute_boundary_states,
            _STATES_SCHEMA,
            col("members"),
            col("entry"),
            col("exit"),
        ),
    )
    exploded_df = paths_df.select(
        "conversation", inline(arrays_zip("members", "states"))
    )
    return exploded_df.select("conversation", "members.part_no", "states.*")


def _group_turns_into_parts(
    turns_df: DataFrame, grammar: RoleGrammar, graph: EditGraph
) -> DataFrame:
    """Aggregate turns into one row per part.

    Each turn needs its position (``place``), the position where its role and text first occur (``first_place``)
    and the previous turn (``before``).
    """
    last_char = substring(rtrim("text", lit(_WHITE_SPACE)), -1, 1)
    fault = (
        when(last_char == "", BLANK)
        .when(col("first_place") < col("place"), DUPLICATE)
        .when(~last_char.isin(_SENTENCE_ENDS), TRUNCATED)
    )
    role_initials = concat(substring("before.role", 1, 1), substring("role", 1, 1))
    turn_struct = struct(
        "place", "role", "text", graph.kind(col("role"), col("fault")).alias("kind")
    )
    parts_df = (
        turns_df.withColumn("fault", fault)
        .groupBy("conversation", "part_no")
        .agg(
            sort_array(collect_list(turn_struct)).alias("originals"),
            F.sum(greatest(col("turn") - col("before.turn") - 1, lit(0))).alias("gaps"),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
            count_if(~role_initials.isin(grammar.neighbours())).alias("illegal"),
        )
    )
    return parts_df.withColumn("kinds", col("originals.kind"))


def _repair_parts(parts_df: DataFrame, graph: EditGraph) -> DataFrame:
    def build_repaired_turn(result: Column) -> Column:
        original = get("originals", result["source"])
        role = coalesce(get(lit(graph.roles), result["role"]), original["role"])
        return struct(
            role.alias("role"), coalesce(original["text"], lit("")).alias("text")
        )

    edited_df = with_struct_fields(
        parts_df,
        apply_list_udf(
            partial(_compute_edits, graph),
            _EDITS_SCHEMA,
            col("kinds"),
            col("entry"),
            col("exit"),
        ),
    )
    turns = transform("results", build_repaired_turn).alias("turns")
    part_columns = ("conversation.conv_id", col("part_no").cast("bigint"), "is_whole")
    return edited_df.select(
        *part_columns, turns, "audit", "cost", "gaps", *FAULTS, "illegal"
    )


def _estimate_turn_bytes() -> Column:
    return octet_length("role").cast("bigint") + octet_length("text") + _BYTES_PER_TURN


def _compute_edits(
    graph: EditGraph, kinds: pa.Array, entries: pa.Array, exits: pa.Array
) -> dict[str, pa.Array]:
    """Return each part's audit string and cost, plus each output turn's source index and new role (-1 if none)."""
    trellis = _trellis_from_kinds(graph, kinds)
    layers, states, targets, bounds = find_shortest_paths(
        trellis, entries.to_numpy(), exits.to_numpy()
    )
    edit_codes = trellis.labels[layers, states, targets]
    is_edit = edit_codes > 0
    emits_turn = is_edit & (edit_codes != ord(DELETE))
    sources = np.where(
        edit_codes == ord(INSERT),
        -1,
        layers - np.repeat(trellis.bounds[:-1], np.diff(bounds)),
    )
    roles = graph.given_roles[kinds.flatten().to_numpy()[layers], states, targets]
    results = pa.StructArray.from_arrays(
        [sources[emits_turn].astype(np.int32), roles[emits_turn]], ["source", "role"]
    )
    return {
        "audit": from_bytes(
            edit_codes[is_edit], bounds_from_sizes(is_edit)[bounds]
        ).cast(pa.string()),
        "cost": segment_sums(
            trellis.costs[layers, states, targets].astype(np.int64), bounds
        ),
        "results": to_list_array(results, bounds_from_sizes(emits_turn)[bounds]),
    }


def _compute_boundary_states(
    members: pa.Array, entries: pa.Array, exits: pa.Array
) -> dict[str, pa.Array]:
    trellis = _trellis_from_layers(members)
    paths = find_shortest_paths(trellis, entries.to_numpy(), exits.to_numpy())
    boundary_states = [
        paths.states.astype(np.int32),
        (paths.targets - trellis.states).astype(np.int32),
    ]
    return {
        "states": to_list_array(
            pa.StructArray.from_arrays(boundary_states, ["entry", "exit"]), paths.bounds
        )
    }


def _collapse_trellis(trellis: Trellis) -> dict[str, pa.Array]:
    costs, labels = collapse_layers(trellis)
    bounds = np.arange(len(costs) + 1) * costs[0].size
    return {
        "costs": to_list_array(costs.ravel(), bounds),
        "labels": to_list_array(labels.ravel(), bounds),
    }


def _trellis_from_kinds(graph: EditGraph, kinds: pa.Array) -> Trellis:
    return graph.trellis(
        kinds.flatten().to_numpy(), bounds_from_sizes(kinds.value_lengths().to_numpy())
    )


def _trellis_from_layers(members: pa.Array) -> Trellis:
    layers = members.flatten()
    costs, labels = (
        layers.field(name).flatten().to_numpy() for name in ("costs", "labels")
    )
    num_states = round((len(costs) / len(layers) / 2) ** 0.5)
    shape = (len(layers), num_states, 2 * num_states)
    return Trellis(
        costs.reshape(shape),
        labels.reshape(shape),
        bounds_from_sizes(members.value_lengths().to_numpy()),
    )
