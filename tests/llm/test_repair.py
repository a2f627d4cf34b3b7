"""Tests for conversation repair. All turns are synthetic."""

from collections import Counter

import numpy as np
import pytest

from logloom.llm.edits import CHAT_WITH_TOOLS_GRAMMAR, RoleGrammar, EditCosts
from logloom.llm.least_paths import Trellis, find_shortest_paths
from logloom.llm.queries import SCHEMAS, conversation_repairs, read_table, repair_report
from logloom.llm.repair import repair_conversations
from tests.llm.plain_conversations import (
    EDGE_CASE_TURNS,
    repair_by_brute_force,
    in_order,
    reference_repair_report,
    random_turns,
    repair_by_search,
)
from tests.support import create_df, collect_tuples


def create_conversations_df(spark, rows):
    return create_df(spark, SCHEMAS["conversations"], rows)


def group_turns_by_conversation(rows):
    return {
        conv_id: [row[1:] for row in turns] for conv_id, turns in in_order(rows).items()
    }


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 5, "user", "Hi, how can I"),
        (1, 6, "assistant", " "),
        (1, 7, "user", "Bye."),
    ]
    (actual,) = repair_conversations(create_conversations_df(spark, rows)).collect()
    # KKDRDKI has the same cost but loses the lexicographic tie-break.
    assert (actual.audit, actual.cost, actual.is_whole) == ("KKDDDR", 11, True)
    assert (
        actual.gaps,
        actual.blank,
        actual.duplicate,
        actual.truncated,
        actual.illegal,
    ) == (2, 1, 1, 1, 2)
    assert list(map(tuple, actual.turns)) == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Bye."),
    ]


def test_query_matches_reference_search(spark, corpus):
    rows = collect_tuples(
        read_table(spark, corpus, "conversations"), "conv_id", "turn", "role", "text"
    )
    assert Counter(
        collect_tuples(conversation_repairs(spark, corpus))
    ) == reference_repair_report(rows, (row[0] for row in rows))


def test_short_conversation_repairs_match_brute_force(spark):
    rows = random_turns(1, conversations=120, longest=3)
    actual = collect_tuples(
        repair_conversations(create_conversations_df(spark, rows)),
        "conv_id",
        "cost",
        "audit",
    )
    assert actual == sorted(
        (conv_id, *repair_by_brute_force(turns))
        for conv_id, turns in group_turns_by_conversation(rows).items()
    )


@pytest.mark.parametrize(
    ("part_bytes", "layers_per_task"), [(2_048, 6), (9_000, 1_000)]
)
def test_repairs_are_independent_of_chunk_boundaries(
    spark, without_broadcasts, part_bytes, layers_per_task
):
    rows = [
        *EDGE_CASE_TURNS,
        *(
            (conv_id + 10, *rest)
            for conv_id, *rest in random_turns(2, conversations=40, longest=60)
        ),
    ]
    turns_df = create_conversations_df(spark, rows)
    repaired_df = repair_conversations(
        turns_df, part_bytes=part_bytes, layers_per_task=layers_per_task
    )
    assert Counter(
        collect_tuples(repair_report(repaired_df, turns_df))
    ) == reference_repair_report(rows, (row[0] for row in rows))
    assert (
        max(
            len(audit.replace("I", ""))
            for (audit,) in collect_tuples(repaired_df, "audit")
        )
        <= 5
    )


def test_processes_20_mb_turn_without_truncation(spark):
    rows = [(1, 0, "user", "word " * 4_000_000 + "?"), (1, 1, "assistant", "No")]
    turns_df = create_conversations_df(spark, rows)
    assert Counter(
        collect_tuples(repair_report(repair_conversations(turns_df), turns_df))
    ) == reference_repair_report(rows, [1])


# A user turn may start an exchange or a tool call, and only later turns disambiguate, so one edit has several arcs.
NONDETERMINISTIC_GRAMMAR = RoleGrammar(
    (
        (0, "user", 1),
        (0, "user", 2),
        (1, "assistant", 0),
        (2, "tool", 3),
        (3, "system", 1),
        (3, "user", 0),
    ),
    frozenset({0}),
)


@pytest.mark.parametrize("grammar", [CHAT_WITH_TOOLS_GRAMMAR, NONDETERMINISTIC_GRAMMAR])
def test_supports_custom_grammars_and_edit_costs(spark, grammar):
    rows = random_turns(3, conversations=150, longest=14)
    costs = EditCosts(1, 2, 1, 0, ("user", "assistant", "tool"))
    actual = collect_tuples(
        repair_conversations(create_conversations_df(spark, rows), grammar, costs),
        "conv_id",
        "cost",
        "audit",
    )
    assert actual == sorted(
        (conv_id, *repair_by_search(turns, grammar, costs)[:2])
        for conv_id, turns in group_turns_by_conversation(rows).items()
    )


def test_rejects_configs_that_do_not_guarantee_a_repair(spark):
    with pytest.raises(ValueError, match="inserting must cost"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="enough for a conversation"):
        repair_conversations(
            create_conversations_df(spark, []),
            RoleGrammar(((0, "system", 1),), frozenset({1})),
        )


@pytest.mark.parametrize("seed", range(30))
def test_shortest_path_ties_are_broken_lexicographically(seed):
    rng = np.random.default_rng(seed)
    num_layers = 6
    num_states = 3
    costs = rng.integers(1, 3, (num_layers, num_states, 2 * num_states)).astype(float)
    costs[:, :, :num_states] = np.inf
    labels = rng.integers(0, 2, costs.shape)

    def get_cost_and_labels(states):
        arcs = (np.arange(num_layers), states[:-1], num_states + states[1:])
        return costs[arcs].sum(), labels[arcs].tolist()

    path = find_shortest_paths(
        Trellis(costs, labels, np.array([0, num_layers])), np.array([1]), np.array([2])
    )
    all_paths = (
        np.array([1, *middle, 2])
        for middle in np.ndindex(*[num_states] * (num_layers - 1))
    )
    assert get_cost_and_labels(np.append(path.states, 2)) == min(
        map(get_cost_and_labels, all_paths)
    )
