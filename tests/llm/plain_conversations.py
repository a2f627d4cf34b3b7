"""Brute-force reference implementations of the conversation operators, and test data. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import pairwise

from logloom.llm.edits import CHAT_GRAMMAR, RoleGrammar, EditCosts

Row = tuple[int | None, int | None, str | None, str | None]

EDGE_CASE_TURNS = [
    (1, None, "assistant", "Before all others."),
    (1, 5, "user", "Cut sho"),
    (1, 9, None, "No role?"),
    (1, 10, "", None),
    *[(2, 0, "user", "Thrice!")] * 3,
    (3, None, None, None),
    (4, 1, "user", "Tied."),
    (4, 1, "assistant", "Tied."),
    (5, 0, "sys", "Ünï 😀. "),
    (5, 1, "User", "Ends in white space! \t\r\n"),
    (5, 2, "agent", " \t\n\v\f\r"),
    (None, 0, "user", "No id."),
    (None, 1, "assistant", "x" * 300_000),
    (-7, -3, "system", "Alone."),
]


def random_turns(
    seed: int,
    conversations: int,
    longest: int,
    roles: Iterable[str] = ("system", "tool"),
) -> list[Row]:
    """Generate shuffled turns from a pool small enough to produce duplicate turns and shared conversation prefixes."""
    rng = random.Random(seed)
    roles = [*["user", "assistant"] * 3, *roles]
    numbered_texts = (
        f"Point {number}{punctuation}"
        for number in range(longest)
        for punctuation in "!,"
    )
    texts = ["", "Hi.", "Hi.", "Why?", "And the", *numbered_texts]
    rows = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts[: 3 + turn]))
        for conv_id in range(conversations)
        for turn in range(rng.randint(1, longest))
        if rng.random() < 0.9
    ]
    return rng.sample(rows, len(rows))


def in_order(
    rows: Iterable[Row],
) -> dict[int | None, list[tuple[int | None, str, str]]]:
    """Group rows by conversation ID into sorted (turn, role, text) lists, with null turn numbers first."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in conversations.items()
    }


def find_turn_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    """Return the first violation for each turn, or None if the turn is valid."""
    violations = []
    for index, (role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in turns[:index],
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((name for name, violated in checks.items() if violated), None)
        )
    return violations


def repair_by_search(
    turns: list[tuple[str, str]],
    grammar: RoleGrammar = CHAT_GRAMMAR,
    edit_costs: EditCosts = EditCosts(),
) -> tuple:
    """Return the minimum (cost, audit, repaired turns), using a best-first search that compares full audit strings."""
    violations = find_turn_violations(turns)
    queue = [(0, "", 0, 0, ())]
    visited = {}
    while True:
        cost, audit, index, state, repaired = heappop(queue)
        if index == len(turns) and state in grammar.accepting:
            return cost, audit, list(repaired)
        best_cost, best_audit = visited.setdefault((index, state), (cost, audit))
        if best_cost < cost or not audit.startswith(best_audit):
            continue
        transitions = [
            (role, next_state)
            for from_state, role, next_state in grammar.moves
            if from_state == state
        ]
        for role, next_state in transitions:
            if role in edit_costs.given_roles:
                heappush(
                    queue,
                    (
                        cost + edit_costs.insert,
                        f"{audit}I",
                        index,
                        next_state,
                        (*repaired, (role, "")),
                    ),
                )
        if index == len(turns):
            continue
        heappush(
            queue, (cost + edit_costs.delete, f"{audit}D", index + 1, state, repaired)
        )
        (original_role, text), cost = turns[index], cost + edit_costs.truncated * (
            violations[index] == "truncated"
        )
        for role, next_state in (
            transitions if violations[index] in (None, "truncated") else []
        ):
            if role[0] == original_role[:1]:
                heappush(
                    queue,
                    (
                        cost,
                        f"{audit}K",
                        index + 1,
                        next_state,
                        (*repaired, turns[index]),
                    ),
                )
            if role in edit_costs.given_roles:
                heappush(
                    queue,
                    (
                        cost + edit_costs.rerole,
                        f"{audit}R",
                        index + 1,
                        next_state,
                        (*repaired, (role, text)),
                    ),
                )


def repair_by_brute_force(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Return the minimum (cost, audit) that yields a valid chat, using default costs and no consecutive inserts."""
    violations = find_turn_violations(turns)

    def edit_sequences(index: int) -> Iterator[tuple[int, str, str]]:
        inserts = [(0, "", ""), (2, "I", "u"), (2, "I", "a")]
        if index == len(turns):
            yield from inserts
            return
        edits, penalty = [(3, "D", "")], violations[index] == "truncated"
        if violations[index] in (None, "truncated"):
            edits += [
                (penalty, "K", turns[index][0][:1] or "?"),
                (2 + penalty, "R", "u"),
                (2 + penalty, "R", "a"),
            ]
        for suffix in edit_sequences(index + 1):
            yield from (
                tuple(a + b + c for a, b, c in zip(insert, edit, suffix))
                for insert in inserts
                for edit in edits
            )

    return min(
        (cost, audit)
        for cost, audit, initials in edit_sequences(0)
        if re.fullmatch("(s?(ua)+)?", initials)
    )


def reference_repair_report(
    rows: Iterable[Row], conv_ids: Iterable[int | None]
) -> Counter:
    """Compute the expected rows of the repair report."""
    conversations, report = in_order(rows), Counter()
    for conv_id in set(conv_ids):
        conv_rows = conversations.get(conv_id, [])
        turns, turn_numbers = [row[1:] for row in conv_rows], {
            turn for turn, _, _ in conv_rows if turn is not None
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = [
            find_turn_violations(turns).count(name)
            for name in ("blank", "duplicate", "truncated")
        ]
        illegal_transitions = sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(turns)
        )
        cost, audit, repaired = repair_by_search(turns)
        report[
            conv_id,
            gaps,
            *violation_counts,
            illegal_transitions,
            cost,
            audit,
            sha256("\n".join(map(":".join, repaired))),
        ] += 1
    return report


def reference_trie_report(
    conversations: dict[int | None, list[tuple[str, str]]],
) -> Counter:
    """Compute the expected rows of the trie report by recursively grouping conversations on their next turn."""
    report = Counter()

    def visit(
        conv_ids: list, depth: int, turn_bytes: int, parent_id: int | None
    ) -> tuple[int, int]:
        node_id = min(
            (conv_id for conv_id in conv_ids if conv_id is not None), default=None
        )
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        terminal_ids = ",".join(
            map(
                str,
                sorted(
                    conv_id for conv_id in children.pop((), []) if conv_id is not None
                ),
            )
        )
        child_stats = [
            visit(child_ids, depth + 1, len(text.encode()), node_id)
            for ((_, text),), child_ids in children.items()
        ]
        leaf_count = sum(count for count, _ in child_stats) or 1
        saved_bytes = (
            sum(total for _, total in child_stats) + (len(conv_ids) - 1) * turn_bytes
        )
        report[
            node_id,
            depth,
            parent_id,
            len(conv_ids),
            len(children),
            leaf_count,
            saved_bytes,
            sha256(terminal_ids),
        ] += 1
        return leaf_count, saved_bytes

    if conversations:
        visit(list(conversations), 0, 0, None)
    return report


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()
