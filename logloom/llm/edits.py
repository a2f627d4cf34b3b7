"""Grammars of valid role sequences, the edits that repair a conversation, and the edit graph built from both."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, substring, when

from logloom.llm.least_paths import Trellis

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
DELETE, INSERT, KEEP, REROLE = "DIKR"

_SOUND, _CUT_SHORT, _USELESS = _CONDITIONS = range(3)


@dataclass(frozen=True)
class RoleGrammar:
    """A finite automaton over roles, with start state 0 and final states ``accepting``.

    ``moves`` lists the transitions as (source state, role, target state). Roles are identified by their initials.
    The automaton may be nondeterministic.
    """

    moves: tuple[tuple[int, str, int], ...]
    accepting: frozenset[int]

    @property
    def roles(self) -> list[str]:
        """All roles, in alphabetical order."""
        return sorted({role for _, role, _ in self.moves})

    def neighbours(self) -> list[str]:
        """Return the initials of every pair of roles allowed in consecutive turns."""
        pairs = product(self.moves, repeat=2)
        return sorted(
            {
                first[0] + second[0]
                for (_, first, end), (start, second, _) in pairs
                if end == start
            }
        )


# Accepts an empty conversation, or an optional system turn followed by one or more user/assistant exchanges.
CHAT_GRAMMAR = RoleGrammar(
    moves=(
        (0, "system", 1),
        (0, "user", 2),
        (1, "user", 2),
        (2, "assistant", 3),
        (3, "user", 2),
    ),
    accepting=frozenset({0, 3}),
)

# Extends CHAT_GRAMMAR with tool turns, each of which must be between two assistant turns.
CHAT_WITH_TOOLS_GRAMMAR = RoleGrammar(
    (*CHAT_GRAMMAR.moves, (3, "tool", 2)), CHAT_GRAMMAR.accepting
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit; keeping a turn is free. Relabelled and inserted turns may only use ``given_roles``."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1
    """Additional penalty for each truncated turn that is not deleted."""
    given_roles: tuple[str, ...] = ("user", "assistant")

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no edit may have a negative price, and inserting must cost something"
            )


class EditGraph:
    """One `Trellis` layer per *kind* of turn, whose arcs are the possible edits, labelled with their initials.

    Insertions stay within the layer; all other edits advance to the next. A conversation ends with a sentinel turn of
    kind `end`, which leads from the accepting states back to state 0 with label 0, so a shorter audit sorts first.
    """

    def __init__(self, grammar: RoleGrammar, edit_costs: EditCosts) -> None:
        self.roles = grammar.roles
        self.end = (len(self.roles) + 1) * len(_CONDITIONS)
        num_states = 1 + max(max(start, end) for start, _, end in grammar.moves)
        shape = (self.end + 1, num_states, 2 * num_states)
        self.costs = np.full(shape, np.inf)
        self.labels = np.zeros(shape, np.uint8)
        self.given_roles = np.full(shape, -1, np.int32)

        allowed_moves = (
            move for move in grammar.moves if move[1] in edit_costs.given_roles
        )
        assignable_moves = [
            (start, self.roles.index(role), end) for start, role, end in allowed_moves
        ]
        for kind, (start, role, end) in product(range(self.end + 1), assignable_moves):
            self._offer((kind, start, end), edit_costs.insert, INSERT, role)
        for kind, (original_role, condition) in enumerate(
            product([None, *self.roles], _CONDITIONS)
        ):
            for state in range(num_states):
                self._offer(
                    (kind, state, num_states + state), edit_costs.delete, DELETE
                )
            if condition != _USELESS:
                penalty = edit_costs.truncated if condition == _CUT_SHORT else 0
                for start, role, end in assignable_moves:
                    self._offer(
                        (kind, start, num_states + end),
                        edit_costs.rerole + penalty,
                        REROLE,
                        role,
                    )
                for start, _, end in (
                    move for move in grammar.moves if move[1] == original_role
                ):
                    self._offer((kind, start, num_states + end), penalty, KEEP)
        self.costs[self.end, sorted(grammar.accepting), num_states] = 0

        reachable = {0}
        for _ in range(num_states):
            reachable |= {
                end for start, _, end in assignable_moves if start in reachable
            }
        if not reachable & grammar.accepting or len(
            {role[0] for role in self.roles}
        ) < len(self.roles):
            raise ValueError(
                "roles need different initials, and the given ones must be enough for a conversation"
            )

    def kind(self, role: Column, fault: Column) -> Column:
        """Encode a turn's role and first fault (null if none) as its integer kind."""
        role_position = array_position(
            lit([name[0] for name in self.roles]), substring(role, 1, 1)
        )
        condition = (
            when(fault.isNull(), _SOUND)
            .when(fault == TRUNCATED, _CUT_SHORT)
            .otherwise(_USELESS)
        )
        return (role_position * len(_CONDITIONS) + condition).cast("int")

    def trellis(self, kinds: np.ndarray, bounds: np.ndarray) -> Trellis:
        """Build the trellis for a batch of turn sequences."""
        return Trellis(self.costs[kinds], self.labels[kinds], bounds)

    def _offer(
        self, arc: tuple[int, int, int], cost: int, edit: str, role: int = -1
    ) -> None:
        if (cost, ord(edit)) < (self.costs[arc], self.labels[arc]):
            self.costs[arc], self.labels[arc], self.given_roles[arc] = (
                cost,
                ord(edit),
                role,
            )
