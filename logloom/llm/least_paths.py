"""Shortest paths through layered graphs, with ties broken by the lexicographically smallest label sequence.

Dynamic programming computes each node's cost to the goal, which identifies the *optimal* arcs. Nodes are then ranked
by their smallest label sequence along those arcs, using prefix doubling as in suffix array construction: the rank of
the first 2n labels combines the rank of the first n with that of the node n arcs ahead. The ranks select each node's
arc, and pointer jumping reconstructs the path. Sequences are never materialized or compared directly, and many graphs
are solved in one batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from logloom.llm.arrays import bounds_from_sizes, segment_indices

_UNRANKED = np.iinfo(np.int64).max


class Trellis(NamedTuple):
    """A batch of layered graphs, concatenated and delimited by ``bounds``, with one node per layer and state.

    ``costs`` and ``labels`` are indexed by layer, state and target. With q states, targets below q are in the same
    layer and the rest are in the next. An infinite cost means there is no arc; costs within a layer must be positive.
    Labels must be non-negative, and no label may be used for both intra-layer and inter-layer arcs.
    """

    costs: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray

    @property
    def states(self) -> int:
        """The number of nodes per layer."""
        return self.costs.shape[1]


class Paths(NamedTuple):
    """One path per graph, delimited by ``bounds``. Arcs are stored in path order as indices into the `Trellis`."""

    layers: np.ndarray
    states: np.ndarray
    targets: np.ndarray
    bounds: np.ndarray


def find_shortest_paths(
    trellis: Trellis, entry_states: np.ndarray, exit_states: np.ndarray
) -> Paths:
    """Find each graph's lexicographically smallest shortest path.

    The path runs from the entry state before the first layer to the exit state after the last, and must exist.
    Ties between paths with identical labels go to the one through the lower-numbered states.
    """
    ranked = _RankedTrellis(trellis, exit_states)
    num_states = trellis.states
    best_targets = ranked.best_targets()
    nodes = np.arange(len(best_targets))
    pointers = np.where(
        ranked.is_final, nodes, nodes - nodes % num_states + best_targets
    )

    positions = np.full(len(nodes), -1)
    reached = ranked.first_nodes + entry_states
    stride = 1
    positions[reached] = 0
    while len(active := reached[~ranked.is_final[pointers[reached]]]):
        positions[pointers[active]] = positions[active] + stride
        reached = np.append(active, pointers[active])
        pointers = pointers[pointers]
        stride = 2 * stride

    path_nodes = np.flatnonzero((positions >= 0) & ~ranked.is_final)
    graph_indices = np.searchsorted(ranked.first_nodes, path_nodes, "right") - 1
    path_nodes = path_nodes[np.lexsort([positions[path_nodes], graph_indices])]
    bounds = bounds_from_sizes(np.bincount(graph_indices, minlength=len(entry_states)))
    return Paths(
        path_nodes // num_states - graph_indices,
        path_nodes % num_states,
        best_targets[path_nodes],
        bounds,
    )


def collapse_layers(trellis: Trellis) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each graph into the costs and labels of a single layer that can replace it within a longer graph.

    The arcs are the lexicographically smallest shortest paths between all pairs of states, labelled with their ranks.
    Every such path ends by leaving the graph's last layer, so none is a prefix of another, and their ranks also order
    longer paths correctly.
    """
    costs, labels, bounds = trellis
    num_graphs = len(bounds) - 1
    num_states = trellis.states
    reps = (num_states, 1, 1)
    per_exit_trellis = Trellis(
        np.tile(costs, reps),
        np.tile(labels, reps),
        bounds_from_sizes(np.tile(np.diff(bounds), num_states)),
    )
    ranked = _RankedTrellis(
        per_exit_trellis, np.repeat(np.arange(num_states), num_graphs)
    )
    start_nodes = (
        ranked.first_nodes.reshape(num_states, num_graphs, 1) + np.arange(num_states)
    ).transpose(1, 2, 0)
    pad_width = ((0, 0), (0, 0), (num_states, 0))
    return np.pad(
        ranked.costs_to_go[start_nodes], pad_width, constant_values=np.inf
    ), np.pad(ranked.ranks[start_nodes], pad_width)


class _RankedTrellis:
    """The cost-to-go and rank of every node in a trellis, with a goal layer appended to each graph."""

    def __init__(self, trellis: Trellis, exit_states: np.ndarray) -> None:
        self._states = num_states = trellis.states
        bounds = trellis.bounds + np.arange(len(trellis.bounds))
        costs = np.insert(trellis.costs, trellis.bounds[1:], np.inf, axis=0)
        labels = np.insert(
            trellis.labels.astype(np.int64), trellis.bounds[1:], 0, axis=0
        )

        costs_to_go = _costs_to_go(costs, bounds, exit_states)
        target_costs = np.hstack([costs_to_go, np.roll(costs_to_go, -1, axis=0)])
        is_optimal = (
            costs + target_costs[:, None, :] == costs_to_go[:, :, None]
        ) & np.isfinite(costs_to_go)[:, :, None]
        labels = np.where(is_optimal, labels, _UNRANKED).reshape(-1, 2 * num_states)
        first_labels = labels.min(axis=1)

        self.first_nodes = bounds[:-1] * num_states
        self.costs_to_go = costs_to_go.ravel()
        self.is_final = first_labels == _UNRANKED
        self._contenders = (labels == first_labels[:, None]) & ~self.is_final[:, None]
        self.ranks = self._doubled_ranks(np.where(self.is_final, -1, first_labels) + 1)

    def best_targets(self) -> np.ndarray:
        """Return the target of each node's optimal arc with the smallest label, breaking ties by lowest target rank."""
        nodes = np.arange(len(self.ranks))
        targets = (nodes - nodes % self._states)[:, None] + np.arange(2 * self._states)
        return np.where(
            self._contenders, self.ranks.take(targets, mode="clip"), _UNRANKED
        ).argmin(axis=1)

    def _doubled_ranks(self, ranks: np.ndarray) -> np.ndarray:
        """Extend first-label ranks to full-sequence ranks by prefix doubling.

        A final node has rank 0 and points to itself. Several paths may share a node's smallest prefix, but they all
        end in the same layer. A pointer is therefore stored as that layer's first node, ``layer_starts``, and a mask
        over its states, ``end_mask``.
        """
        num_states = self._states
        nodes = np.arange(len(ranks))
        intra_layer = self._contenders[:, :num_states]
        inter_layer = self._contenders[:, num_states:]
        layer_starts = nodes - nodes % num_states + num_states * inter_layer.any(axis=1)
        end_mask = intra_layer | inter_layer
        end_mask[self.is_final, nodes[self.is_final] % num_states] = True
        while True:
            target_nodes = layer_starts[:, None] + np.arange(num_states)
            candidate_ranks = np.where(end_mask, ranks[target_nodes], _UNRANKED)
            next_ranks = candidate_ranks.min(axis=1)
            if not next_ranks.any():
                return ranks
            ranks = np.unique(
                ranks * (ranks.max() + 1) + next_ranks, return_inverse=True
            )[1]
            end_mask = (
                end_mask[target_nodes]
                & (candidate_ranks == next_ranks[:, None])[:, :, None]
            ).any(axis=1)
            layer_starts = layer_starts[layer_starts + candidate_ranks.argmin(axis=1)]


def _costs_to_go(
    costs: np.ndarray, bounds: np.ndarray, exit_states: np.ndarray
) -> np.ndarray:
    """Compute the minimum cost from each layer and state to its graph's goal, in one backward pass over all graphs."""
    num_layers, num_states, _ = costs.shape
    costs_to_go = np.full((num_layers, num_states), np.inf)
    costs_to_go[bounds[1:] - 1, exit_states] = 0
    layers_to_goal = bounds[1:][segment_indices(bounds)] - 1 - np.arange(num_layers)
    layer_groups = np.split(
        np.argsort(layers_to_goal), np.bincount(layers_to_goal).cumsum()
    )
    for layers in layer_groups[1:-1]:
        arc_costs = costs[layers]
        min_costs = (
            arc_costs[:, :, num_states:] + costs_to_go[layers + 1, None, :]
        ).min(axis=2)
        for _ in range(num_states - 1):
            min_costs = np.minimum(
                min_costs,
                (arc_costs[:, :, :num_states] + min_costs[:, None, :]).min(axis=2),
            )
        costs_to_go[layers] = min_costs
    return costs_to_go
