"""Gradient-boosted decision trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from logloom.llm.arrays import sigmoid

_NUM_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. A split needs a gain of at least ``min_gain`` and ``min_leaf_rows`` on each side."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 3
    min_gain: float = 1.0


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees. A row moves to node ``child``, or ``child + 1`` if its feature exceeds the threshold.

    A leaf is its own child and has an infinite threshold, so all rows can take the same number of steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row, traversing all trees at once."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    targets: np.ndarray,
    monotonic_constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit boosted trees by minimizing logistic loss on ``targets`` in [0, 1]. With no rows, every prediction is 0.5.

    ``monotonic_constraints`` has one entry per feature: +1 if the prediction must be non-decreasing in that feature,
    -1 if it must be non-increasing, and 0 if it is unconstrained.
    """
    builder = _TreeBuilder(features, np.asarray(monotonic_constraints), config)
    bias = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    margins, roots = np.full(len(features), bias), []
    for _ in range(config.trees):
        roots.append(len(builder.nodes))
        predicted = sigmoid(margins)
        margins += builder.add_tree(predicted - targets, predicted * (1 - predicted))
    return Forest(
        bias, config.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Grows trees on histograms of binned features, and appends (feature, threshold, child, value) to ``nodes``."""

    def __init__(
        self,
        features: np.ndarray,
        monotonic_constraints: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._rows = features
        self._trends = monotonic_constraints
        self._boosting = config
        quantiles = np.arange(1, _NUM_BINS) / _NUM_BINS
        bin_edges = (
            np.quantile(features, quantiles, axis=0)
            if len(features)
            else np.zeros((_NUM_BINS - 1, len(monotonic_constraints)))
        )
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges.T, features.T)
            ]
        )
        self._cells = bins + np.arange(len(monotonic_constraints)) * _NUM_BINS

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return its leaf value for each row.

        A split on a constrained feature bounds both subtrees at the midpoint of the two child values, so no
        descendant leaf can violate monotonicity.
        """
        values = np.zeros(len(gradients))
        stack = [(len(self.nodes), np.arange(len(gradients)), 0, -np.inf, np.inf)]
        self.nodes.append(None)
        while stack:
            node, row_indices, depth, low, high = stack.pop()
            grad_hess = gradients[row_indices], hessians[row_indices]
            split = (
                self._best_split(row_indices, *grad_hess, low, high)
                if depth < self._boosting.depth
                else None
            )
            if split is None:
                value = (
                    self._boosting.learning_rate
                    * _compute_leaf_value_and_gain(
                        grad_hess[0].sum(), grad_hess[1].sum(), low, high
                    )[0]
                )
                self.nodes[node], values[row_indices] = (0, np.inf, node, value), value
                continue
            feature, goes_right, midpoint = split
            column = self._rows[row_indices, feature]
            child = len(self.nodes)
            constraint = self._trends[feature]
            self.nodes[node] = (
                feature,
                (column[~goes_right].max() + column[goes_right].min()) / 2,
                child,
                0.0,
            )
            self.nodes += [None, None]
            left_bounds, right_bounds = (
                ((low, midpoint), (midpoint, high))[::constraint]
                if constraint
                else ((low, high), (low, high))
            )
            stack.append((child, row_indices[~goes_right], depth + 1, *left_bounds))
            stack.append((child + 1, row_indices[goes_right], depth + 1, *right_bounds))
        return values

    def _best_split(
        self,
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best split's feature, right-child mask and child value midpoint, or None if the gain is too low."""
        bins = self._cells[row_indices]
        num_features = len(self._trends)
        histogram_weights = (
            np.repeat(gradients, num_features),
            np.repeat(hessians, num_features),
            None,
        )
        left = np.array(
            [
                np.bincount(bins.ravel(), weights, num_features * _NUM_BINS)
                for weights in histogram_weights
            ],
            float,
        )
        left = left.reshape(3, num_features, _NUM_BINS).cumsum(axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = _compute_leaf_value_and_gain(
            left[0], left[1], low, high
        )
        right_value, right_gain = _compute_leaf_value_and_gain(
            right[0], right[1], low, high
        )
        is_valid = np.minimum(left[2], right[2]) >= max(self._boosting.min_leaf_rows, 1)
        is_valid &= self._trends[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain, -np.inf)
        best_bin = int(gains.argmax())
        if (
            gains.flat[best_bin]
            - _compute_leaf_value_and_gain(gradients.sum(), hessians.sum(), low, high)[
                1
            ]
            < self._boosting.min_gain
        ):
            return None
        return (
            best_bin // _NUM_BINS,
            bins[:, best_bin // _NUM_BINS] > best_bin,
            (left_value.flat[best_bin] + right_value.flat[best_bin]) / 2,
        )


def _compute_leaf_value_and_gain(
    gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value clipped to [``low``, ``high``] and the resulting loss reduction."""
    value = np.clip(-gradient / (hessian + _L2_PENALTY), low, high)
    return value, -gradient * value - (hessian + _L2_PENALTY) * value**2 / 2
