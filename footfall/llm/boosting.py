"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays for vectorized scoring."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_N_BINS = 128
# The L2 penalty on leaf values.
_L2_PENALTY = 1.0


class Forest(NamedTuple):
    """A tree ensemble stored as parallel node arrays. Both child indices of a leaf point to the leaf itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row. Traversal is vectorized across all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.margins(features))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.25,
    min_leaf_rows: int = 3,
) -> Forest:
    """Fit boosted trees to labels between 0 and 1 using Newton steps on the logistic loss.

    ``monotone_constraints`` has one entry per feature: 1 for non-decreasing predictions, -1 for
    non-increasing and 0 for unconstrained. With no training rows, every probability is 0.5.
    """
    builder = _TreeBuilder(features, monotone_constraints, learning_rate, min_leaf_rows)
    margins = np.zeros(len(labels))
    roots = []
    for _ in range(n_trees):
        predictions = _sigmoid(margins)
        grad_stats = np.stack(
            [
                predictions - labels,
                predictions * (1 - predictions),
                np.ones(len(labels)),
            ]
        )
        roots.append(
            builder.grow(
                np.arange(len(labels)), grad_stats, margins, depth, -np.inf, np.inf
            )
        )
    return Forest(*map(np.array, zip(*builder.nodes)), np.array(roots), depth)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, chosen at the widest gaps and at evenly spaced ranks."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _N_BINS:
        return midpoints
    quantile_indices = np.linspace(0, len(midpoints) - 1, _N_BINS * 3 // 4).astype(int)
    return midpoints[
        np.union1d(quantile_indices, np.argsort(-np.diff(distinct))[: _N_BINS // 4 - 1])
    ]


def _optimal_leaf_value(
    stat_sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within the bounds and its loss reduction, given gradient and Hessian sums."""
    gradient = stat_sums[0]
    hessian = stat_sums[1] + _L2_PENALTY
    value = np.clip(-gradient / hessian, low, high)
    return value, -(gradient + hessian * value / 2) * value


class _TreeBuilder:
    """Builds trees on binned features, storing all nodes in one list of ``(feature, threshold, left, right, value)``."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: Sequence[int],
        learning_rate: float,
        min_leaf_rows: int,
    ):
        self.thresholds = [_candidate_thresholds(values) for values in features.T]
        self.bins = [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(self.thresholds, features.T)
        ]
        self.directions = np.array(monotone_constraints)
        self.learning_rate = learning_rate
        self.min_leaf_rows = min_leaf_rows
        self.nodes = []

    def grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        margins: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        """Build a subtree for ``rows``, add its bounded leaf values to ``margins``, and return its root index."""
        node_stats = grad_stats[:, rows]
        node = len(self.nodes)
        value, gain = _optimal_leaf_value(node_stats.sum(axis=1), low, high)
        self.nodes.append((0, 0.0, node, node, self.learning_rate * value))
        split = self._best_split(rows, node_stats, gain, low, high) if depth else None
        if split is None:
            margins[rows] += self.learning_rate * value
            return node

        feature, split_bin, midpoint = split
        # To enforce monotonicity, a constrained split keeps one subtree's values below the midpoint and the other's above.
        child_bounds = {
            0: [(low, high)] * 2,
            1: [(low, midpoint), (midpoint, high)],
            -1: [(midpoint, high), (low, midpoint)],
        }
        goes_left = self.bins[feature][rows] <= split_bin
        children = zip(
            [rows[goes_left], rows[~goes_left]], child_bounds[self.directions[feature]]
        )
        left, right = (
            self.grow(child_rows, grad_stats, margins, depth - 1, *bounds)
            for child_rows, bounds in children
        )
        self.nodes[node] = (
            feature,
            self.thresholds[feature][split_bin],
            left,
            right,
            0.0,
        )
        return node

    def _best_split(
        self,
        rows: np.ndarray,
        node_stats: np.ndarray,
        parent_gain: float,
        low: float,
        high: float,
    ) -> tuple | None:
        histograms = [
            [np.bincount(bins[rows], stat, _N_BINS) for bins in self.bins]
            for stat in node_stats
        ]
        left_sums = np.cumsum(histograms, axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        (left_value, left_gain), (right_value, right_gain) = _optimal_leaf_value(
            left_sums, low, high
        ), _optimal_leaf_value(right_sums, low, high)
        is_valid = np.minimum(left_sums[2], right_sums[2]) >= self.min_leaf_rows
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain, -np.inf)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > parent_gain + 1e-9
            else None
        )
