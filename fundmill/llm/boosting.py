"""Gradient-boosted trees for binary classification, with probability calibration.

The trees are oblivious: all nodes at a level share the same split, so a batch of rows is assigned to
leaves with one comparison per level.
"""

from typing import NamedTuple

import numpy as np

_N_BINS = 32
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Forest(NamedTuple):
    """Split features (``columns``) and thresholds (``cuts``) per tree and level, and leaf values per tree."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row."""
        n_trees, depth = self.columns.shape
        leaf_ids = np.zeros((len(features), n_trees), np.int32)
        for level in range(depth):
            leaf_ids = 2 * leaf_ids + (
                features[:, self.columns[:, level]] > self.cuts[:, level]
            )
        return self.leaves[np.arange(n_trees), leaf_ids].sum(axis=1)


def _get_split_candidates(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    if len(distinct) <= _N_BINS:
        return np.pad(distinct, (0, _N_BINS - len(distinct)), mode="edge")
    return np.quantile(values, np.arange(1, _N_BINS + 1) / _N_BINS, method="higher")


def _find_best_split(
    bins: np.ndarray, leaf_ids: np.ndarray, grad: np.ndarray, hess: np.ndarray
) -> tuple[int, int]:
    """Return the feature and bin that maximize the second-order split gain summed over all leaves."""
    shape = (leaf_ids.max() + 1, bins.shape[1], _N_BINS)
    histogram_idx = (
        (leaf_ids[:, None] * shape[1] + np.arange(shape[1])) * _N_BINS + bins
    ).ravel()
    g, h = (
        np.bincount(histogram_idx, np.repeat(weights, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (grad, hess)
    )
    gains = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
        h[..., -1:] - h + _L2_PENALTY
    )
    return np.unravel_index(gains.sum(axis=0).argmax(), shape[1:])


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> Forest:
    """Fit boosted trees on logistic loss with Newton steps (Friedman, "Greedy function approximation", 2001)."""
    bin_edges = np.array([_get_split_candidates(column) for column in features.T])
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T, strict=True)
        ]
    )
    forest = Forest(
        np.zeros((n_trees, depth), int),
        np.zeros((n_trees, depth)),
        np.zeros((n_trees, 1 << depth)),
    )
    margins = np.zeros(len(labels))
    for tree in range(n_trees):
        probabilities, leaf_ids = sigmoid(margins), np.zeros(len(labels), int)
        grad, hess = probabilities - labels, probabilities * (1 - probabilities)
        for level in range(depth):
            column, split_bin = _find_best_split(bins, leaf_ids, grad, hess)
            forest.columns[tree, level], forest.cuts[tree, level] = (
                column,
                bin_edges[column, split_bin],
            )
            leaf_ids = 2 * leaf_ids + (bins[:, column] > split_bin)
        g, h = (np.bincount(leaf_ids, weights, 1 << depth) for weights in (grad, hess))
        forest.leaves[tree] = -learning_rate * g / (h + _L2_PENALTY)
        margins += forest.leaves[tree, leaf_ids]
    return forest


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve (pool adjacent violators) and return its margins and positive rates."""
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.column_stack(
        [unique_margins * counts, np.bincount(inverse, labels), counts]
    ):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    margin_sums, n_positive, sizes = np.array(pools).T
    return margin_sums / sizes, n_positive / sizes


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest decision threshold of at least 0.5 that achieves ``min_precision``.

    Returns infinity if no threshold does.
    """
    for threshold in np.unique([0.5, *probabilities[probabilities >= 0.5]]):
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf
