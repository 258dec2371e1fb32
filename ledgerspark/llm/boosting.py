"""Gradient-boosted trees with logistic loss, for a training set of bounded size.

The fitted model is three small arrays. It is serialized with the job and scores rows in the task that produced them.
"""

from dataclasses import dataclass

import numpy as np

from ledgerspark.llm.calibration import sigmoid

_NUM_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node n routes values above its threshold to 2n + 2, else to 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, X: np.ndarray) -> np.ndarray:
        """Return the raw margin (sum of leaf values) for each row of the feature matrix."""
        scores = np.zeros(len(X))
        row_indices = np.arange(len(X))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(X), np.intp)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node + 1 + (X[row_indices, features[node]] > thresholds[node])
                )
            scores += leaves[node - len(features)]
        return scores


def fit_trees(
    X: np.ndarray,
    y: np.ndarray,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees using histogram-based splits. Each tree takes one Newton step on the loss."""
    bin_edges = np.array([_compute_bin_edges(column) for column in X.T])
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, X.T)]
    )
    margins, trees = np.zeros(len(X)), []
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residual, hessian = y - probs, probs * (1 - probs)
        node = np.zeros(len(X), np.intp)
        features = []
        thresholds = []
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                bins, node, 2**level, residual, hessian
            )
            node = 2 * node + (bins[np.arange(len(X)), feature[node]] > split_bin[node])
            features.extend(feature)
            thresholds.extend(bin_edges[feature, split_bin])
        leaves = (
            learning_rate
            * np.bincount(node, residual, 2**depth)
            / (np.bincount(node, hessian, 2**depth) + _LEAF_PENALTY)
        )
        margins += leaves[node]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin. A low-cardinality feature gets one bin per distinct value."""
    inner_edges = np.quantile(
        np.unique(column), np.linspace(0, 1, _NUM_BINS - 1), method="nearest"
    )
    return np.append(inner_edges, np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin routed to the left child, for each node in a level."""
    num_features = bins.shape[1]
    hist_idx = (
        (node[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
    ).ravel()
    left_residual, left_hessian = (
        np.bincount(
            hist_idx,
            np.repeat(values, num_features),
            num_nodes * num_features * _NUM_BINS,
        )
        .reshape(num_nodes, num_features, _NUM_BINS)
        .cumsum(2)
        for values in (residual, hessian)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_residual**2 / (left_hessian + _LEAF_PENALTY) + right_residual**2 / (
        right_hessian + _LEAF_PENALTY
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
