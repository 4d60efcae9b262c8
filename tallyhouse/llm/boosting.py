"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row, in heap order: node i has children 2i+1 and 2i+2.

    A sample goes right if its value exceeds the threshold. Nodes with no useful split have an
    infinite threshold, so all trees have equal depth and traversal is vectorized over samples
    and trees.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of `samples`."""
        tree_count, num_internal = self.features.shape
        trees = np.arange(tree_count)
        nodes = np.zeros((len(samples), tree_count), np.intp)
        for _ in range(num_internal.bit_length()):
            feature_values = np.take_along_axis(samples, self.features[trees, nodes], 1)
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - num_internal].sum(1))


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. `penalty` is L2 leaf regularization; `min_gain` is the minimum split gain."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_gain: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest by Newton boosting on logistic loss. With no samples, it predicts 0.5."""
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        num_internal = 2**self.depth - 1
        features = np.zeros((self.trees, num_internal), np.intp)
        thresholds = np.full((self.trees, num_internal), np.inf)
        leaves = np.zeros((self.trees, num_internal + 1))
        if not len(labels):
            return Forest(bias, features, thresholds, leaves)

        edges = np.stack([self._edges(column) for column in samples.T])
        binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        logits = np.full(len(labels), bias)
        rows = np.arange(len(labels))
        for tree in range(self.trees):
            probs = _sigmoid(logits)
            neg_grad, hess = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(labels), np.intp)
            for level in range(self.depth):
                feature, split_bin = self._best_splits(
                    binned, nodes, 2**level, neg_grad, hess
                )
                level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
                features[tree, level_slice] = feature
                thresholds[tree, level_slice] = edges[feature, split_bin]
                nodes = 2 * nodes + (binned[feature[nodes], rows] > split_bin[nodes])
            grad_sum, hess_sum = (
                np.bincount(nodes, w, num_internal + 1) for w in (neg_grad, hess)
            )
            leaves[tree] = self.learning_rate * grad_sum / (hess_sum + self.penalty)
            logits += leaves[tree, nodes]
        return Forest(bias, features, thresholds, leaves)

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return quantile bin upper edges: midway to the next distinct value, or inf if none."""
        distinct = np.append(np.unique(column), np.inf)
        quantiles = np.quantile(
            column, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        *derivatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        histogram_indices = binned + nodes * self.bins
        left_grad, left_hess = (
            np.stack(
                [
                    np.bincount(idx, w, num_nodes * self.bins)
                    for idx in histogram_indices
                ]
            )
            .reshape(len(binned), num_nodes, self.bins)
            .swapaxes(0, 1)
            .cumsum(2)
            for w in derivatives
        )
        total_grad = left_grad[..., -1:]
        total_hess = left_hess[..., -1:]
        gains = (
            left_grad**2 / (left_hess + self.penalty)
            + (total_grad - left_grad) ** 2 / (total_hess - left_hess + self.penalty)
            - total_grad**2 / (total_hess + self.penalty)
        ).reshape(num_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(1), self.bins)
        return feature, np.where(
            gains.max(1) >= self.min_gain, split_bin, self.bins - 1
        )
