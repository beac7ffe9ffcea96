"""Histogram-based gradient-boosted trees for binary classification, using Newton steps (Chen and Guestrin, 2016)."""

from dataclasses import dataclass

import numpy as np

from stillroom.llm.training import sigmoid

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. The children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), int)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_indices, nodes], 1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - num_internal_nodes].sum(1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
    l2: float = 1.0,
) -> BoostedTrees:
    """Fit trees level by level to minimise log loss. A node with no useful split sends all samples left."""
    num_samples, num_features = samples.shape
    bin_edges = np.quantile(samples, np.linspace(0, 1, _BINS), axis=0, method="lower").T
    bin_ids = (
        np.column_stack(
            [np.searchsorted(*column) for column in zip(bin_edges, samples.T)]
        )
        + np.arange(num_features) * _BINS
    )
    model = BoostedTrees(
        np.zeros((num_trees, 2**depth - 1), int),
        np.zeros((num_trees, 2**depth - 1)),
        np.zeros((num_trees, 2**depth)),
    )
    log_odds = np.zeros(num_samples)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probs = sigmoid(log_odds)
        derivatives, nodes = (labels - probs, probs * (1 - probs)), np.zeros(
            num_samples, int
        )
        for level_size in 2 ** np.arange(depth):
            keys = (nodes[:, None] * num_features * _BINS + bin_ids).ravel()
            neg_grad, hess = (
                np.bincount(
                    keys,
                    np.repeat(values, num_features),
                    level_size * num_features * _BINS,
                )
                .reshape(-1, num_features, _BINS)
                .cumsum(2)
                for values in derivatives
            )
            scores = neg_grad**2 / (hess + l2) + (
                neg_grad[..., -1:] - neg_grad
            ) ** 2 / (hess[..., -1:] - hess + l2)
            gains = (scores - scores[..., -1:]).reshape(level_size, -1)
            best_feature, best_bin = np.divmod(gains.argmax(1), _BINS)
            threshold = np.where(
                gains.max(1) > 1e-6, bin_edges[best_feature, best_bin], np.inf
            )
            (
                features[level_size - 1 : 2 * level_size - 1],
                thresholds[level_size - 1 : 2 * level_size - 1],
            ) = (best_feature, threshold)
            nodes = 2 * nodes + (
                samples[np.arange(num_samples), best_feature[nodes]] > threshold[nodes]
            )
        neg_grad, hess = (
            np.bincount(nodes, values, len(leaves)) for values in derivatives
        )
        leaves[:] = learning_rate * neg_grad / (hess + l2)
        log_odds += leaves[nodes]
    return model
