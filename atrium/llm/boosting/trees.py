"""Gradient-boosted decision trees on binned features (Friedman, 2002)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from atrium.llm.boosting.histograms import (
    compute_bin_edges,
    compute_gradients,
    build_histogram,
    leaf_value,
    prior_logit,
    split_gains,
    to_bins,
)

N_BINS = 32


class Tree(NamedTuple):
    """A complete binary tree, stored per level as each node's split feature and bin threshold.

    Samples whose bin is at most the threshold go to the left child.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        nodes = np.zeros(bins.shape[1], np.intp)
        for features, thresholds in self.levels:
            nodes = _route_to_children(bins, nodes, features, thresholds)
        return self.leaves[nodes]


@dataclass
class BoostedTrees:
    edges: list[np.ndarray]
    intercept: float
    trees: list[Tree]

    def logits(self, X: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each row of ``X``."""
        bins = to_bins(X, self.edges)
        return sum(
            (tree.predict(bins) for tree in self.trees), np.full(len(X), self.intercept)
        )


def fit_boosted_trees(
    X: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.25,
    seed: int = 0,
) -> BoostedTrees:
    """Fit boosted trees, each on a random half of the features and a gradient-based row sample.

    Rows with larger residuals are more likely to be sampled. Inverse probability weighting keeps
    the histograms unbiased, while the many well-classified rows add little cost.
    """
    rng = np.random.default_rng(seed)
    model = BoostedTrees(compute_bin_edges(X, N_BINS), prior_logit(labels), [])
    bins = to_bins(X, model.edges)
    logits = np.full(len(labels), model.intercept)
    for _ in range(n_trees):
        gradients = compute_gradients(logits, labels)
        sample_probs = np.clip(2 * np.abs(gradients[0]), 0.03, 1)
        row_ids = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_ids = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
        tree = _grow_tree(
            bins.take(row_ids, axis=1),
            gradients[:, row_ids] / sample_probs[row_ids],
            feature_ids,
            depth,
        )
        tree.leaves[:] *= learning_rate
        model.trees.append(tree)
        logits += tree.predict(bins)
    return model


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, feature_ids: np.ndarray, depth: int
) -> Tree:
    nodes, levels = np.zeros(bins.shape[1], np.intp), []
    for level in range(depth):
        histograms = [
            build_histogram(nodes * N_BINS + bins[i], gradients, N_BINS << level)
            for i in feature_ids
        ]
        gains = np.hstack(
            [split_gains(histogram.reshape(2, -1, N_BINS)) for histogram in histograms]
        )
        best_indices, thresholds = np.divmod(gains.argmax(axis=1), N_BINS)
        levels.append((feature_ids[best_indices], thresholds.astype(np.uint8)))
        nodes = _route_to_children(bins, nodes, *levels[-1])
    return Tree(levels, leaf_value(build_histogram(nodes, gradients, 1 << depth)))


def _route_to_children(
    bins: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Route each sample from its current node to the left or right child."""
    flat_indices = (features * len(nodes)).take(nodes) + np.arange(len(nodes))
    return 2 * nodes + (bins.take(flat_indices) > thresholds.take(nodes))
