"""Generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log odds are a sum of lookup table entries, with one table per feature and one per selected
feature pair. The tables are trained by cyclic boosting, fitting a shallow tree to each term in turn.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from atrium.llm.boosting.histograms import (
    compute_bin_edges,
    compute_gradients,
    build_histogram,
    leaf_gain,
    leaf_value,
    prior_logit,
    sigmoid,
    split_gains,
)


@dataclass
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        term_edges = [edges[feature] for feature in features]
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(bin_edges, X[:, i])
            for i, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def contributions(self, X: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log odds, with shape ``(n_terms, n_samples)``."""
        return np.array([term.table.take(term.cells(X)) for term in self.terms])

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.contributions(X).sum(axis=0))


def fit_additive_model(
    X: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = 8,
    n_rounds: int = 60,
    learning_rate: float = 0.05,
    n_bins: int = 128,
    n_pair_bins: int = 16,
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    intercept = prior_logit(labels)
    logits = np.full(len(labels), intercept)

    def boost(
        terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> list[Term]:
        cells_by_term = [term.cells(X) for term in terms]
        for _ in range(n_rounds):
            for term, cells in zip(terms, cells_by_term):
                totals = build_histogram(
                    cells, compute_gradients(logits, labels), term.table.size
                )
                update = learning_rate * fit_tree(totals.reshape(2, *term.table.shape))
                term.table += update
                logits[:] += update.take(cells)
        return terms

    main_edges = compute_bin_edges(X, n_bins)
    pair_edges = compute_bin_edges(X, n_pair_bins)
    main_effects = boost(
        [Term.empty((i,), main_edges) for i in range(X.shape[1])], _fit_tree_1d
    )
    pairs = _rank_pairs(X, compute_gradients(logits, labels), pair_edges)[:n_pairs]
    interactions = boost([Term.empty(pair, pair_edges) for pair in pairs], _fit_tree_2d)
    return AdditiveModel(intercept, main_effects + interactions)


def _fit_tree_1d(totals: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree to one feature's histogram and return the leaf value for each bin."""
    if depth:
        gains = split_gains(totals)
        if gains.max() > 0:
            children = np.split(totals, [gains.argmax() + 1], axis=1)
            return np.concatenate(
                [_fit_tree_1d(child, depth - 1) for child in children]
            )
    return np.full(totals.shape[1], leaf_value(totals.sum(axis=1)))


def _fit_tree_2d(totals: np.ndarray) -> np.ndarray:
    """Return per-cell values of the best tree that splits on one feature, then on the other."""
    gain, values = _split_rows_first(totals)
    transposed_gain, transposed_values = _split_rows_first(totals.swapaxes(1, 2))
    return values if gain >= transposed_gain else transposed_values.T


def _split_rows_first(totals: np.ndarray) -> tuple[float, np.ndarray]:
    cumulative = totals.cumsum(axis=1)
    children = (cumulative, cumulative[:, -1:] - cumulative)
    gains = sum(
        leaf_gain(child.sum(axis=2)) + split_gains(child).max(axis=1)
        for child in children
    )
    best_split = gains.argmax()
    child_values = [_fit_tree_1d(child[:, best_split], depth=1) for child in children]
    return gains[best_split], np.repeat(
        child_values, [best_split + 1, len(gains) - best_split - 1], axis=0
    )


def _rank_pairs(
    X: np.ndarray, gradients: np.ndarray, edges: Sequence[np.ndarray]
) -> list[tuple[int, int]]:
    """Rank all feature pairs by the gain of their best four-quadrant split on the residuals (FAST)."""
    bins = [np.searchsorted(bin_edges, column) for bin_edges, column in zip(edges, X.T)]

    def score_interaction(pair: tuple[int, int]) -> float:
        height, width = (len(edges[i]) + 1 for i in pair)
        totals = build_histogram(
            bins[pair[0]] * width + bins[pair[1]], gradients, height * width
        )
        top_left = totals.reshape(2, height, width).cumsum(axis=1).cumsum(axis=2)
        top = top_left[:, :, -1:]
        left = top_left[:, -1:]
        parent = top_left[:, -1:, -1:]
        quadrants = (
            top_left,
            top - top_left,
            left - top_left,
            parent - top - left + top_left,
        )
        return sum(map(leaf_gain, quadrants)).max()

    return sorted(
        combinations(range(len(edges)), 2), key=score_interaction, reverse=True
    )
