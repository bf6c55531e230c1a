"""Quantile binning and Newton steps for the logistic loss, shared by both boosted models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Added to each leaf's Hessian sum, which shrinks the values of leaves with few samples.
L2_REGULARIZATION = 1.0


def compute_bin_edges(X: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Compute approximate quantile bin edges per feature, each midway between two observed values."""
    return [_column_bin_edges(column, n_bins) for column in X.T]


def to_bins(X: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map feature values to bin indices, with shape ``(n_features, n_samples)``."""
    return np.array([np.searchsorted(*pair) for pair in zip(edges, X.T)], np.uint8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log odds of the positive class, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def compute_gradients(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each sample's residual (negative gradient) and Hessian, stacked as two rows."""
    probabilities = sigmoid(logits)
    return np.stack([labels - probabilities, probabilities * (1 - probabilities)])


def build_histogram(
    cells: np.ndarray, gradients: np.ndarray, n_cells: int
) -> np.ndarray:
    """Sum the residuals and Hessians from ``compute_gradients`` per histogram cell."""
    return np.stack([np.bincount(cells, row, n_cells) for row in gradients])


def leaf_value(totals: np.ndarray) -> np.ndarray:
    return totals[0] / (totals[1] + L2_REGULARIZATION)


def leaf_gain(totals: np.ndarray) -> np.ndarray:
    return totals[0] * leaf_value(totals)


def split_gains(totals: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting after each bin along the last axis; 0 for the final bin."""
    left = totals.cumsum(axis=-1)
    parent = left[..., -1:]
    return leaf_gain(left) + leaf_gain(parent - left) - leaf_gain(parent)


def _column_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    values, counts = np.unique(column.astype(np.float64), return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, n_bins) * len(column) / n_bins
    )
    return midpoints[np.unique(np.minimum(quantile_indices, len(midpoints) - 1))]
