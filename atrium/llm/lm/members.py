"""Hierarchical softmax over the tokens within each class (Morin and Bengio, 2005).

The tokens of a class are the leaves of a Huffman tree. Each internal node is a logistic classifier
on the network's hidden state, so the odds between any two tokens depend on the context, the
probabilities sum to 1, and scoring a token only evaluates the few nodes on its path.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from atrium.llm.arrays import lengths_to_offsets, concat_ranges

# Step size for a rarely visited node, as a multiple of the base learning rate.
_NODE_LEARNING_RATE = 150


@dataclass(frozen=True)
class HierarchicalSoftmax:
    """Huffman tree paths for each token and parameters for each internal node.

    ``offsets`` delimits each token's path in ``forks`` (node indices) and ``sides`` (branch signs,
    1 or -1). The logit of branch 1 is the node's ``prior`` plus the dot product of its ``weights``
    and the hidden state.
    """

    offsets: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    prior: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, classes: np.ndarray, freqs: np.ndarray, n_hidden: int, dtype: np.dtype
    ) -> HierarchicalSoftmax:
        """Build trees that predict each token's within-class frequency for any hidden state."""
        paths, odds = [[] for _ in classes], []
        for label in np.unique(classes):
            heap = [
                (float(freqs[token]), [token])
                for token in np.flatnonzero(classes == label)
            ]
            heapq.heapify(heap)
            while len(heap) > 1:
                (left_freq, left_ids), (right_freq, right_ids) = heapq.heappop(
                    heap
                ), heapq.heappop(heap)
                for edge, ids in enumerate((left_ids, right_ids), 2 * len(odds)):
                    for token in ids:
                        paths[token].append(edge)
                odds.append(right_freq / left_freq)
                heapq.heappush(heap, (left_freq + right_freq, left_ids + right_ids))
        edges = np.array([edge for path in paths for edge in path], np.int32)
        return cls(
            lengths_to_offsets([len(path) for path in paths]),
            edges // 2,
            (edges % 2 * 2 - 1).astype(np.int8),
            np.log(odds).astype(dtype),
            np.zeros((len(odds), n_hidden), dtype),
        )

    def log_probs(self, hidden: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each token's within-class natural log probability, given its ``hidden`` column."""
        paths = _PathBatch(self, hidden, ids)
        losses = np.log1p(np.exp(-np.abs(paths.margins))) - np.minimum(paths.margins, 0)
        return -np.bincount(paths.targets, losses, len(ids))

    def learn(
        self,
        hidden: np.ndarray,
        ids: np.ndarray,
        is_real: np.ndarray,
        learning_rate: float,
    ) -> np.ndarray:
        """Update the weights in place and return the gradient of the summed loss for ``hidden``.

        The step size decreases with the hidden state's squared norm and the node's visit count in
        the batch, which together bound the curvature of the loss.
        """
        paths = _PathBatch(self, hidden, ids, is_real)
        d_logits = (np.tanh(paths.margins / 2) - 1) / 2 * paths.sides
        d_states = np.zeros_like(paths.states)
        _scatter_add_rows(
            d_states, paths.targets, np.einsum("ij,i->ij", paths.weights, d_logits)
        )

        squared_norms = 1 + np.einsum("ij,ij->i", paths.states, paths.states)
        rate = _NODE_LEARNING_RATE * learning_rate
        n_visits = np.bincount(paths.forks).take(paths.forks)
        steps = -rate / (1 + rate / 4 * n_visits.astype(d_logits.dtype))
        steps *= d_logits / squared_norms.take(paths.targets)
        _scatter_add_rows(
            self.weights, paths.forks, np.einsum("ij,i->ij", paths.seen, steps)
        )
        return d_states.T


class _PathBatch:
    """One row per node on each target's path; ``margins`` are the logits of the branches taken."""

    def __init__(
        self,
        trees: HierarchicalSoftmax,
        hidden: np.ndarray,
        ids: np.ndarray,
        is_real: np.ndarray | bool = True,
    ):
        starts = trees.offsets.take(ids)
        depths = (trees.offsets.take(ids + 1) - starts) * is_real
        indices = concat_ranges(starts, depths)
        self.targets = np.repeat(np.arange(len(ids)), depths)
        self.forks = trees.forks.take(indices).astype(np.intp)
        self.sides = trees.sides.take(indices)
        self.states = np.ascontiguousarray(hidden.T)
        self.seen = self.states.take(self.targets, axis=0)
        self.weights = trees.weights.take(self.forks, axis=0)
        logits = trees.prior.take(self.forks) + np.einsum(
            "ij,ij->i", self.weights, self.seen
        )
        self.margins = logits * self.sides


def _scatter_add_rows(out: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    # Scatter-add costs the same for complex and real values, so pack two floats per element.
    view_dtype = (
        np.result_type(out, np.complex64) if out.shape[1] % 2 == 0 else out.dtype
    )
    for column, values in zip(out.view(view_dtype).T, rows.view(view_dtype).T):
        np.add.at(column, indices, values)
