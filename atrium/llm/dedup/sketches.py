"""Shingle sets, their MinHash paths in an LSH forest, and path collision probabilities.

A path is packed into a 64-bit integer: the tree index in the top byte, followed by ``MAX_DEPTH``
one-byte labels, each from a separate MinHash. Sorting the paths therefore orders the leaves of all
tries, and the leaves under any node are contiguous.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np

from atrium.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix,
    lengths_to_offsets,
    concat_ranges,
)
from atrium.llm.words import split_words, compute_ngram_hashes

MAX_DEPTH = 7


@dataclass(frozen=True)
class LSHForestSettings:
    """Similarity and recall settings for the LSH forest search."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.999999
    n_trees: int = 40

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall < 1
            and 0 < self.n_trees <= 128
        ):
            raise ValueError(
                "Threshold and recall lie between 0 and 1, and trees from 1 to 128"
            )
        if self.chance_to_meet(self.threshold, 1) < self.target_recall:
            raise ValueError(
                f"{self.n_trees} trees cannot reach a recall of {self.target_recall}"
            )

    def chance_to_meet(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that two sets share a ``depth``-label prefix in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.n_trees

    def depth_needed(self, histogram: dict[float, int], searched_depth: int) -> int:
        """Return the longest prefix length whose estimated recall reaches the target.

        ``histogram`` counts the links found so far by similarity. Each is weighted by
        ``1 / chance_to_meet`` to account for missed links. One extra link is assumed exactly at
        the threshold, so the estimate falls back to the worst case when there is little data.
        """
        similarities = np.array([self.threshold, *histogram]).clip(self.threshold)
        estimated_counts = np.array([1, *histogram.values()]) / self.chance_to_meet(
            similarities, searched_depth
        )

        def estimate_recall(depth: int) -> float:
            return np.average(
                self.chance_to_meet(similarities, depth), weights=estimated_counts
            )

        return next(
            (
                d
                for d in range(searched_depth, 1, -1)
                if estimate_recall(d) >= self.target_recall
            ),
            1,
        )

    def least_agreement(self) -> int:
        """Return the minimum number of matching labels required of a candidate pair.

        A true link misses this cutoff with probability at most ``(1 - target_recall) / 1000``.
        """
        n, p = self.n_trees * MAX_DEPTH, self.threshold
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > (1 - self.target_recall) / 1000
        )

    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def compute_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
    words = split_words([text.lower() for text in texts])
    n_words = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(n_words, shingle_words))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = words.hashes()

    shingles, _ = compute_ngram_hashes(RaggedArray(padded, offsets), shingle_words)
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.offsets[:-1]] = True
    return shingles.where(is_first_occurrence)


def compute_forest_paths(sets: RaggedArray, n_trees: int) -> np.ndarray:
    """Return a matrix of paths with one row per set and one column per tree.

    Each MinHash permutes the shingle hashes by multiplying them by an odd number.
    """
    values = (sets.values >> 32).astype(np.uint32) | 1
    multipliers = (
        mix(np.arange(1, n_trees * MAX_DEPTH + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    minhashes = np.array(
        [np.minimum.reduceat(values * m, sets.offsets[:-1]) for m in multipliers]
    )
    labels = ((minhashes.astype(np.uint64) * GOLDEN_RATIO_64) >> 56).astype(np.int64)
    paths = np.arange(n_trees)[:, None]
    for level in labels.reshape(MAX_DEPTH, n_trees, -1):
        paths = paths << 8 | level
    return paths.T


def path_prefixes(paths: np.ndarray, depth: int) -> np.ndarray:
    """Truncate each path to the prefix that identifies its trie node at ``depth``."""
    return paths >> 8 * (MAX_DEPTH - depth)


def shared_prefix_lengths(sorted_paths: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each leaf may share with another leaf.

    In sorted order, the longest match is always with an adjacent leaf. The first and last leaves
    may have a neighbour outside the batch, so they are conservatively assigned ``MAX_DEPTH``.
    """
    differences = sorted_paths[1:] ^ sorted_paths[:-1]
    lengths = sum(
        path_prefixes(differences, depth) == 0 for depth in range(1, MAX_DEPTH + 1)
    )
    return np.maximum(
        np.append(MAX_DEPTH, lengths), np.append(lengths, MAX_DEPTH)
    ).astype(np.int8)
