"""Pairwise comparison of the sets in an LSH bucket (a trie node), in tiles of bounded size.

A tile compares one block of the bucket's sets with another (``side`` -1 and 1, in that order) or
with itself (``side`` 0). Two sets may collide in many trees. To evaluate each pair only once, it is
assigned to the first such tree, and skipped if it already matched on a previously searched, longer
prefix. Pairs within the same dense cluster (``crowd``) are already resolved.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from atrium.llm.arrays import RaggedArray, lengths_to_offsets, batch_slices
from atrium.llm.dedup.sketches import path_prefixes
from atrium.operators.graph import kernels

_MAX_BATCH_CELLS = 1 << 22


class Tile:
    """A tile's rows and its candidate pairs, stored as row indices ``left[i]``, ``right[i]``."""

    def __init__(
        self,
        rows: pa.RecordBatch,
        threshold: Fraction,
        depth: int,
        searched_depth: int | None,
    ):
        self.rows, self.threshold = rows, threshold
        self.sizes = rows["n_shingles"].to_numpy().astype(np.int64)
        self.paths = rows["paths"].flatten().to_numpy().reshape(len(rows), -1)

        sides = rows["side"].to_numpy()
        self.upper = np.flatnonzero(sides <= 0)
        self.lower = np.flatnonzero(sides >= 0)
        tree = rows["prefix"][0].as_py() >> 8 * depth
        prior_prefixes = path_prefixes(self.paths[:, :tree].T, depth)
        if searched_depth:
            prior_prefixes = np.vstack(
                [prior_prefixes, path_prefixes(self.paths.T, searched_depth)]
            )

        cluster_ids = rows["crowd"].to_numpy()
        is_candidate = self.upper[:, None] < self.lower
        is_candidate &= cluster_ids[self.upper, None] != cluster_ids[self.lower]
        for tree_slice in batch_slices(
            np.full(len(prior_prefixes), is_candidate.size), _MAX_BATCH_CELLS
        ):
            if is_candidate.any():
                prefixes = prior_prefixes[tree_slice]
                prefix_differs = (
                    prefixes.take(self.upper, 1)[:, :, None]
                    != prefixes.take(self.lower, 1)[:, None]
                )
                is_candidate &= prefix_differs.all(axis=0)
        upper_indices, lower_indices = np.nonzero(is_candidate)
        left = self.upper[upper_indices]
        right = self.lower[lower_indices]
        pair_sizes = self.sizes[left], self.sizes[right]
        passes_size_filter = self._reaches(
            np.minimum(*pair_sizes), np.maximum(*pair_sizes)
        )
        self.left = left[passes_size_filter]
        self.right = right[passes_size_filter]

    def promising_rows(self, min_matching_labels: int) -> pa.RecordBatch:
        """Return the rows in any pair with enough matching labels to justify fetching shingles."""
        labels = self.paths.view(np.uint8)
        n_trees = self.paths.shape[1]
        selected = np.zeros(len(labels), bool)
        batch_size = _MAX_BATCH_CELLS // labels.shape[1]
        for start in range(0, len(self.left), batch_size):
            left = self.left[start : start + batch_size]
            right = self.right[start : start + batch_size]
            needs_check = ~(selected[left] & selected[right])
            left = left[needs_check]
            right = right[needs_check]
            is_match = (labels[left] == labels[right]).sum(
                axis=1
            ) - n_trees >= min_matching_labels
            selected[left[is_match]] = selected[right[is_match]] = True
        return self.rows.filter(selected)

    def links(self, include_pairs: bool) -> Iterator[list]:
        """Verify candidate pairs on their shingles and aggregate them into one row per linked set.

        The columns are the set's ID, the smallest set in its connected component within the tile,
        the total document count of its neighbours, its minimum similarity, and its neighbours and
        their similarities. The last two are empty lists unless ``include_pairs`` is set.
        """
        if not len(self.left):
            return
        intersection = self._intersections()[self.left, self.right - self.lower[0]]
        union = self.sizes[self.left] + self.sizes[self.right] - intersection
        is_linked = self._reaches(intersection, union)
        if not is_linked.any():
            return
        left = self.left[is_linked]
        right = self.right[is_linked]
        endpoints = np.append(left, right).astype(np.min_scalar_type(len(self.rows)))
        order = np.argsort(endpoints, kind="stable")
        neighbours = np.append(right, left)[order]
        similarity = np.tile((intersection / union)[is_linked], 2)[order]
        degrees = np.bincount(endpoints)
        linked_rows = np.flatnonzero(degrees)
        offsets = lengths_to_offsets(degrees[degrees > 0])

        set_ids = self.rows["node"].to_numpy()
        n_copies = self.rows["n_copies"].to_numpy()
        components = kernels.components(pa.table({"src": left, "dst": right}))[
            "component"
        ]
        pair_offsets = offsets if include_pairs else np.zeros_like(offsets)
        yield [
            set_ids[linked_rows],
            set_ids[components],
            np.add.reduceat(n_copies[neighbours], offsets[:-1]),
            np.minimum.reduceat(similarity, offsets[:-1]),
            RaggedArray(
                set_ids[neighbours[: pair_offsets[-1]]], pair_offsets
            ).as_lists(),
            RaggedArray(similarity[: pair_offsets[-1]].copy(), pair_offsets).as_lists(),
        ]

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def _intersections(self) -> np.ndarray:
        """Count the shingles shared by each upper and lower row, using binary matrix products."""
        shingles = self.rows["shingles"].flatten().to_numpy()
        order = np.argsort(shingles)
        equals_previous = np.append(False, np.diff(shingles[order]) == 0)
        is_shared = equals_previous | np.roll(equals_previous, -1)
        row_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)[order[is_shared]]
        column_ids = np.cumsum(~equals_previous[is_shared]) - 1

        counts = np.zeros((len(self.upper), len(self.lower)), np.int64)
        batch_width = max(_MAX_BATCH_CELLS // len(self.sizes), 1)
        for start in range(
            0, column_ids[-1] + 1 if len(column_ids) else 0, batch_width
        ):
            batch = slice(*np.searchsorted(column_ids, [start, start + batch_width]))
            incidence = np.zeros(
                (len(self.sizes), column_ids[batch][-1] - start + 1), np.float32
            )
            incidence[row_ids[batch], column_ids[batch] - start] = 1
            counts += (
                incidence[: len(self.upper)] @ incidence[self.lower[0] :].T
            ).astype(np.int64)
        return counts
