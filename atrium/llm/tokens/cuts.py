"""Search for the token boundaries shared by two tokenizations of the same texts."""

from __future__ import annotations

import numpy as np


def find_shared_boundaries(
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    a_anchors: np.ndarray,
    b_anchors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices, in order, at which two sorted arrays of token offsets have equal values.

    The anchors are indices already known to match, such as the starts and ends of texts. Each
    interval between anchors is split recursively at a shared boundary near its midpoint until no
    interval contains one. All intervals at the same depth are split in one vectorized step.
    """
    a_to_b = np.full(len(a_offsets), -1, np.int64)
    a_to_b[a_anchors] = b_anchors
    starts, ends = a_anchors[:-1], a_anchors[1:]
    while len(starts):
        # An interval with a single token on either side cannot be split further.
        splittable = np.flatnonzero(
            (ends - starts > 1) & (a_to_b[ends] - a_to_b[starts] > 1)
        )
        starts = starts[splittable]
        ends = ends[splittable]
        a_splits, b_splits = _find_central_boundaries(
            a_offsets, b_offsets, starts, ends
        )
        found = np.flatnonzero(a_splits >= 0)
        a_to_b[a_splits[found]] = b_splits[found]
        endpoints = np.stack([starts[found], a_splits[found], ends[found]], axis=1)
        starts = endpoints[:, :2].ravel()
        ends = endpoints[:, 1:].ravel()
    a_indices = np.flatnonzero(a_to_b >= 0)
    return a_indices, a_to_b[a_indices]


def _find_central_boundaries(
    a_offsets: np.ndarray, b_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the A and B indices of each A interval's most central shared boundary, or -1 if none.

    A's boundaries are probed from the midpoint outward and looked up in B by binary search. The
    number of probes doubles each round, so even a huge interval with no match takes few rounds.
    """
    boundaries = np.full((2, len(starts)), -1, np.int64)
    pending = np.arange(len(starts))
    midpoints = (starts + ends) >> 1
    n_candidates = ends - starts - 1
    n_probed = 0
    while len(pending):
        probes = np.minimum(
            np.arange(n_probed, 2 * n_probed + 1), n_candidates[:, None] - 1
        )
        a_indices = (
            midpoints[:, None] + (probes + 1 >> 1) * (2 * (probes & 1) - 1)
        ).ravel()
        offsets = a_offsets[a_indices]
        b_indices = np.searchsorted(b_offsets, offsets)

        hits = np.flatnonzero(b_offsets[b_indices] == offsets)
        hit_intervals = hits // probes.shape[1]
        first_hits = np.flatnonzero(np.diff(hit_intervals, prepend=-1))
        hits = hits[first_hits]
        resolved = pending[hit_intervals[first_hits]]
        boundaries[0, resolved], boundaries[1, resolved] = (
            a_indices[hits],
            b_indices[hits],
        )

        n_probed = 2 * n_probed + 1
        n_candidates[hit_intervals] = 0
        remaining = np.flatnonzero(n_candidates > n_probed)
        pending = pending[remaining]
        midpoints = midpoints[remaining]
        n_candidates = n_candidates[remaining]
    return boundaries
