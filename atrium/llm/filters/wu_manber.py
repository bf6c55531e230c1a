"""Vectorized multi-pattern byte string search (Wu and Manber, 1994).

A cursor marks a candidate match end. The block of bytes before it is hashed into a shift table,
which gives the distance the cursor can skip without missing a match. On a zero shift, a suffix
hash selects a bucket of candidate patterns, which are verified against the buffer. The buffer is
split into segments with one cursor each, so a few array operations advance all cursors at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from atrium.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sliding_uint64_view,
    get_lengths,
    mix,
    lengths_to_offsets,
    batch_slices,
)

# Minimum pattern length of each class. Shifts are bounded by the shortest pattern in a class, so
# classes are searched separately to keep one short pattern from slowing down the whole search.
LENGTH_CLASSES = (1, 6, 12, 28)

_MAX_SUFFIX_LENGTH = 40
_SEGMENT_LENGTH = 512
_PADDING = bytes(8)
_MAX_BATCH_COMPARISONS = 1 << 18


class WuManber:
    """Matcher that finds all occurrences of a set of non-empty patterns, including overlaps."""

    def __init__(self, patterns: Sequence[bytes]):
        self.lengths = get_lengths(patterns)
        self._stored = b"".join([_PADDING, *patterns, _PADDING])
        self._ends = len(_PADDING) + np.cumsum(self.lengths)
        u64_view = sliding_uint64_view(self._stored)
        self._prefixes = _read_prefixes(u64_view, self._ends, self.lengths)
        classes = np.searchsorted(LENGTH_CLASSES, self.lengths, "right")
        self._tables = [
            _MatchTables(
                u64_view, self._ends, self.lengths, np.flatnonzero(classes == class_id)
            )
            for class_id in np.unique(classes)
        ]

    def find(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match."""
        data = b"".join([_PADDING, data, _PADDING])
        u64_view = sliding_uint64_view(data)
        matches = [np.empty((2, 0), np.int64)]
        for tables in self._tables:
            for ends, pattern_ids in tables.candidates(
                u64_view, len(data) - len(_PADDING)
            ):
                matches.append(self._confirm(data, u64_view, ends, pattern_ids))
        starts, pattern_ids = np.hstack(matches)
        return starts - len(_PADDING), pattern_ids

    def _confirm(
        self,
        data: bytes,
        u64_view: np.ndarray,
        ends: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> np.ndarray:
        """Verify candidates against the buffer with a prefix check, then a full comparison."""
        in_bounds = ends - self.lengths[pattern_ids] >= len(_PADDING)
        ends = ends[in_bounds]
        pattern_ids = pattern_ids[in_bounds]
        prefix_matches = (
            _read_prefixes(u64_view, ends, self.lengths[pattern_ids])
            == self._prefixes[pattern_ids]
        )
        ends = ends[prefix_matches]
        pattern_ids = pattern_ids[prefix_matches]
        lengths = self.lengths[pattern_ids]
        spans = zip(ends.tolist(), self._ends[pattern_ids].tolist(), lengths.tolist())
        is_match = [
            data[end - n : end] == self._stored[pat_end - n : pat_end]
            for end, pat_end, n in spans
        ]
        return np.stack([ends - lengths, pattern_ids])[:, np.array(is_match, bool)]


class _MatchTables:
    """Shift table and suffix hash buckets for one length class."""

    def __init__(
        self,
        u64_view: np.ndarray,
        ends: np.ndarray,
        lengths: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        self.suffix = int(min(lengths[pattern_ids].min(), _MAX_SUFFIX_LENGTH))
        self.block = min(8, max(self.suffix // 2, min(self.suffix, 4)))
        n_shifts = self.suffix - self.block + 1
        self.shift_bits = min(26, (32 * n_shifts * len(pattern_ids)).bit_length())
        self.shifts = np.full(1 << self.shift_bits, n_shifts, np.uint8)
        for shift in reversed(range(n_shifts)):
            self.shifts[self._block_slots(u64_view, ends[pattern_ids] - shift)] = shift

        self.bucket_bits = (2 * len(pattern_ids)).bit_length()
        slots = self._suffix_slots(u64_view, ends[pattern_ids])
        sizes = np.bincount(slots, minlength=1 << self.bucket_bits)
        self.buckets = RaggedArray(
            pattern_ids[np.argsort(slots)], lengths_to_offsets(sizes)
        )

    def candidates(
        self, u64_view: np.ndarray, max_end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate (end offsets, pattern indices), up to offset ``max_end``."""
        ends = self._stops(u64_view, max_end)
        slots = self._suffix_slots(u64_view, ends)
        sizes = self.buckets.offsets[slots + 1] - self.buckets.offsets[slots]
        for batch in batch_slices(sizes, _MAX_BATCH_COMPARISONS):
            yield np.repeat(ends[batch], sizes[batch]), self.buckets.take(
                slots[batch]
            ).values

    def _stops(self, u64_view: np.ndarray, max_end: int) -> np.ndarray:
        """Scan the buffer and return the cursor positions with a zero shift."""
        cursors = np.arange(len(_PADDING) + self.suffix, max_end + 1, _SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SEGMENT_LENGTH, max_end + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_slots(u64_view, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidate_ends)

    def _block_slots(self, u64_view: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = _before(u64_view, ends, self.block) * GOLDEN_RATIO_64
        return (hashes >> (64 - self.shift_bits)).astype(np.intp)

    def _suffix_slots(self, u64_view: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(0, self.suffix, 8):
            hashes = mix(
                hashes ^ _before(u64_view, ends - offset, min(8, self.suffix - offset))
            )
        return (hashes >> (64 - self.bucket_bits)).astype(np.intp)


def _before(u64_view: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Read the ``size`` bytes (at most eight) before each end offset as a uint64."""
    return u64_view[ends - 8] >> (64 - 8 * size)


def _read_prefixes(
    u64_view: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the prefix (at most eight bytes) of each span as a uint64."""
    return u64_view[ends - lengths] << (64 - 8 * np.minimum(lengths, 8)).astype(
        np.uint64
    )
