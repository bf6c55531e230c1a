"""Ragged array and 64-bit hashing utilities."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]]) -> RaggedArray:
        """Build a ragged array from lists of 32-bit integers."""
        offsets = lengths_to_offsets(get_lengths(sequences))
        return cls(
            np.fromiter(chain.from_iterable(sequences), np.int32, offsets[-1]), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the sequences at ``indices``, in that order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, bounds: np.ndarray) -> RaggedArray:
        """Concatenate the sequences between each pair of consecutive ``bounds``."""
        return RaggedArray(self.values, self.offsets[bounds])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of each sequence with a flat boolean ``mask``."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the sequences as views."""
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_bytes(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        byte_offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            byte_offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def from_bytes(items: Sequence[bytes], dtype: str = "u1") -> RaggedArray:
    """Build a ragged array from byte strings; the inverse of ``RaggedArray.as_bytes``."""
    values = np.frombuffer(b"".join(items), dtype)
    return RaggedArray(
        values, lengths_to_offsets(get_lengths(items)) // values.itemsize
    )


def get_lengths(items: Sequence[Sequence]) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``lengths`` whole numbers from each of the ``starts``, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence, returning 0 for empty ones."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield batches with total weight at most ``limit``; an oversized item gets its own batch."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


# SplitMix64 constants (Steele et al., 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


class IntHashTable:
    """Immutable hash table from non-negative integers to int32 values, with vectorized lookups."""

    def __init__(self, entries: Mapping[int, int], missing: int):
        self._bits = (3 * len(entries) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._values = np.full(1 << self._bits, missing, np.int32)
        keys = pending_keys = np.fromiter(entries, np.int64)
        while len(pending_keys):
            slots = self._slots(pending_keys)
            self._keys[slots] = pending_keys
            pending_keys = pending_keys[self._keys[slots] != pending_keys]
        self._values[self._slots(keys)] = list(entries.values())

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._slots(keys)]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find the first matching or empty slot for each key by linear probing."""
        slots = (keys.astype(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)).view(
            np.int64
        )
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys[next_slots]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return slots


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i:i + 8]`` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
