"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, 2001).

A column of non-negative integers is stored as bitmaps: slice ``j`` holds bit ``j`` of every row,
packed 64 rows per word. The first array axis indexes slices, least significant first, and the last
indexes words. Any axes in between hold independent columns, which are processed as a batch.
"""

from __future__ import annotations

import numpy as np

# Attributes per subset-sum lookup table, chosen so that one byte can index any subset.
ATTRIBUTE_GROUP_SIZE = 8


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, zero-padding the final word."""
    packed = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 8), np.uint8)
    packed[..., : -(-flags.shape[-1] // 8)] = np.packbits(
        flags, axis=-1, bitorder="little"
    )
    return packed.view("<u8")


def to_bit_slices(columns: np.ndarray) -> np.ndarray:
    """Bit-slice unsigned integers (rows on the last axis) to the largest value's bit width."""
    bit_width = max(int(columns.max(initial=0)).bit_length(), 1)
    return np.stack([to_bitmaps(columns >> bit & 1 != 0) for bit in range(bit_width)])


def add(left: np.ndarray, right: np.ndarray, shift: int = 0) -> np.ndarray:
    """Compute ``left + (right << shift)`` by ripple carry; ``left`` needs >= ``shift`` slices."""
    longer, shorter = sorted((left[shift:], right), key=len, reverse=True)
    shape = np.broadcast_shapes(left.shape[1:], right.shape[1:])
    total = np.empty((shift + len(longer) + 1, *shape), np.uint64)
    total[:shift] = left[:shift]
    carry = total[-1]
    scratch = np.empty(shape, np.uint64)
    carry.fill(0)
    for position, (bits, result) in enumerate(zip(longer, total[shift:])):
        if position < len(shorter):
            half_sum = np.bitwise_xor(bits, shorter[position], out=scratch)
            np.bitwise_xor(half_sum, carry, out=result)
            carry &= half_sum
            carry |= np.bitwise_and(bits, shorter[position], out=scratch)
        else:
            np.bitwise_xor(bits, carry, out=result)
            carry &= bits
    return total if carry.any() else total[:-1]


class WeightedSums:
    """Computes weighted sums of bit-sliced attributes for many integer weight vectors.

    Bit ``b`` of the weights selects a subset of the attributes, whose sum is scaled by ``2 ** b``.
    Subset sums are precomputed for each group of ``ATTRIBUTE_GROUP_SIZE`` attributes and reused
    across all weight vectors.
    """

    def __init__(self, attributes: np.ndarray):
        starts = range(0, attributes.shape[1], ATTRIBUTE_GROUP_SIZE)
        self._tables = [
            _subset_sums(attributes[:, start : start + ATTRIBUTE_GROUP_SIZE])
            for start in starts
        ]

    def of(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """Return bit-sliced sums per row of ``weights``, and the bias keeping them non-negative."""
        sign_bit = int(max(weights.max(), ~weights.min(), 1)).bit_length()
        planes = weights >> np.arange(sign_bit + 1)[:, None, None] & 1
        subsets = np.packbits(planes, axis=-1, bitorder="little")

        plane_sums = self._tables[0].take(subsets[..., 0], axis=1)
        for group, table in enumerate(self._tables[1:], start=1):
            plane_sums = add(plane_sums, table.take(subsets[..., group], axis=1))

        # The sign bit has negative weight. Inverting its sum negates it, up to a constant bias.
        np.invert(plane_sums[:, sign_bit], out=plane_sums[:, sign_bit])
        total = plane_sums[:, 0]
        for plane in range(1, sign_bit + 1):
            total = add(total, plane_sums[:, plane], plane)
        return total, (2 ** len(plane_sums) - 1) << sign_bit


def top_k_bitmaps(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return bitmaps of each column's top ``k`` eligible rows, breaking ties by row order.

    Slices are scanned from the most significant down. Candidates with the bit set are all selected
    if they fit within ``k``; otherwise the candidates without it are dropped. Any candidates left
    at the end are tied and fill the remaining positions.
    """
    selected = np.zeros_like(eligible)
    candidates = eligible
    remaining = np.full((len(eligible), 1), k)
    for bits in slices[::-1]:
        higher = candidates & bits
        n_higher = np.bitwise_count(higher).sum(axis=1, keepdims=True, dtype=np.int64)
        fits = n_higher <= remaining
        selected |= higher * fits
        candidates = np.where(fits, candidates ^ higher, higher)
        remaining -= n_higher * fits

    flags = _unpack_bitmaps(candidates[tied := np.flatnonzero(remaining[:, 0])])
    selected[tied] |= to_bitmaps(flags & (flags.cumsum(axis=1) <= remaining[tied]))
    return selected


def decode_selected_rows(
    slices: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the column index, row index and value (mod ``2 ** 64``) of each ``selected`` row."""
    columns, words = np.nonzero(selected)
    matches, bit_offsets = np.nonzero(
        _unpack_bitmaps(selected[columns, words][:, None])
    )
    columns, words = columns[matches], words[matches]
    bits = slices[:64, columns, words] >> bit_offsets.astype(np.uint64) & 1
    values = (bits << np.arange(len(bits), dtype=np.uint64)[:, None]).sum(axis=0)
    return columns, words * 64 + bit_offsets, values


def _subset_sums(attributes: np.ndarray) -> np.ndarray:
    """Build a lookup table whose column ``s`` sums the attributes selected by bitmask ``s``."""
    bit_width, n_attributes, n_words = attributes.shape
    table = np.zeros(
        (bit_width + (n_attributes - 1).bit_length(), 1 << n_attributes, n_words),
        np.uint64,
    )
    for index in range(n_attributes):
        n_filled = 1 << index
        table[:, n_filled : 2 * n_filled] = add(
            table[:, :n_filled], attributes[:, index, None]
        )
    nonzero_slices = np.flatnonzero(table[:, -1].any(axis=1))
    return table[: nonzero_slices.max(initial=0) + 1]


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)
