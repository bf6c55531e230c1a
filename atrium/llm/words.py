"""Vectorized word splitting, hashing and lookup for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from atrium.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    spans_to_mask,
    sliding_uint64_view,
    get_lengths,
    mix,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))

# Longest word, in bytes, that can be packed with its length into three uint64 values.
MAX_SHORT_WORD_BYTES = 23
_KEY_MASKS = np.array(
    [
        [256 ** min(max(size - skip, 0), 8) - 1 for size in range(24)]
        for skip in (0, 8, 16)
    ],
    "u8",
)

# The last two UTF-8 bytes of each non-ASCII character that is, or once was, Unicode whitespace.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:], "big")
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or code == 0x180E
]


class WordSpans(NamedTuple):
    """Word spans in ``data``. Text ``i`` has spans ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.BinaryArray:
        """Return the words at ``indices`` (all by default) as a binary array."""
        lengths = self.lengths[indices]
        values = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        return RaggedArray(values, lengths_to_offsets(lengths)).as_bytes()

    def keys(self) -> np.ndarray:
        """Return a ``(3, n_words)`` array of packed keys that uniquely identify short words."""
        uint64_view = sliding_uint64_view(self.data)
        sizes = np.minimum(self.lengths, MAX_SHORT_WORD_BYTES)
        keys = np.zeros((3, len(sizes)), np.uint64)
        for row, masks in enumerate(_KEY_MASKS):
            indices = np.flatnonzero(sizes > 8 * row) if row else slice(None)
            keys[row, indices] = (
                uint64_view[self.starts[indices] + 8 * row] & masks[sizes[indices]]
            )
        keys[2] |= (
            np.minimum(self.lengths, MAX_SHORT_WORD_BYTES + 1).astype(np.uint64) << 56
        )
        return keys

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, without truncating long words."""
        hashes = _hash_keys(self.keys())
        long_indices = np.flatnonzero(self.lengths > MAX_SHORT_WORD_BYTES)
        digests = map(xxhash.xxh3_64_intdigest, self.strings(long_indices).to_pylist())
        hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
        return hashes


def split_words(texts: Sequence[bytes]) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    data, text_starts = _concat_texts(texts, b"\n")
    is_word_byte = np.frombuffer(data.translate(_NON_SPACE_TABLE), bool)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, text_starts))


def split_before_spaces(
    texts: Sequence[bytes], spaces: bytes = b" \t\n\v\f\r"
) -> WordSpans:
    """Split texts losslessly into words that keep their leading whitespace.

    A text is split before each byte in ``spaces``, unless it follows another such byte or
    non-ASCII whitespace.
    """
    data, text_starts = _concat_texts(texts, b"")
    size = text_starts[-1]
    is_space = np.frombuffer(
        data.translate(bytes(byte in spaces for byte in range(256))), bool
    )
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[1:] = is_space[1 : size + 1] > is_space[:size]

    byte_values = np.frombuffer(data, np.uint8)
    non_ascii_indices = np.flatnonzero(is_boundary[1:] & (byte_values[:size] > 127))
    suffixes = (
        byte_values[non_ascii_indices - 1].astype(np.int32) << 8
        | byte_values[non_ascii_indices]
    )
    is_boundary[non_ascii_indices[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)] + 1] = (
        False
    )

    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return WordSpans(
        data,
        boundaries[:-1],
        np.diff(boundaries),
        np.searchsorted(boundaries, text_starts),
    )


def texts_as_single_words(texts: Sequence[bytes]) -> WordSpans:
    """Return one word span covering each non-empty text."""
    data, text_starts = _concat_texts(texts, b"")
    boundaries = np.unique(text_starts)
    return WordSpans(
        data,
        boundaries[:-1],
        np.diff(boundaries),
        np.searchsorted(boundaries, text_starts),
    )


def compute_ngram_hashes(
    hashes: RaggedArray, ngram_size: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each sequence's n-gram hashes and their start indices in ``hashes.values``."""
    ngram_counts = np.maximum(hashes.lengths - ngram_size + 1, 0)
    size = max(len(hashes.values) - ngram_size + 1, 0)
    combined = np.zeros(size, np.uint64)
    for offset in range(ngram_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes.values[offset : offset + size]
    starts = concat_ranges(hashes.offsets[:-1], ngram_counts)
    return RaggedArray(mix(combined[starts]), lengths_to_offsets(ngram_counts)), starts


def repeated_ngram_mask(hashes: RaggedArray, ngram_size: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    ngrams, starts = compute_ngram_hashes(hashes, ngram_size)
    text_ids = offsets_to_segment_ids(ngrams.offsets)
    keys = ngrams.values + text_ids.astype(np.uint64)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicates = duplicates[
        text_ids[order[duplicates]] == text_ids[order[duplicates + 1]]
    ]
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    return spans_to_mask(
        repeated_starts, repeated_starts + ngram_size, len(hashes.values)
    )


class WordIndex:
    """Hash index over a fixed vocabulary of short words, with matches verified by key comparison.

    If two vocabulary words have a hash collision, only one is found, so false negatives are
    possible.
    """

    def __init__(self, vocabulary: WordSpans):
        keys = vocabulary.keys()
        hashes = _hash_keys(keys)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._rows = np.append(order, -1)
        self._keys = np.ascontiguousarray(
            np.vstack([keys.T[order], np.zeros(3, np.uint64)])
        )

    def rows(self, words: WordSpans) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is not found."""
        keys = words.keys()
        hashes = _hash_keys(keys)
        order = np.argsort(hashes)
        positions = np.empty(len(hashes), np.intp)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        is_match = (self._keys.take(positions, axis=0).T == keys).all(axis=0)
        return np.where(is_match, self._rows[positions], -1)


class WordCache:
    """Bounded, direct-mapped cache for an expensive function from words to integer sequences.

    Each word maps to one slot and evicts its previous entry. Slots store the full word rather than
    a hash, so collisions never return a wrong result. Words too long for a slot are recomputed on
    every call.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[bytes]], RaggedArray],
        slot_bits: int = 21,
        capacity: int = 1 << 24,
    ):
        self._compute = compute_fn
        self._slot_bits = slot_bits
        # Mark the cache as full to defer allocation until the first lookup.
        self._capacity = self._used = capacity

    def lookup(self, words: WordSpans) -> RaggedArray:
        """Return one integer sequence per word, computing any cache misses."""
        if self._used > self._capacity * 3 // 4:
            self._slots = np.zeros((1 << self._slot_bits, 4), np.uint64)
            self._pool, self._used = np.empty(self._capacity, np.int32), 0

        keys = words.keys()
        slots = (_hash_keys(keys) >> (64 - self._slot_bits)).astype(np.intp)
        cached = self._slots.take(slots, axis=0).T
        packed_spans = cached[3].astype(np.int64)
        misses = np.flatnonzero(
            (cached[0] != keys[0]) | (cached[1] != keys[1]) | (cached[2] != keys[2])
        )
        if len(misses):
            encoded = words.strings(misses).dictionary_encode()
            computed = self._compute(
                encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            packed_spans[misses] = self._append(computed)[encoded.indices.to_numpy()]
            cacheable = misses[words.lengths[misses] <= MAX_SHORT_WORD_BYTES]
            self._slots[slots[cacheable]] = np.vstack(
                [keys[:, cacheable], packed_spans[cacheable].astype(np.uint64)]
            ).T

        lengths = packed_spans & 0xFFFFFFFF
        return RaggedArray(
            self._pool[concat_ranges(packed_spans >> 32, lengths)],
            lengths_to_offsets(lengths),
        )

    def _append(self, sequences: RaggedArray) -> np.ndarray:
        """Append sequences to the pool and return their spans as ``start << 32 | length``."""
        start, self._used = self._used, self._used + len(sequences.values)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = sequences.values
        return (start + sequences.offsets[:-1]) << 32 | sequences.lengths


def _concat_texts(texts: Sequence[bytes], separator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate texts into a padded buffer and return it with the text offsets."""
    padding = b" " * (MAX_SHORT_WORD_BYTES + 8)
    return separator.join([*texts, padding]), lengths_to_offsets(
        get_lengths(texts) + len(separator)
    )


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return mix(mix(mix(keys[2]) ^ keys[1]) ^ keys[0])
