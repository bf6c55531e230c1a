"""Token shard file format, with ids bit-packed to the minimum width for the vocabulary.

Shard layout (all numbers are little-endian):

- blocks of ``block_size`` ids (the last may be shorter), ``bits`` bits per id, low bits first;
- each block's byte offset and the last block's end offset, then each block's CRC-32, as int64;
- the document ids, their null flags, and the document boundary offsets, as int64;
- a footer: ``bits``, ``block_size``, the block count, the document count, and ``MAGIC``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from atrium.llm.arrays import RaggedArray, lengths_to_offsets

MAGIC = b"ATRTOK01"

_FOOTER_FORMAT = "<IIQQ8s"
_FOOTER_SIZE = struct.calcsize(_FOOTER_FORMAT)


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id below ``vocabulary_size``."""
    return max(vocabulary_size - 1, 1).bit_length()


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids, zero-padding the result to a byte boundary.

    Each group of 64 ids fills exactly ``bits`` 64-bit words, so each of the 64 slots is vectorized
    across all groups.
    """
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(
            f"Ids from {ids.min()} to {ids.max()} do not fit into {bits} bits"
        )
    slots = np.pad(ids.astype(np.uint64), (0, -len(ids) % 64)).reshape(-1, 64).T
    words = np.zeros((bits, slots.shape[1]), "<u8")
    for slot, values in enumerate(slots):
        word, shift = divmod(slot * bits, 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of ``pack_ids``.

    Groups of 8 ids are byte-aligned, with a stride of ``bits`` bytes.
    """
    n_groups = (count + 7) // 8
    padded = packed + bytes(bits + 8)
    ids = np.empty((n_groups, 8), "<i4")
    for slot in range(8):
        byte, shift = divmod(slot * bits, 8)
        ids[:, slot] = np.ndarray(n_groups, "<u8", padded, byte, (bits,)) >> shift & (
            2**bits - 1
        )
    return ids.ravel()[:count]


def write_shard(
    file: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, RaggedArray]],
    bits: int,
    block_size: int,
) -> tuple[pa.Array, int]:
    """Stream document batches into a shard and return the document ids and total token count."""
    doc_id_batches = []
    lengths = []
    block_sizes = []
    checksums = []

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), block_size):
            block = pack_ids(ids[start : start + block_size], bits)
            block_sizes.append(file.write(block))
            checksums.append(zlib.crc32(block))

    buffer = np.empty(0, np.int32)
    for doc_ids, tokens in batches:
        doc_id_batches.append(doc_ids)
        lengths.append(tokens.lengths)
        buffer = np.concatenate([buffer, tokens.values])
        full_blocks, buffer = np.split(buffer, [len(buffer) - len(buffer) % block_size])
        write_blocks(full_blocks)
    write_blocks(buffer)

    doc_ids = pa.concat_arrays(doc_id_batches)
    bounds = lengths_to_offsets(np.concatenate(lengths))
    for section in (
        lengths_to_offsets(block_sizes),
        checksums,
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        bounds,
    ):
        file.write(np.asarray(section).astype("<i8").tobytes())
    file.write(
        struct.pack(
            _FOOTER_FORMAT, bits, block_size, len(block_sizes), len(doc_ids), MAGIC
        )
    )
    return doc_ids, int(bounds[-1])


class ShardReader:
    """Random-access reader for a token shard.

    Document ``doc_ids[i]`` spans token positions ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER_SIZE
        footer = file.read_at(_FOOTER_SIZE, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("Not a complete token shard")
        self.bits, self.block_size, n_blocks, n_docs, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        section_ends = np.cumsum(
            [n_blocks + 1, n_blocks, n_docs, n_docs, n_docs + 1]
        ).tolist()
        metadata = np.frombuffer(
            file.read_at(8 * section_ends[-1], footer_offset - 8 * section_ends[-1]),
            "<i8",
        )
        self._offsets, self._checksums, doc_ids, null_mask, self.bounds = np.split(
            metadata, section_ends[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=null_mask.astype(bool))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, fetching their blocks in one range read."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"Positions {start} to {stop} are not among {self.bounds[-1]} ids"
            )
        start_block = start // self.block_size
        stop_block = -(-stop // self.block_size)
        offsets = self._offsets[start_block : stop_block + 1].tolist()
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        blocks = [np.empty(0, np.int32)]
        for block_index, byte_start, byte_end in zip(
            range(start_block, stop_block), offsets, offsets[1:]
        ):
            block = data[byte_start - offsets[0] : byte_end - offsets[0]]
            if zlib.crc32(block) != self._checksums[block_index]:
                raise ValueError(f"Block {block_index} of a token shard is damaged")
            count = min(
                self.block_size, self.bounds[-1] - block_index * self.block_size
            )
            blocks.append(unpack_ids(block, self.bits, count))
        base_position = start_block * self.block_size
        return np.concatenate(blocks)[start - base_position : stop - base_position]
