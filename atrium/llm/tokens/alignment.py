"""Token alignment between two tokenizers on the same text, e.g. for distillation.

Tokenizer A is a byte-level ``tokenizers`` vocabulary and tokenizer B is a SentencePiece model.
Their shared token boundaries split a text into groups that decode to the same bytes on both sides.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from atrium.llm.arrays import (
    RaggedArray,
    get_lengths,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from atrium.llm.tasks import BATCH_BYTES, map_column, map_texts, cache_per_worker
from atrium.llm.tokens.cuts import find_shared_boundaries
from atrium.llm.tokens.encoding import Encoder, token_to_bytes
from atrium.llm.words import WordCache, split_before_spaces, texts_as_single_words

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_HEADER_FORMAT = "<4I4B"


class Alignments(NamedTuple):
    """Token ids and per-group token counts from both tokenizers for a batch of texts."""

    a_ids: RaggedArray
    b_ids: RaggedArray
    a_sizes: RaggedArray
    b_sizes: RaggedArray

    def packed(self) -> list[bytes]:
        """Serialize each text as a header of lengths and item sizes, then four downcast arrays."""
        records = []
        for lists in zip(*(field.rows() for field in self)):
            downcast = [
                arr.astype(np.min_scalar_type(arr.max(initial=0))) for arr in lists
            ]
            header = struct.pack(
                _HEADER_FORMAT, *map(len, downcast), *(arr.itemsize for arr in downcast)
            )
            records.append(b"".join([header, *downcast]))
        return records

    @classmethod
    def in_portions(cls, packed: pa.BinaryArray) -> Iterator[tuple[slice, Alignments]]:
        """Deserialize packed records in batches of about ``BATCH_BYTES``."""
        for batch_slice in batch_slices(
            pc.binary_length(packed).to_numpy(), BATCH_BYTES
        ):
            columns = zip(*map(_unpack_record, packed[batch_slice].to_pylist()))
            yield batch_slice, cls(*map(_concatenate, columns))


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, text_col: str = "text"
) -> DataFrame:
    """Add the packed ``alignment``, the token counts ``n_a`` and ``n_b``, and ``n_groups``.

    B prepends a space to the text, so one is prepended for A too. No special tokens are added, and
    special token strings in the input are treated as plain text. Null and empty texts produce no
    tokens, as do texts that fail to round-trip through either tokenizer (e.g. those with U+2581).
    Texts are never truncated. Runs in a single pass without a shuffle.
    """
    tokenizer_json = Path(a_path).read_text(encoding="utf-8")
    model = Path(b_path).read_bytes()
    get_aligner = cache_per_worker(
        docs.sparkSession, lambda: Aligner(tokenizer_json, model)
    )

    def align(texts: list[bytes]) -> list:
        result = get_aligner().align(texts)
        return [
            result.packed(),
            result.a_ids.lengths,
            result.b_ids.lengths,
            result.a_sizes.lengths,
        ]

    return map_texts(
        docs,
        text_col,
        align,
        "alignment binary, n_a bigint, n_b bigint, n_groups bigint",
    )


def unpack_alignment(aligned_df: DataFrame) -> DataFrame:
    """Add the arrays ``a_ids`` and ``b_ids``, and the group sizes ``a_sizes`` and ``b_sizes``.

    Spark stores and transfers these arrays several times more slowly than the packed format.
    """

    def unpack(packed: pa.BinaryArray) -> Iterator[Sequence]:
        for _, alignments in Alignments.in_portions(packed):
            yield [field.as_lists() for field in alignments]

    output_schema = ", ".join(f"{name} array<int>" for name in Alignments._fields)
    return map_column(aligned_df, F.col("alignment"), unpack, output_schema)


def add_groups_hash(aligned_df: DataFrame) -> DataFrame:
    """Add ``groups_sha256``, the hash of each row's groups formatted as ``a1,a2|b1;a3|b2,b3``.

    Rows without tokens get an empty string.
    """
    get_formatter = cache_per_worker(aligned_df.sparkSession, _GroupFormatter)

    def hash_groups(packed: pa.BinaryArray) -> Iterator[Sequence]:
        for _, alignments in Alignments.in_portions(packed):
            lines = get_formatter().write(alignments).rows()
            yield [
                [
                    hashlib.sha256(line[:-1]).hexdigest() if len(line) else ""
                    for line in lines
                ]
            ]

    return map_column(
        aligned_df, F.col("alignment"), hash_groups, "groups_sha256 string"
    )


class Aligner:
    """Aligns the output of two tokenizers using an id-to-bytes lookup table for each."""

    def __init__(self, tokenizer_json: str, model: bytes):
        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"] = [
            t for t in config["added_tokens"] if not t["special"]
        ]
        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        self._a = Encoder(json.dumps(config))
        self._b = _PieceEncoder(model)
        self._a_bytes = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )
        self._b_bytes = pa.array(self._b.piece_bytes(), pa.large_binary())

    def align(self, texts: Sequence[bytes]) -> Alignments:
        prefixed = [b" " + text if text else b"" for text in texts]
        a_ids, b_ids = self._a.encode(prefixed), self._b.encode(prefixed)
        a = _spell(a_ids.values, self._a_bytes)
        b = _spell(b_ids.values, self._b_bytes)
        decoded = zip(
            prefixed, a.joined(a_ids.offsets).rows(), b.joined(b_ids.offsets).rows()
        )
        is_lossless = [
            text == a_text.tobytes() == b_text.tobytes()
            for text, a_text, b_text in decoded
        ]
        if not all(is_lossless):
            a_ids, b_ids = (
                ids.where(np.repeat(is_lossless, ids.lengths)) for ids in (a_ids, b_ids)
            )
            a = _spell(a_ids.values, self._a_bytes)
            b = _spell(b_ids.values, self._b_bytes)

        boundaries = find_shared_boundaries(
            a.offsets, b.offsets, a_ids.offsets, b_ids.offsets
        )
        group_offsets = np.searchsorted(boundaries[0], a_ids.offsets)
        sizes = (
            RaggedArray(np.diff(side).astype(np.int32), group_offsets)
            for side in boundaries
        )
        return Alignments(a_ids, b_ids, *sizes)


class _PieceEncoder:
    """SentencePiece encoder for texts that already include the model's dummy prefix space.

    If the model preserves whitespace and no piece crosses a word boundary, words are encoded
    independently and cached.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        preserves_spaces = processor.normalize(" a  b ") == "  a  b ".replace(
            " ", SPACE_MARK
        )
        has_multiword_pieces = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._pieces
        )
        self._by_word = preserves_spaces and not has_multiword_pieces
        self._cache = WordCache(self._encode_new)

    def encode(self, texts: Sequence[bytes]) -> RaggedArray:
        words = (
            split_before_spaces(texts, b" ")
            if self._by_word
            else texts_as_single_words(texts)
        )
        return self._cache.lookup(words).joined(words.offsets)

    def piece_bytes(self) -> list[bytes]:
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._processor.is_byte(piece_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece_id, piece in enumerate(self._pieces)
        ]

    def _encode_new(self, words: list[bytes]) -> RaggedArray:
        """Encode words without their leading space; the model re-adds it unless the input is empty."""
        encoded = self._processor.encode([word[1:] for word in words], num_threads=1)
        space_ids = [self._processor.piece_to_id(SPACE_MARK)]
        return RaggedArray.of([ids or space_ids for ids in encoded])


class _GroupFormatter:
    """Formats groups as text using a lookup table of every id with each delimiter in ``MARKS``."""

    MARKS = ",|;"

    def __init__(self):
        self._entries = pa.array([], pa.large_binary())

    def write(self, alignments: Alignments) -> RaggedArray:
        """Return each text's formatted groups as bytes, with a semicolon after every group."""
        a_ids, b_ids, a_sizes, b_sizes = (field.values for field in alignments)
        starts = lengths_to_offsets(a_sizes + b_sizes)
        b_starts = starts[:-1] + a_sizes
        indices = np.empty(starts[-1], np.int32)
        indices[concat_ranges(starts[:-1], a_sizes)] = a_ids * len(self.MARKS)
        indices[concat_ranges(b_starts, b_sizes)] = b_ids * len(self.MARKS)
        indices[b_starts - 1] += self.MARKS.index("|")
        indices[starts[1:] - 1] += self.MARKS.index(";")

        if (max_index := indices.max(initial=0)) >= len(self._entries):
            token_ids = range(2 * (max_index // len(self.MARKS) + 1))
            formatted = (
                f"{token_id}{delimiter}"
                for token_id in token_ids
                for delimiter in self.MARKS
            )
            self._entries = pa.array(formatted, pa.large_binary())
        return _spell(indices, self._entries).joined(starts[alignments.a_sizes.offsets])


def _spell(ids: np.ndarray, id_to_bytes: pa.LargeBinaryArray) -> RaggedArray:
    """Look up the bytes for each id."""
    _, offsets, data = id_to_bytes.take(ids).buffers()
    return RaggedArray(
        np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int64, len(ids) + 1)
    )


def _unpack_record(record: bytes) -> Iterator[np.ndarray]:
    header = struct.unpack_from(_HEADER_FORMAT, record)
    offset = struct.calcsize(_HEADER_FORMAT)
    for length, item_size in zip(header[:4], header[4:]):
        yield np.frombuffer(record, f"u{item_size}", length, offset)
        offset += length * item_size


def _concatenate(lists: Sequence[np.ndarray]) -> RaggedArray:
    return RaggedArray(
        np.concatenate(lists, dtype=np.int32), lengths_to_offsets(get_lengths(lists))
    )
