"""SentencePiece encoding as a Viterbi search over the lattice of a text's pieces.

In a unigram model, an edge's weight is the score of its piece. In a BPE model, a piece sequence is
the encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). A BPE edge therefore has weight 0 after a compatible piece and
negative infinity otherwise. In both models, the last piece is the only state needed to continue
encoding a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

from atrium.llm.arrays import (
    GOLDEN_RATIO_64,
    IntHashTable,
    RaggedArray,
    spans_to_mask,
    from_bytes,
    get_lengths,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from atrium.llm.tokens.merges import MergeHistories
from atrium.llm.words import WordCache, split_before_spaces, texts_as_single_words

SPACE_MARK = "▁"

# Sentinel id for the predecessor of the first piece.
START = -1

_WORD_END = re.compile(r"[^ ] ")
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
_MAX_BATCH_CHARS = 1 << 17
_VERDICT_BITS = 19


class ViterbiPaths(NamedTuple):
    """The ``score`` and ``last`` piece of the best path to each position in a batch of texts.

    ``meet`` marks the sync points: positions that no piece spans, so all paths pass through them.
    Scores are relative to the previous sync point.
    """

    origins: np.ndarray
    score: np.ndarray
    last: np.ndarray
    meet: np.ndarray

    def carried(self, origin: int, position: int) -> float:
        """Return the cumulative score from ``origin`` to the last sync point before ``position``."""
        return self.score[origin:position][self.meet[origin:position]].sum()


class Lattice:
    """Piece lattice for a SentencePiece model.

    Input texts must be normalized, with plain spaces instead of ``SPACE_MARK``. An out-of-vocabulary
    character has the temporary id ``size + code point`` until it is mapped to byte or unknown ids.
    """

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        proto = schema.ModelProto.FromString(model)
        piece_types = schema.ModelProto.SentencePiece
        spec = proto.trainer_spec
        self._is_bpe = spec.model_type == spec.BPE
        if spec.model_type not in (spec.BPE, spec.UNIGRAM) or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined pieces are supported"
            )

        self.size = len(proto.pieces)
        self._spellings = [
            piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces
        ]
        ids_by_type = {piece_type: [] for piece_type in piece_types.Type.values()}
        for piece_id, piece in enumerate(proto.pieces):
            ids_by_type[piece.type].append(piece_id)
        self._ids = {
            self._spellings[piece_id]: piece_id
            for piece_id in ids_by_type[piece_types.NORMAL]
        }
        scores = {
            piece_text: proto.pieces[i].score for piece_text, i in self._ids.items()
        }
        self.longest = max(map(len, self._ids))
        self.words_stand_apart = not any(map(_WORD_END.search, self._ids))

        # The extra trailing entry is shared by all unknown characters.
        self._lengths = np.append(get_lengths(self._spellings), 1)
        unknown_score = min(scores.values()) - 10
        self._weights = np.array(
            [*(piece.score for piece in proto.pieces), unknown_score]
        )
        self._verdicts = np.full(1 << _VERDICT_BITS, -1, np.int64)
        if self._is_bpe:
            self._histories = MergeHistories(self._spellings, scores, self.piece_id)
        self._arcs, self._piece_at = _build_trie(self._ids)
        self._byte_ids = {
            int(self._spellings[i][3:5], 16): i for i in ids_by_type[piece_types.BYTE]
        }
        self._cache = WordCache(self._best_paths, slot_bits=20, capacity=1 << 22)

    def normalize(self, text: bytes) -> str:
        return self._processor.normalize(text.decode(errors="replace")).replace(
            SPACE_MARK, " "
        )

    def piece_id(self, piece_text: str) -> int | None:
        """Return the lattice id of a piece or single character, or ``None`` for any other string."""
        return self._ids.get(
            piece_text, self.size + ord(piece_text) if len(piece_text) == 1 else None
        )

    def encode(self, texts: Sequence[str]) -> RaggedArray:
        """Return the ids on each text's best path. Results for recent words are cached."""
        data = [text.encode() for text in texts]
        words = (
            split_before_spaces(data, b" ")
            if self.words_stand_apart
            else texts_as_single_words(data)
        )
        ids = self._cache.lookup(words).joined(words.offsets)
        if self._byte_ids:
            return ids
        is_unknown = ids.values == self._processor.unk_id()
        prev_is_unknown = np.append(False, is_unknown)
        prev_is_unknown[ids.offsets] = False
        return ids.where(~(is_unknown & prev_is_unknown[:-1]))

    def continuation(self, text: str, prev_piece: int) -> str:
        """Return the part of ``text`` that still needs encoding when it follows ``prev_piece``.

        Without byte fallback, consecutive unknown characters collapse into a single id.
        """
        if self._byte_ids or prev_piece < self.size:
            return text
        piece_ids = self._trace([text]).values
        return text[np.argmin(np.append(piece_ids >= self.size, False)) :]

    def forward(
        self, texts: Sequence[str], n_starts: np.ndarray, prev_pieces: np.ndarray
    ) -> ViterbiPaths:
        """Run a batched Viterbi forward pass, with each text following its piece in ``prev_pieces``.

        Pieces may only start in a text's first ``n_starts`` characters. The segments between sync
        points are vectorized too, so scripts without spaces need no extra iterations.
        """
        text_offsets = lengths_to_offsets(get_lengths(texts) + 1)
        code_points = np.frombuffer(
            "\0".join([*texts, ""]).encode("utf-32-le"), "<i4"
        ).astype(np.int64)
        code_points[text_offsets[1:] - 1] = 0x1FFFFF
        score = np.full(len(code_points), -np.inf)
        last_piece = np.full(len(code_points), START)
        score[text_offsets[:-1]], last_piece[text_offsets[:-1]] = 0, prev_pieces

        starts, pieces = map(
            np.concatenate,
            zip(*self._steps(code_points, concat_ranges(text_offsets[:-1], n_starts))),
        )
        ends = starts + self._lengths.take(pieces, mode="clip")
        is_sync_point = ~spans_to_mask(starts + 1, ends, len(code_points))
        depths = (
            starts
            - np.maximum.accumulate(np.arange(len(code_points)) * is_sync_point)[starts]
        )
        counts = np.bincount(depths)
        order = np.argsort(
            depths.astype(np.min_scalar_type(len(counts))), kind="stable"
        )

        # Edges at depth 0 start at sync points, where the score resets to zero.
        prefix_score = np.zeros(len(code_points))
        for edges in RaggedArray(order, lengths_to_offsets(counts)).rows():
            edges = edges[prefix_score[starts[edges]] > -np.inf]
            edge_starts = starts[edges]
            edge_pieces = pieces[edges]
            edge_ends = ends[edges]
            new_score = prefix_score[edge_starts] + self._step_weights(
                last_piece[edge_starts], edge_pieces
            )
            improved = new_score > score[edge_ends]
            score[edge_ends[improved]], last_piece[edge_ends[improved]] = (
                new_score[improved],
                edge_pieces[improved],
            )
            prefix_score = score
        return ViterbiPaths(text_offsets[:-1], score, last_piece, is_sync_point)

    def _best_paths(self, words: Sequence[bytes]) -> RaggedArray:
        texts = [word.decode() for word in words]
        batches = [
            self._trace(texts[span])
            for span in batch_slices(get_lengths(texts), _MAX_BATCH_CHARS)
        ]
        piece_ids = np.concatenate([batch.values for batch in batches])
        offsets = lengths_to_offsets(
            np.concatenate([batch.lengths for batch in batches])
        )
        unknown_indices = np.flatnonzero(piece_ids >= self.size)
        if not self._byte_ids:
            piece_ids[unknown_indices] = self._processor.unk_id()
        elif len(unknown_indices):
            unique_ids, inverse = np.unique(piece_ids, return_inverse=True)
            expanded_ids = [
                (
                    [piece_id]
                    if piece_id < self.size
                    else [self._byte_ids[b] for b in self._spell(piece_id).encode()]
                )
                for piece_id in unique_ids.tolist()
            ]
            return RaggedArray.of(expanded_ids).take(inverse).joined(offsets)
        return RaggedArray(piece_ids, offsets)

    def _trace(self, texts: Sequence[str]) -> RaggedArray:
        """Recover the best paths by backtracking from each sync point to the previous one."""
        paths = self.forward(texts, get_lengths(texts), np.full(len(texts), START))
        on_path = paths.meet.copy()
        on_path[paths.origins] = False
        cursors = np.flatnonzero(on_path)
        while len(cursors):
            cursors = cursors - self._lengths.take(paths.last[cursors], mode="clip")
            cursors = cursors[~paths.meet[cursors]]
            on_path[cursors] = True
        return RaggedArray(paths.last, np.append(paths.origins, len(on_path))).where(
            on_path
        )

    def _steps(
        self, code_points: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Walk the trie from all ``starts`` at once, yielding match positions and ids per length."""
        nodes = np.zeros(len(starts), np.int64)
        for depth in range(self.longest):
            arc_keys = nodes << 21 | code_points[starts + depth]
            nodes = self._arcs.get(arc_keys).astype(np.int64)
            pieces = self._piece_at[nodes]
            if depth == 0:
                pieces = np.where(pieces == START, self.size + arc_keys, pieces)
            matched = np.flatnonzero(pieces != START)
            active = np.flatnonzero(nodes)
            yield starts[matched], pieces[matched]
            starts, nodes = starts[active], nodes[active]

    def _step_weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if not self._is_bpe:
            return self._weights.take(pieces, mode="clip")
        pairs = (prev_pieces + 1) << 31 | pieces
        slots = (
            (pairs.astype(np.uint64) * GOLDEN_RATIO_64) >> (64 - _VERDICT_BITS)
        ).astype(np.intp)
        cache_entries = self._verdicts[slots]
        misses = np.flatnonzero(cache_entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            is_compatible = self._histories.fit(
                (new_pairs >> 31) - 1, new_pairs % 2**31
            )
            cache_entries[misses] = self._verdicts[slots[misses]] = (
                new_pairs << 1 | is_compatible
            )[inverse]
        return np.where(cache_entries & 1, 0.0, -np.inf)

    def _spell(self, piece_id: int) -> str:
        return (
            self._spellings[piece_id]
            if piece_id < self.size
            else chr(piece_id - self.size)
        )


class Decoder:
    """Decodes ids to text, matching the output of the SentencePiece library."""

    def __init__(self, model: bytes):
        proto = schema.ModelProto.FromString(model)
        piece_types = schema.ModelProto.SentencePiece
        overrides = {
            piece_types.CONTROL: "",
            piece_types.UNKNOWN: proto.trainer_spec.unk_surface,
        }
        self._surfaces = from_bytes(
            [
                (
                    bytes.fromhex(piece.piece[3:5])
                    if piece.type == piece_types.BYTE
                    else overrides.get(
                        piece.type, piece.piece.replace(SPACE_MARK, " ")
                    ).encode()
                )
                for piece in proto.pieces
            ]
        )
        has_space_prefix = np.array(
            [piece.piece.startswith(SPACE_MARK) for piece in proto.pieces]
        )
        self._opens_with_dummy = (
            has_space_prefix & proto.normalizer_spec.add_dummy_prefix
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        ids = ids.where(self._surfaces.lengths[ids.values] > 0)
        data = self._surfaces.take(ids.values).joined(ids.offsets)
        return [
            (
                _decode_utf8(text[int(self._opens_with_dummy[row_ids[0]]) :].tobytes())
                if len(row_ids)
                else ""
            )
            for row_ids, text in zip(ids.rows(), data.rows())
        ]

    def knows(self, ids: np.ndarray) -> np.ndarray:
        return (ids >= 0) & (ids < len(self._opens_with_dummy))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def _build_trie(ids: dict[str, int]) -> tuple[IntHashTable, np.ndarray]:
    """Build a trie and return its transition table and the piece id at each node.

    The table maps ``node << 21 | code point`` to the child node, or to 0 if there is none.
    """
    transitions: dict[int, int] = {}
    terminal_nodes = {}
    for piece_text, piece_id in ids.items():
        node = 0
        for char in piece_text:
            node = transitions.setdefault(node << 21 | ord(char), len(transitions) + 1)
        terminal_nodes[node] = piece_id
    node_to_piece = np.full(len(transitions) + 1, START)
    node_to_piece[list(terminal_nodes)] = list(terminal_nodes.values())
    return IntHashTable(transitions, missing=0), node_to_piece
