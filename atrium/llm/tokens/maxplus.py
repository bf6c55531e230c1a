"""Resolve the best tokenization path of a long text at its chunk boundaries.

The state at a boundary is the piece that covers the preceding character. A chunk's transfer matrix
holds the score of the best path from each state at its left boundary to each state at its right
boundary. Matrix multiplication in the max-plus semiring is associative, so adjacent matrices can
be combined in any order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from atrium.llm.arrays import batch_slices
from atrium.llm.tokens.lattice import START, Lattice

# Matches from the end of the first word to the end of the second-to-last word.
_INNER_WORDS = re.compile(r"(?<=[^ ]) .*[^ ](?= )", re.DOTALL)
_MAX_BATCH_CHARS = 1 << 17


class BoundaryState(NamedTuple):
    """A piece at a chunk boundary and the number of its characters past that boundary."""

    piece: int
    overhang: int


class Chunk(NamedTuple):
    """A slice of normalized text, with enough context on each side to fit the longest piece."""

    before: str
    body: str
    after: str


def split_into_chunks(text: str, max_size: int, context_size: int) -> list[Chunk]:
    """Split text into roughly equal chunks of at most ``max_size`` characters."""
    n_chunks = -(-len(text) // max_size)
    boundaries = (
        [len(text) * i // n_chunks for i in range(n_chunks + 1)] if text else [0, 0]
    )
    return [
        Chunk(
            text[max(start - context_size, 0) : start],
            text[start:end],
            text[end : end + context_size],
        )
        for start, end in zip(boundaries, boundaries[1:])
    ]


def boundary_states(lattice: Lattice, left: str, right: str) -> list[BoundaryState]:
    """Return a state for each piece that starts in ``left`` and covers its last character."""
    if not left:
        return [BoundaryState(START, 0)]
    return [
        BoundaryState(piece, overhang)
        for left_chars in range(1, min(len(left), lattice.longest) + 1)
        for overhang in range(min(len(right), lattice.longest - left_chars) + 1)
        if (piece := lattice.piece_id(left[-left_chars:] + right[:overhang]))
        is not None
    ]


def transfer_matrices(lattice: Lattice, chunks: Sequence[Chunk]) -> list[np.ndarray]:
    """Compute each chunk's transfer matrix, up to an additive constant.

    The last chunk of a text has a single exit state. All paths converge at word boundaries, so
    words fully inside a chunk add the same score to every entry and are skipped.
    """
    bodies = [
        (
            _INNER_WORDS.sub("", chunk.body, count=1)
            if lattice.words_stand_apart
            else chunk.body
        )
        for chunk in chunks
    ]
    exit_states = [
        np.array(boundary_states(lattice, chunk.body, chunk.after)).T
        for chunk in chunks
    ]
    entry_states = [
        (i, state)
        for i, chunk in enumerate(chunks)
        for state in boundary_states(lattice, chunk.before, chunk.body)
    ]
    n_starts = np.array([len(bodies[i]) - state.overhang for i, state in entry_states])
    rows: list[list[np.ndarray]] = [[] for _ in chunks]
    for batch in batch_slices(n_starts, _MAX_BATCH_CHARS):
        texts = [
            bodies[i][state.overhang :] + chunks[i].after
            for i, state in entry_states[batch]
        ]
        entry_pieces = np.array([state.piece for _, state in entry_states[batch]])
        paths = lattice.forward(texts, n_starts[batch], entry_pieces)
        boundaries = paths.origins + n_starts[batch]
        for (i, _), origin, boundary in zip(
            entry_states[batch], paths.origins, boundaries
        ):
            pieces = exit_states[i][0]
            ends = boundary + exit_states[i][1]
            row = np.where(paths.last[ends] == pieces, paths.score[ends], -np.inf)
            row += paths.carried(origin, boundary)
            rows[i].append(row if chunks[i].after else row.max(keepdims=True))
    return [np.array(chunk_rows) for chunk_rows in rows]


def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two matrices."""
    return (left[:, :, None] + right[None]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state index at every boundary, including the first and last.

    The up-sweep multiplies adjacent matrices pairwise. The down-sweep uses each pair's known entry
    and exit states to select the state between its two matrices.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer = find_best_states(
        [*(multiply(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(pairs, outer, outer[1:]):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer[len(pairs) :]


def resolve_chunk_text(
    lattice: Lattice, chunk: Chunk, entry_state: int, exit_state: int
) -> str:
    """Return the text of the pieces that start in a chunk, given its boundary states."""
    entry = boundary_states(lattice, chunk.before, chunk.body)[entry_state]
    exit_overhang = boundary_states(lattice, chunk.body, chunk.after)[
        exit_state
    ].overhang
    return lattice.continuation(
        chunk.body[entry.overhang :] + chunk.after[:exit_overhang], entry.piece
    )
