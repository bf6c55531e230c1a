"""Vectorized check of whether two BPE pieces can be adjacent in an encoding.

Until a merge crosses their shared boundary, two adjacent pieces go through the same merges as they
do in isolation. Each piece's merge history is therefore precomputed, and checking a pair only
replays both histories in rank order while tracking the two symbols at the boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np

from atrium.llm.arrays import IntHashTable, get_lengths, lengths_to_offsets

# Sentinel rank for a merge that is not in the model.
_NO_MERGE_RANK = 2**31 - 1


class MergeHistories:
    """Each piece's merge steps: the rank, and the first and last symbol before the merge.

    ``get_symbol_id`` maps a symbol to its id, or returns None if the string is not a symbol. Ids
    past the end of ``pieces`` represent single characters.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Mapping[str, float],
        get_symbol_id: Callable[[str], int | None],
    ):
        rank_by_score = {
            score: i
            for i, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        splits = (
            (get_symbol_id(piece[:i]), get_symbol_id(piece[i:]), rank)
            for piece, rank in ranks.items()
            for i in range(1, len(piece))
        )
        merges = {
            a << 31 | b: rank
            for a, b, rank in splits
            if a is not None and b is not None
        }
        self._merges = IntHashTable(merges, missing=_NO_MERGE_RANK)

        # The extra entry after the last piece is a placeholder for all single characters.
        histories = [list(_trace_merges(piece, ranks)) for piece in (*pieces, "?")]
        self._starts = lengths_to_offsets(get_lengths(histories))[:-1]
        self._stands_alone = np.array(
            [len(history[-1][1]) == 1 for history in histories]
        )
        states = [
            (rank, get_symbol_id(symbols[0]), get_symbol_id(symbols[-1]))
            for history in histories
            for rank, symbols in history
        ]
        self._ranks, self._firsts, self._lasts = np.array(states, np.int32).T.copy()

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs that are the BPE encoding of their concatenated text.

        A negative ``left`` id means there is no preceding piece.
        """
        is_valid = self._stands_alone.take(right, mode="clip")
        is_valid &= self._stands_alone.take(left, mode="clip") | (left < 0)
        active = np.flatnonzero(is_valid & (left >= 0))
        left_pos, right_pos = (
            self._starts.take(side[active], mode="clip") for side in (left, right)
        )
        while len(active):
            left_rank = self._ranks[left_pos]
            right_rank = self._ranks[right_pos]
            left_symbol = np.where(
                left_rank == _NO_MERGE_RANK, left[active], self._lasts[left_pos]
            )
            right_symbol = np.where(
                right_rank == _NO_MERGE_RANK, right[active], self._firsts[right_pos]
            )
            cross_rank = self._merges.get(left_symbol << 31 | right_symbol)

            # Break rank ties in favor of the leftmost merge.
            crosses = (cross_rank < left_rank) & (cross_rank <= right_rank)
            left_first = left_rank <= right_rank
            is_valid[active[crosses]] = False
            pending = ~crosses & (np.minimum(left_rank, right_rank) != _NO_MERGE_RANK)
            left_pos = (left_pos + left_first)[pending]
            right_pos = (right_pos + ~left_first)[pending]
            active = active[pending]
        return is_valid


def _trace_merges(
    piece: str, ranks: Mapping[str, int]
) -> Iterator[tuple[int, list[str]]]:
    """Yield each merge's rank and input symbols, then ``_NO_MERGE_RANK`` and the final symbols."""
    symbols = list(piece)
    while True:
        pair_ranks = [
            ranks.get(a + b, _NO_MERGE_RANK) for a, b in zip(symbols, symbols[1:])
        ]
        best_rank = min(pair_ranks, default=_NO_MERGE_RANK)
        yield best_rank, symbols
        if best_rank == _NO_MERGE_RANK:
            return
        i = pair_ranks.index(best_rank)
        symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
