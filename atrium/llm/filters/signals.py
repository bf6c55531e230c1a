"""Language-agnostic text features for quality filtering."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from atrium.llm.arrays import RaggedArray, offsets_to_segment_ids, sums
from atrium.llm.words import repeated_ngram_mask, split_words

# Maps each feature name to the byte values whose fraction of the text it measures.
BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(128, 256)),
}

SIGNALS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_passage_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def measure(texts: Sequence[bytes]) -> np.ndarray:
    """Compute the ``SIGNALS`` feature matrix, one row per text. An empty text yields all zeros."""
    columns = _byte_signals(texts) | _word_signals(texts) | _line_signals(texts)
    columns["words_per_line"] = _safe_ratio(columns["n_words"], columns["n_lines"])
    return np.column_stack([columns[name] for name in SIGNALS]).astype(np.float32)


def _byte_signals(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    freqs = _safe_ratio(counts, counts.sum(axis=1, keepdims=True))
    signals = {
        name: freqs[:, list(chars)].sum(axis=1) for name, chars in BYTE_CLASSES.items()
    }
    return signals | {
        "byte_entropy": -(freqs * np.log2(freqs + (counts == 0))).sum(axis=1)
    }


def _word_signals(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    words = split_words([text.lower() for text in texts])
    hashes = RaggedArray(words.hashes(), words.offsets)
    text_ids = offsets_to_segment_ids(words.offsets)
    n_words = hashes.lengths

    def mean(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(sums(values, words.offsets), n_words)

    def equals_previous(values: np.ndarray) -> np.ndarray:
        return (values == np.roll(values, 1)) & (np.diff(text_ids, prepend=-1) == 0)

    is_run_start = ~equals_previous(
        np.concatenate([np.sort(row) for row in hashes.rows()])
    )
    run_starts = np.flatnonzero(is_run_start)
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_counts, text_ids[run_starts], np.diff(run_starts, append=len(text_ids))
    )
    mean_length = mean(words.lengths)
    return {
        "n_words": n_words,
        "log_words": np.log1p(n_words),
        "mean_word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(mean(words.lengths**2) - mean_length**2, 0)
        ),
        "short_word_share": mean(words.lengths <= 3),
        "distinct_word_share": mean(is_run_start),
        "top_word_share": _safe_ratio(np.maximum(top_counts - 1, 0), n_words),
        "stutter_share": mean(equals_previous(hashes.values)),
        "repeated_passage_share": mean(repeated_ngram_mask(hashes, 5)),
    }


def _line_signals(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    def count_lines(text: bytes) -> tuple[int, int, int]:
        lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        return len(lines), len(set(lines)), sum(line[-1] in b'.!?"' for line in lines)

    n_lines, n_distinct, n_punctuated = np.array(
        [count_lines(text) for text in texts]
    ).T
    return {
        "n_lines": n_lines,
        "repeated_line_share": _safe_ratio(n_lines - n_distinct, n_lines),
        "finished_line_share": _safe_ratio(n_punctuated, n_lines),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
