"""Token counting without materializing token ids."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from atrium.llm.arrays import RaggedArray, get_lengths, sums
from atrium.llm.tasks import map_texts, cache_per_worker
from atrium.llm.tokens.encoding import Vocabulary
from atrium.llm.words import WordCache


def add_token_counts(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_whole``, the number of tokens counted without merges.

    ``n_tokens`` is the length of the ``tokenizers`` encoding of the full text, without adding
    special tokens. A special token that appears in the text counts as one. Null and empty texts
    count as 0.

    Pre-tokens returned by ``find_single_token_strings`` count as one token, so only the rest go
    through BPE merges. Runs in a single pass without a shuffle.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for token in tokenizer.get_added_tokens_decoder().values():
        if token.normalized or token.single_word or token.lstrip or token.rstrip:
            raise ValueError(
                f"Added token {token.content!r} is not matched by its spelling alone"
            )
    single_tokens = find_single_token_strings(tokenizer)
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: _TokenCounter(tokenizer_json, single_tokens)
    )
    output_schema = "n_bytes bigint, n_tokens bigint, n_whole bigint"
    return map_texts(
        docs, text_col, lambda texts: get_counter().count(texts), output_schema
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode to exactly one token.

    Vocabulary membership is not enough: earlier merges can segment a string so that the merge that
    would produce it never applies. Each vocabulary entry is therefore tokenized once to check.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    candidates = (
        token.removesuffix(suffix) for token in vocab if token.endswith(suffix)
    )
    return frozenset(
        token for token in candidates if len(tokenizer.model.tokenize(token)) == 1
    )


class _TokenCounter:
    def __init__(self, tokenizer_json: str, single_tokens: frozenset[str]):
        self._vocabulary = Vocabulary(tokenizer_json)
        tokenizer = self._vocabulary.tokenizer
        self._whole = single_tokens
        self._merge = tokenizer.model.tokenize
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._cache = WordCache(
            lambda words: RaggedArray.of([self._count_word(word) for word in words])
        )

    def count(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        words = self._vocabulary.cut(texts)
        word_counts = self._cache.lookup(words).values.reshape(-1, 2)
        n_whole, n_merged = (sums(column, words.offsets) for column in word_counts.T)
        return [get_lengths(texts), n_whole + n_merged, n_whole]

    def _count_word(self, word: bytes) -> tuple[int, int]:
        """Return the number of tokens counted directly and the number produced by merges."""
        parts = self._added.split(word.decode(errors="replace"))
        n_whole, n_merged = len(parts) - 1, 0
        for part in filter(None, parts):
            for pre_token in self._pre_tokens(part):
                if pre_token in self._whole:
                    n_whole += 1
                else:
                    n_merged += len(self._merge(pre_token))
        return n_whole, n_merged

    def _pre_tokens(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text]
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]
