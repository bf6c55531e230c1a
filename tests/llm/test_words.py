"""Compare the vectorized word and array helpers with their plain Python equivalents."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from atrium.llm.arrays import IntHashTable, RaggedArray
from atrium.llm.words import (
    MAX_SHORT_WORD_BYTES,
    WordCache,
    WordIndex,
    repeated_ngram_mask,
    split_before_spaces,
    split_words,
)

pieces = st.sampled_from(
    [b" ", b"\n", b"\t", b"a", b"b", b"\0", b"\xc3\xa9", b"x" * 11, b"\xc2\xa0"]
)
texts = st.lists(st.lists(pieces, max_size=30).map(b"".join), min_size=1, max_size=6)


def group_words_by_text(words) -> list[list[bytes]]:
    strings = words.strings().to_pylist()
    return [strings[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(texts)
@settings(deadline=None)
def test_split_words_matches_bytes_split_without_hash_collisions(texts):
    words = split_words(texts)
    assert group_words_by_text(words) == [text.split() for text in texts]
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@given(texts)
@settings(deadline=None)
def test_split_before_spaces_is_lossless(texts):
    assert [
        b"".join(words) for words in group_words_by_text(split_before_spaces(texts))
    ] == texts


@given(texts, texts)
@settings(deadline=None)
def test_word_index_finds_only_indexed_words(indexed_texts, query_texts):
    vocab = sorted(
        {
            word
            for text in indexed_texts
            for word in text.split()
            if len(word) <= MAX_SHORT_WORD_BYTES
        }
    )
    words = split_words([*query_texts, *indexed_texts])
    expected = [
        vocab.index(w) if w in vocab else -1 for w in words.strings().to_pylist()
    ]
    assert WordIndex(split_words(vocab)).rows(words).tolist() == expected


@given(st.lists(texts, max_size=5))
@settings(deadline=None)
def test_word_cache_is_correct_after_eviction_and_overflow(batches):
    cache = WordCache(RaggedArray.of, slot_bits=2, capacity=16)
    for batch in batches:
        words = split_words(batch)
        actual = [bytes(row.tolist()) for row in cache.lookup(words).rows()]
        assert actual == words.strings().to_pylist()


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b"]), max_size=14), min_size=1, max_size=4
    )
)
@settings(deadline=None)
def test_repeated_ngrams_are_detected_per_text(sentences):
    expected = []
    for sentence in sentences:
        ngrams = [tuple(sentence[i : i + 3]) for i in range(len(sentence) - 2)]
        repeated_starts = [
            i for i, ngram in enumerate(ngrams) if Counter(ngrams)[ngram] > 1
        ]
        expected += [
            any(start <= pos < start + 3 for start in repeated_starts)
            for pos in range(len(sentence))
        ]
    words = split_words([b" ".join(sentence) for sentence in sentences])
    assert (
        repeated_ngram_mask(RaggedArray(words.hashes(), words.offsets), 3).tolist()
        == expected
    )


@given(
    st.dictionaries(st.integers(0, 2**62), st.integers(0, 99)),
    st.lists(st.integers(0, 2**62)),
)
@settings(deadline=None)
def test_int_hash_table_matches_dict_lookup(entries, extra_keys):
    keys = [*entries, *extra_keys]
    actual = IntHashTable(entries, missing=-7).get(np.array(keys, np.int64))
    assert actual.tolist() == [entries.get(key, -7) for key in keys]
