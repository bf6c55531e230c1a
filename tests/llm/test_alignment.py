"""Token alignments and link counts match a pure-Python reference built on both tokenizers."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from atrium.llm import jobs
from atrium.llm.arrays import RaggedArray
from atrium.llm.corpus import PIECE_MODEL
from atrium.llm.storage import tokenizer_file
from atrium.llm.tokens import links
from atrium.llm.tokens.alignment import Alignments, align_tokens, unpack_alignment
from atrium.llm.tokens.cuts import find_shared_boundaries
from atrium.sources.tables import create_local_df
from atrium.sources.workspace import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, read_column_by_id, documents, prose
from tests.support import assert_same_rows

TOKENIZER_A_FILE = "byte_bpe_50k.json"


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_A_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def get_aligned_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    tokenizer, processor = libraries()
    a_encoding = tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = processor.encode(text)
    pieces = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x[0-9A-F]{2}>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in processor.id_to_piece(b_ids)
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    # Byte-level BPE tokens use one character per byte, so len() gives their byte length.
    a_index, b_index = (
        {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (a_encoding.tokens, pieces)
    )
    boundaries = sorted(a_index.keys() & b_index.keys())
    a_ids = a_encoding.ids
    return [
        (a_ids[a_index[s] : a_index[e]], b_ids[b_index[s] : b_index[e]])
        for s, e in zip(boundaries, boundaries[1:])
    ]


def expected_summaries(texts: dict[int, str | None]) -> list[tuple]:
    groups_by_doc = {doc_id: get_aligned_groups(text) for doc_id, text in texts.items()}
    links_by_doc = {
        d: [pair for g in groups for pair in product(*g)]
        for d, groups in groups_by_doc.items()
    }
    counts = Counter(pair for pairs in links_by_doc.values() for pair in set(pairs))
    max_counts = {a: n for (a, _), n in reversed(counts.most_common())}

    def summarize(doc_id: int, groups: list, pairs: list) -> tuple:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in g) for g in groups
        )
        return (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(pairs),
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )

    return [
        summarize(doc_id, groups, links_by_doc[doc_id])
        for doc_id, groups in groups_by_doc.items()
    ]


@given(
    st.sets(st.integers(1, 299)),
    st.sets(st.integers(1, 299)),
    st.sets(st.integers(1, 299)),
)
def test_shared_boundaries_match_set_intersection(a_ends, b_ends, text_ends):
    bounds = sorted([0, 0, *text_ends, 300])
    a, b = (np.array(sorted(ends.union(bounds))) for ends in (a_ends, b_ends))
    a_indices, b_indices = find_shared_boundaries(
        a, b, np.searchsorted(a, bounds), np.searchsorted(b, bounds)
    )
    assert a[a_indices].tolist() == b[b_indices].tolist() == sorted(set(a) & set(b))


def test_finds_single_shared_boundary_in_large_interval():
    a = np.arange(0, 2_000_001, 2)
    for offset in (2, 999_998, 1_999_998):
        b = np.union1d(np.arange(1, 2_000_000, 2), [0, offset, 2_000_000])
        a_indices, _ = find_shared_boundaries(
            a, b, np.array([0, len(a) - 1]), np.array([0, len(b) - 1])
        )
        assert a[a_indices].tolist() == [0, offset, 2_000_000]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_corpus"])
def test_token_alignment_job_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = expected_summaries(read_column_by_id(data_dir, "documents", "text"))
    assert_same_rows(jobs.token_alignment(spark, data_dir), expected)


def test_groups_match_tokenizer_ids_and_are_empty_if_text_does_not_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "low▁block",
        "▁ ",
        "ends in a space ",
        "a;\r\nb\r c",
        prose(1),
    ]
    aligned = align_tokens(
        documents(spark, texts), *map(tokenizer_file, (TOKENIZER_A_FILE, PIECE_MODEL))
    )
    for row in unpack_alignment(aligned).collect():
        groups = get_aligned_groups(row.text)
        assert bool(groups) == bool(row.text and "▁" not in row.text)
        for side, (ids, sizes) in enumerate(
            [(row.a_ids, row.a_sizes), (row.b_ids, row.b_sizes)]
        ):
            assert ids == [token for group in groups for token in group[side]]
            assert sizes == [len(group[side]) for group in groups]


@pytest.mark.parametrize("max_common_pairs", [0, 60])
def test_link_scores_match_for_join_and_lookup(spark, monkeypatch, max_common_pairs):
    monkeypatch.setattr(links, "PORTION_LINKS", 50)
    texts = [*EDGE_CASE_TEXTS, *(prose(seed % 12) for seed in range(20))]
    files = map(tokenizer_file, (TOKENIZER_A_FILE, PIECE_MODEL))
    aligned = materialize(align_tokens(documents(spark, texts), *files))
    counts = materialize(links.count_links(aligned))
    scores = links.score_links(aligned, counts, max_common_pairs=max_common_pairs)
    assert_same_rows(
        scores,
        [(row[0], *row[4:7]) for row in expected_summaries(dict(enumerate(texts)))],
    )


def test_counts_links_of_large_group_without_enumerating_them(spark):
    n = 300_000
    rows = [([7] * n + [8], [5] * n, [n + 1], [n]), ([7, 8], [5, 6], [1, 1], [1, 1])]
    packed = Alignments(*map(RaggedArray.of, zip(*rows))).packed()
    aligned = create_local_df(
        spark, enumerate(packed, 1), "doc_id bigint, alignment binary"
    )
    counts = materialize(links.count_links(aligned))
    assert_same_rows(counts, [(7, 5, 2, True), (8, 5, 1, True), (8, 6, 1, True)])
    expected = [(1, n * n + n, n * n + n, 2 * n * n + n), (2, 2, 2, 3)]
    assert_same_rows(links.score_links(aligned, counts), expected)
