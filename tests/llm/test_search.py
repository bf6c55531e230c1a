"""Compare vector search with a brute-force Python reference on synthetic vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atrium.llm.search import bitslices
from atrium.llm.search.negatives import MiningSettings, mine_negatives
from atrium.llm.search.sliced_index import build_index, search_index
from atrium.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_VECTORS
from tests.support import assert_same_rows, get_final_plan

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vector_rows(n: int, magnitude: float = 1.0, width: int = 11) -> list[tuple]:
    """Generate skewed vector rows, including edge cases and duplicates.

    About a third of the rows share one vector and about half share one label.
    """
    rng = random.Random(n)

    def random_vector() -> list[float]:
        return [rng.uniform(-magnitude, magnitude) for _ in range(width)]

    shared_vector = random_vector()
    rows = [
        (
            i - 20,
            shared_vector if rng.random() < 1 / 3 else random_vector(),
            rng.choice([0, 0, 0, 1, 2, None]),
        )
        for i in range(n)
    ]
    rows += [(n + i, vector, i % 2) for i, vector in enumerate(EDGE_CASE_VECTORS * 5)]
    return [*rows, *rows[:30], (None, shared_vector, 0), (5 * n, random_vector(), 9)]


def make_vector_df(spark, rows):
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("id", "codes", "score", "rank", "block", "slot")
    }
    return (
        create_local_df(spark, rows, SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(3)
    )


def brute_force_rankings(rows, scale: float):
    """Yield every fifth id, its label and all valid rows as (score, id, label), best first."""
    valid_rows = {
        vec_id: ([math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id, (query, query_label) in valid_rows.items():
        if query_id % 5 == 0:
            scored = [
                (sum(a * b for a, b in zip(query, codes)), vec_id, label)
                for vec_id, (codes, label) in valid_rows.items()
            ]
            yield query_id, query_label, sorted(
                scored, key=lambda row: (-row[0], row[1])
            )


def expected_top_k(rows, k: int, scale: float = 256, skip_own: bool = True):
    for query_id, _, ranked in brute_force_rankings(rows, scale):
        candidates = [row for row in ranked if row[1] != query_id or not skip_own]
        for rank, (score, vec_id, _) in enumerate(candidates[:k], start=1):
            yield query_id, rank, vec_id, score


def expected_triplets(rows, mining: MiningSettings):
    for query_id, query_label, ranked in brute_force_rankings(
        [r for r in rows if r[2] is not None], mining.scale
    ):
        positives = [
            row for row in ranked if row[2] == query_label and row[1] != query_id
        ]
        for positive_score, positive_id, _ in positives[: mining.n_positives]:
            negatives = [
                (score, vec_id)
                for score, vec_id, label in ranked
                if label != query_label
                and mining.min_percent * positive_score
                <= 100 * score
                <= mining.max_percent * positive_score
            ]
            for i, (score, vec_id) in enumerate(negatives[: mining.n_negatives]):
                yield query_id, positive_id, i + 1, vec_id, positive_score, score


@settings(deadline=None, max_examples=60)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.integers(1, 200),
    width=st.integers(1, 20),
    bits=st.integers(0, 20),
    k=st.integers(1, 70),
)
def test_bitmap_arithmetic_matches_integer_arithmetic(seed, n_rows, width, bits, k):
    rng = np.random.default_rng(seed)
    attributes = rng.integers(0, 2**bits, (width, n_rows))
    weights = rng.integers(-(2**bits), 2**bits, (4, width))
    eligible = rng.random((4, n_rows)) < 0.8

    sums, bias = bitslices.WeightedSums(bitslices.to_bit_slices(attributes)).of(weights)
    selected = bitslices.top_k_bitmaps(sums, bitslices.to_bitmaps(eligible), k)
    actual = {
        (q, row, int(v) - bias)
        for q, row, v in zip(*bitslices.decode_selected_rows(sums, selected))
    }
    scores = weights @ attributes
    assert actual == {
        (q, row, scores[q, row])
        for q in range(4)
        for row in sorted(np.flatnonzero(eligible[q]), key=lambda row: -scores[q, row])[
            :k
        ]
    }


@pytest.mark.parametrize(
    ("size", "scale", "k", "block_values"),
    [(1, 256, 5, 1 << 22), (1, 2, 7, 300), (3e5, 256, 3, 900), (1, 256, 1000, 2000)],
    ids=["one tile", "ties in many tiles", "beyond doubles", "fewer rows than k"],
)
def test_search_matches_brute_force(spark, size, scale, k, block_values):
    rows = make_vector_rows(300, size)
    vectors_df = make_vector_df(spark, rows)
    index = build_index(vectors_df, scale, block_values=block_values)
    result_df = search_index(
        index, vectors_df.where("vec_id % 5 = 0"), k, block_values=block_values
    )
    assert "Join" not in get_final_plan(result_df)
    assert_same_rows(result_df, expected_top_k(rows, k, scale))


def test_search_supports_high_dimensional_vectors_and_self_matches(spark):
    rows = make_vector_rows(150, width=1500)
    vectors_df = make_vector_df(spark, rows)
    result_df = search_index(
        build_index(vectors_df), vectors_df.where("vec_id % 5 = 0"), skip_own=False
    )
    assert_same_rows(result_df, expected_top_k(rows, 5, skip_own=False))


@pytest.mark.parametrize(
    ("size", "mining"),
    [
        (1, MiningSettings()),
        (1, MiningSettings(scale=2, block_values=400)),
        (
            3e5,
            MiningSettings(
                n_positives=9, n_negatives=6, min_percent=85, max_percent=100
            ),
        ),
        (300, MiningSettings(n_positives=200, n_negatives=1, block_values=1500)),
    ],
    ids=["one tile", "ties in many tiles", "beyond doubles", "positives below zero"],
)
def test_negative_mining_matches_brute_force(spark, size, mining):
    rows = make_vector_rows(300, size)
    expected = list(expected_triplets(rows, mining))
    assert len(expected) > 200
    triplets_df = mine_negatives(
        make_vector_df(spark, rows), F.expr("vec_id % 5 = 0"), mining
    )
    assert_same_rows(triplets_df, expected)


@pytest.mark.parametrize(
    "rows", [[], [(0, [0.5], 1)], [(0, [], 1), (1, [], 1), (2, [], 2)]]
)
def test_handles_empty_single_row_and_zero_dimensional_inputs(spark, rows):
    vectors_df = make_vector_df(spark, rows)
    is_query = F.expr("vec_id % 5 = 0")
    assert_same_rows(
        search_index(build_index(vectors_df), vectors_df.where(is_query)),
        expected_top_k(rows, 5),
    )
    assert_same_rows(
        mine_negatives(vectors_df, is_query), expected_triplets(rows, MiningSettings())
    )


def test_search_raises_on_64_bit_score_overflow(spark):
    vectors_df = make_vector_df(spark, [(0, [1e12], 1), (1, [1e12], 1)])
    with pytest.raises(Exception, match="smaller scale"):
        search_index(build_index(vectors_df), vectors_df).collect()
