"""The LSH Forest similarity join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import logging
from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F

from atrium.llm import jobs
from atrium.llm.dedup import crowds, jaccard
from atrium.llm.dedup.sketches import (
    MAX_DEPTH,
    LSHForestSettings,
    compute_forest_paths,
    path_prefixes,
    compute_shingle_sets,
)
from atrium.sources.tables import create_local_df
from atrium.sources.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    make_near_duplicate,
    prose,
)
from tests.support import assert_same_rows, get_final_plan


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_similar_pairs(
    texts: dict[int, str | None],
) -> list[tuple[int, int, float]]:
    sets = sorted((doc_id, shingles(text)) for doc_id, text in texts.items())
    sizes = (
        (a, b, len(x & y), len(x) + len(y)) for (a, x), (b, y) in combinations(sets, 2)
    )
    return [
        (a, b, overlap / (n - overlap))
        for a, b, overlap, n in sizes
        if 5 * overlap >= 4 * (n - overlap)
    ]


def classes(texts: dict[int, str | None]) -> list[tuple]:
    links = brute_force_similar_pairs(texts)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while unmerged := [(a, b) for a, b, _ in links if cluster_ids[a] != cluster_ids[b]]:
        for a, b in unmerged:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    similarities = {
        doc_id: [s for *pair, s in links if doc_id in pair] for doc_id in texts
    }
    return [
        (
            doc_id,
            cluster_ids[doc_id],
            len(similarities[doc_id]),
            similarities[doc_id].count(1),
        )
        for doc_id in texts
    ]


@pytest.fixture(scope="module")
def planted() -> dict[int, str | None]:
    """Duplicates, a near-threshold cluster, a transitive chain, a shared passage and boundary cases."""
    base = prose(0, 150)
    words = prose(1, 400, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[base, base.upper()] * 5,
        *(make_near_duplicate(base, seed, 1 + seed % 4) for seed in range(70)),
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 8)),
        *(f"{prose(2, 60)} {prose(seed, 20)}" for seed in range(10, 40)),
        *(" ".join(words[300 : 300 + size]) for size in (8, 9, 11)),
    ]
    return dict(enumerate(texts))


@pytest.mark.parametrize("min_crowd", [12, 1000])
def test_clusters_and_link_counts_are_exact_when_skewed_buckets_are_tiled(
    spark, as_if_large, planted, monkeypatch, min_crowd
):
    monkeypatch.setattr(crowds, "MIN_CROWD", min_crowd)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 12)
    monkeypatch.setattr("atrium.llm.tasks.MAX_BROADCAST_KEYS", 0)
    assert_same_rows(
        jaccard.assign_duplicate_clusters(documents(spark, planted.values())),
        classes(planted),
    )


@pytest.fixture
def n_pairs(monkeypatch) -> list[int]:
    """Return a list whose last element accumulates the candidate pair count across all tiles."""
    original_tiles, n_pairs = jaccard._tiles, []

    def spy_tiles(leaves, depth):
        tiles = materialize(original_tiles(leaves, depth))
        side_counts = (F.count_if(F.col("side") == side) for side in (-1, 0, 1))
        sizes = tiles.groupBy("prefix", "cell").agg(*side_counts).collect()
        n_pairs[-1] += sum(
            left * right + diagonal * (diagonal - 1) // 2
            for *_, left, diagonal, right in sizes
        )
        return tiles

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 50)
    return n_pairs


def test_comparisons_scale_linearly_with_cluster_size_without_losing_links(
    spark, n_pairs
):
    base = prose(0, 300)
    outliers = [make_near_duplicate(base, -seed, 5) for seed in range(1, 4)]
    for size in (1000, 2000):
        n_pairs.append(0)
        texts = [
            *(
                make_near_duplicate(base, seed, 1 + seed % 2)
                for seed in range(10, 10 + size)
            ),
            *outliers,
        ]
        result = jaccard.assign_duplicate_clusters(documents(spark, texts))
        sets = list(map(shingles, texts))
        n_links = [size - 1] * size + [0] * len(outliers)
        for outlier, other in (
            (a, b) for a in range(size, len(texts)) for b in range(a)
        ):
            if 5 * len(sets[outlier] & sets[other]) >= 4 * len(
                sets[outlier] | sets[other]
            ):
                n_links[outlier], n_links[other] = (
                    n_links[outlier] + 1,
                    n_links[other] + 1,
                )
        assert_same_rows(result.select("doc_id", "n_links"), enumerate(n_links))
    assert 0 < n_pairs[1] < 2.2 * n_pairs[0] < 1000 * 999 / 2


@pytest.mark.parametrize(
    "line_words", [200, 25], ids=["equal lengths", "unequal lengths"]
)
def test_deduplicates_near_threshold_cluster_without_comparing_all_pairs(
    spark, n_pairs, line_words
):
    base = prose(0, 200, line_words)
    texts = [
        base,
        *(make_near_duplicate(base, seed, 1 + seed % 8) for seed in range(1, 500)),
    ]
    expected = {(cluster_id,) for _, cluster_id, *_ in classes(dict(enumerate(texts)))}
    n_pairs.append(0)
    deduped_df = jaccard.drop_near_duplicates(documents(spark, texts))
    assert_same_rows(deduped_df.select("doc_id"), expected)
    assert 100 < len(expected) < 400

    # When set sizes differ, a set just below the threshold against the cluster center may still match a smaller set.
    sets = compute_shingle_sets([text.encode() for text in texts], 5)
    settings = LSHForestSettings()
    buckets = path_prefixes(
        compute_forest_paths(sets, settings.n_trees),
        settings.depth_needed({}, MAX_DEPTH),
    )
    n_collisions = sum(
        comb(size, 2) for size in Counter(buckets.ravel().tolist()).values()
    )
    assert n_pairs[0] < (
        len(texts) if len(set(sets.lengths)) == 1 else n_collisions / 20
    )


def test_outliers_keep_links_to_their_near_duplicates_and_excerpts(spark):
    base = prose(0, 200, 200)
    words = base.split()
    outlier = make_near_duplicate(base, -1, 7)
    texts = [
        *(make_near_duplicate(base, seed, seed % 8) for seed in range(100)),
        # Two outliers with shared edits, then a text with a new ending linked to the cluster only via an excerpt.
        *(outlier, make_near_duplicate(outlier, -2, 1)),
        *(" ".join(words[:170]), " ".join([*words[:170], prose(3, 35)])),
    ]
    expected = classes(dict(enumerate(texts)))
    assert [cluster_id for _, cluster_id, *_ in expected[100:]] == [100, 100, 0, 0]
    docs = documents(spark, texts)
    assert_same_rows(jaccard.assign_duplicate_clusters(docs), expected)
    deduped_df = jaccard.drop_near_duplicates(docs).select("doc_id")
    assert_same_rows(deduped_df, {(cluster_id,) for _, cluster_id, *_ in expected})


def test_reducing_prefix_depth_finds_each_pair_exactly_once(spark, planted, caplog):
    distinct_texts = dict(
        enumerate({shingles(text): text for text in planted.values()}.values())
    )
    with caplog.at_level(logging.INFO, jaccard.log.name):
        pairs = jaccard.find_similar_pairs(
            documents(spark, distinct_texts.values()), LSHForestSettings(n_trees=16)
        )
    assert_same_rows(pairs, brute_force_similar_pairs(distinct_texts))
    searched_depths = [
        record.args[0] for record in caplog.records if record.name == jaccard.log.name
    ]
    assert searched_depths[0] == MAX_DEPTH > searched_depths[-1]


def test_near_duplicates_job_matches_brute_force(spark, sample_dir):
    expected = classes(read_column_by_id(sample_dir, "documents", "text"))
    assert_same_rows(jobs.near_duplicates(spark, sample_dir), expected)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    long_text = prose(0, 150_000)
    second_text = prose(1)
    third_text = prose(2)
    rows = [
        (None, long_text),
        (7, long_text),
        *[(5, make_near_duplicate(long_text, 0, 9))] * 2,
        (5, second_text),
        *[(None, third_text)] * 2,
    ]
    deduped_df = jaccard.drop_near_duplicates(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )
    assert_same_rows(deduped_df, [rows[2], rows[4], rows[5]])


def test_prefix_collision_rate_matches_recall_estimate():
    word_lists = [prose(seed, 94, 94).encode().split() for seed in range(300)]
    left, right = (
        compute_forest_paths(
            compute_shingle_sets([b" ".join(words[:size]) for words in word_lists], 5),
            40,
        )
        for size in (76, 94)
    )
    for depth in (1, 4, MAX_DEPTH):
        collision_rate = (
            path_prefixes(left, depth) == path_prefixes(right, depth)
        ).mean()
        assert collision_rate == pytest.approx(0.8**depth, abs=0.02)


def test_prefix_depth_is_greater_when_similarities_are_well_above_threshold():
    settings = LSHForestSettings()
    marginal_depth, high_similarity_depth = (
        settings.depth_needed({s: 10_000}, MAX_DEPTH) for s in (0.8, 0.97)
    )
    assert (
        settings.depth_needed({}, MAX_DEPTH)
        == marginal_depth
        < high_similarity_depth
        == MAX_DEPTH
    )
    assert settings.chance_to_meet(0.8, marginal_depth) >= settings.target_recall
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForestSettings(n_trees=2)


def test_drops_duplicates_without_shuffling_documents(spark, as_if_large):
    rows = [(1, prose(1)), (2, prose(1)), (3, prose(2))]
    deduped_df = jaccard.drop_near_duplicates(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )
    assert "- Exchange " not in get_final_plan(deduped_df)
    assert_same_rows(deduped_df, [rows[0], rows[2]])
