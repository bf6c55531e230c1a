"""Tests for the quality classifier, line-level rules and benchmark decontamination."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from atrium.llm import jobs
from atrium.llm.boosting.additive import fit_additive_model
from atrium.llm.filters import decontamination
from atrium.llm.filters.classifier import (
    describe_quality_model,
    fit_quality_model,
    score_quality,
)
from atrium.llm.filters.decontamination import find_contamination
from atrium.llm.filters.line_rules import (
    QualityThresholds,
    apply_quality_rules,
    add_text_stats,
)
from atrium.llm.filters.wu_manber import WuManber
from atrium.sources.tables import create_local_df
from atrium.sources.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    make_near_duplicate,
    make_low_quality_text,
    prose,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, get_final_plan, collect_rows


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def held_out_accuracy(model) -> float:
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    pairwise_model = fit_additive_model(features[:3000], labels[:3000], n_pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert held_out_accuracy(pairwise_model) > 0.95
    assert (
        held_out_accuracy(fit_additive_model(features[:3000], labels[:3000], n_pairs=0))
        < 0.6
    )


def test_predicts_held_out_quality_without_shuffle(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    scores = jobs.quality_scores(spark, sample_dir)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in scores.collect()
        if r.held_out and r.doc_id in labels
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.97
    assert "Exchange" not in get_final_plan(scores)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        (i, make_low_quality_text(i) if i % 4 == 0 else prose(i)) for i in range(60)
    ]
    true_labels = [(i, int(i % 4 > 0)) for i in range(60)]
    baseline_scores = jobs.quality_scores(
        spark, write_corpus(tmp_path / "a", documents=docs, labels=true_labels)
    )
    held_out = collect_by_key(baseline_scores, "doc_id", "held_out")
    flipped_labels = [
        (doc_id, label ^ held_out[doc_id]) for doc_id, label in true_labels
    ]
    flipped_scores = jobs.quality_scores(
        spark, write_corpus(tmp_path / "b", documents=docs, labels=flipped_labels)
    )
    assert any(held_out.values()) and collect_rows(baseline_scores) == collect_rows(
        flipped_scores
    )


def test_sampled_fit_ignores_row_order_and_scores_edge_cases(spark):
    docs = documents(
        spark, [make_low_quality_text(i) if i % 2 else prose(i) for i in range(80)]
    )
    label_rows = [(i, 1 - i % 2) for i in range(80)] + [
        (None, 1),
        (3, None),
        (5, 0),
        (5, 1),
    ]
    labels = create_local_df(spark, label_rows, "doc_id bigint, quality int")
    models = [
        fit_quality_model(df, labels, max_examples=40)
        for df in (docs, docs.coalesce(1))
    ]
    tables = [collect_rows(describe_quality_model(spark, model)) for model in models]
    assert tables[0] == tables[1]

    unseen = documents(
        spark, [*EDGE_CASE_TEXTS, make_low_quality_text(500), prose(501, 200_000)]
    )
    *scores, bad, good = (
        row.score for row in sorted(score_quality(unseen, models[0]).collect())
    )
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    assert bad < 0.5 < good
    untrained_scores = score_quality(unseen, fit_quality_model(docs, labels.limit(0)))
    assert set(collect_by_key(untrained_scores, "doc_id", "score").values()) == {0.5}


def test_text_stats_match_hand_computed_values(spark):
    text = "a b c d e\n \na b c d e\né|<  #\n \nx x x x x x"
    stats_df = add_text_stats(documents(spark, [text, None, "x x x x x"])).drop("text")
    assert sorted(collect_rows(stats_df)) == [
        (0, 18, 20, 3, 1, 16),
        (1, 0, 0, 0, 0, 0),
        (2, 5, 5, 0, 0, 0),
    ]


def test_removes_lines_only_above_per_host_threshold(spark, as_if_large):
    def make_page(seed: int, n_words: int = 30) -> str:
        return f"Visit  US {seed:03d}\n{prose(seed, n_words)}\n\nvisit us 000"

    rows = [
        *(("hot", make_page(seed)) for seed in range(3)),
        ("hot", make_page(3, 9)),
        *(("at the limit", make_page(seed)) for seed in range(10, 13)),
        *((None, make_page(seed)) for seed in range(20, 24)),
        *[("copies", make_page(30))] * 9,
        ("hot", None),
    ]
    docs = create_local_df(spark, rows, "source string, text string")
    result = apply_quality_rules(
        docs, QualityThresholds(max_line_documents=3)
    ).collect()
    result_by_text = {
        r.text: (r.clean_text, r.n_removed_lines, r.n_removed_words, r.kept)
        for r in result
    }

    assert len(result) == len(rows)
    assert result_by_text[make_page(0)] == (prose(0, 30) + "\n", 2, 6, True)
    assert result_by_text[make_page(20)] == (prose(20, 30) + "\n", 2, 6, True)
    assert result_by_text[make_page(3, 9)] == (prose(3, 9) + "\n", 2, 6, False)
    assert result_by_text[make_page(10)] == (make_page(10), 0, 0, True)
    assert result_by_text[make_page(30)] == (make_page(30), 0, 0, True)
    assert result_by_text[None] == (None, 0, 0, False)


def test_line_threshold_is_independent_of_host_size(spark):
    shared_lines = (
        [prose(-1, 10)] * 6
        + [prose(-2, 10)] * 5
        + [prose(-3, 2)] * 6
        + [prose(-4, 2)] * 5
    )
    rows = [
        (i, f"{prose(10 + i, 30)}\n{line}", str(size))
        for size in (22, 3000)
        for i, line in enumerate(shared_lines + [""] * (size - len(shared_lines)))
    ]
    result = apply_quality_rules(
        create_local_df(spark, rows, "at int, text string, source string")
    )
    expected = [
        (i, host) for i in (*range(6), *range(11, 17)) for host in ("22", "3000")
    ]
    assert_same_rows(
        result.where("n_removed_lines > 0").select("at", "source"), expected
    )


def test_near_duplicates_count_once_toward_line_threshold_across_pruning_rounds(
    spark, monkeypatch
):
    monkeypatch.setattr("atrium.llm.filters.holders.THINNING", 4)
    article = prose(0, 300)
    others = [prose(seed, 40) for seed in range(1, 6)]
    texts = [
        f"{make_near_duplicate(article, seed, 3)}\nOn all five\nOn four"
        for seed in range(300)
    ]
    texts += [
        f"{text}\nOn all five" + "\nOn four" * bool(i) for i, text in enumerate(others)
    ]
    for row in apply_quality_rules(
        documents(spark, texts).selectExpr("*", "'a' source")
    ).collect():
        assert row.kept and row.clean_text == row.text.replace("\nOn all five", "")


def test_flags_documents_that_lose_more_than_half_their_words(spark):
    texts = [
        f"{prose(0, 20)}\n{prose(seed, size)}"
        for seed, size in enumerate((19, 20, 21), 1)
    ]
    docs = documents(spark, texts).selectExpr("*", "'host' AS source")
    thresholds = QualityThresholds(max_line_documents=2)
    assert collect_by_key(
        apply_quality_rules(docs, thresholds), "doc_id", "depleted"
    ) == {0: True, 1: False, 2: False}


@given(st.data())
@settings(deadline=None)
def test_wu_manber_matches_naive_search(data):
    fragments = st.sampled_from([b"a", b"b", b"\0", b"abab" * 8, b"c" * 300])
    buffer = b"".join(data.draw(st.lists(fragments, max_size=60)))
    spans = data.draw(
        st.lists(st.tuples(st.integers(0, len(buffer)), st.integers(1, 70)), max_size=8)
    )
    patterns = [(buffer + b"\0\0b")[start : start + size] for start, size in spans]
    patterns += [b"\0" + pattern for pattern in patterns]
    expected = [
        (start, pattern_id)
        for start in range(len(buffer))
        for pattern_id, pattern in enumerate(patterns)
        if buffer.startswith(pattern, start)
    ]
    assert sorted(zip(*WuManber(patterns).find(buffer))) == expected


@pytest.mark.parametrize("max_benchmark_bytes", [1 << 20, 200])
def test_finds_expected_contamination_with_one_or_many_benchmark_shards(
    spark, max_benchmark_bytes
):
    items = [
        (9, "a b c d"),
        (10, "B, C; D!"),
        (10, "b c d"),
        (2, "Émile"),
        (None, "x y"),
        (4, None),
        (5, "--"),
    ]
    texts = [
        "z A-b_c  d z b c",
        "a b",
        "c d",
        "ab c d",
        "Émile émile Émile",
        "x y",
        None,
        "",
    ]
    benchmark = create_local_df(spark, items, "item_id bigint, text string")
    result = find_contamination(
        documents(spark, texts), benchmark, 3, max_benchmark_bytes
    )
    assert sorted(collect_rows(result.drop("text"))) == [
        (0, 8, [1, 2, 3, 4], ["10", "9"]),
        (1, 2, [], []),
        (2, 2, [], []),
        (3, 3, [], []),
        (4, 3, [0, 2], ["2"]),
        (5, 2, [0, 1], []),
        (6, 0, [], []),
        (7, 0, [], []),
    ]


def test_sharded_benchmark_materializes_only_matches(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    items = [(i, prose(i, 12)) for i in range(4)]
    docs = documents(
        spark, [*(text for _, text in items * 2), *map(prose, range(10, 60))]
    )
    benchmark = create_local_df(spark, items, "item_id bigint, text string")
    result = find_contamination(docs, benchmark, max_benchmark_bytes=1)
    assert_same_rows(result, find_contamination(docs, benchmark))
    assert [df.count() for df in materialized_dfs] == [1, 1, 1, 3]
    assert not [
        dtype for df in materialized_dfs for _, dtype in df.dtypes if dtype == "string"
    ]
