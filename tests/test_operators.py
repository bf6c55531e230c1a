"""Test that generic operators match brute-force results and stay parallel under key skew."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atrium.operators import ordering, relational
from atrium.operators.dominance import count_dominators
from atrium.operators.fingerprint import fingerprints, table_fingerprint
from atrium.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_final_plan,
    collect_rows,
    session_settings,
)

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
row_lists = st.lists(
    st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "", "a", "A"])),
    max_size=25,
)


@few_examples
@given(rows=row_lists)
def test_duplicate_rows_plus_distinct_rows_equal_input(spark, rows):
    duplicates_df = relational.duplicate_rows(
        create_local_df(spark, rows, "`a.b` bigint, `c d` string")
    )
    assert Counter(collect_rows(duplicates_df)) + Counter(set(rows)) == Counter(rows)


@few_examples
@given(old=row_lists, new=row_lists)
def test_applying_diff_to_old_snapshot_yields_new_snapshot(spark, old, new):
    snapshots = (
        create_local_df(spark, rows, "a bigint, b string") for rows in (old, new)
    )
    patched = Counter(old)
    for a, b, change, n_copies in relational.snapshot_diff(*snapshots).collect():
        patched[a, b] += n_copies if change == "added" else -n_copies
    assert patched == Counter(new)


def test_heavily_duplicated_row_is_expanded_across_partitions(spark):
    duplicates_df = relational.duplicate_rows(
        spark.range(200_001).selectExpr("7 AS value")
    )
    partition_sizes = [
        row["count"]
        for row in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 100_000


def test_rename_positional_requires_matching_column_count(spark):
    assert relational.rename_positional(spark.range(1), ["code"]).columns == ["code"]
    with pytest.raises(ValueError, match="Expected 2 columns"):
        relational.rename_positional(spark.range(1), ["a", "b"])


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = create_local_df(spark, [(1,), (None,), (3,)], "key bigint")
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "none"), (2, "two")], "key bigint, name string"
    )
    default_df = relational.lookup_join(df, lookup_df, ["key"])
    null_safe_df = relational.lookup_join(df, lookup_df, ["key"], match_nulls=True)
    assert collect_by_key(default_df, "key", "name") == {1: "one", None: None, 3: None}
    assert collect_by_key(null_safe_df, "key", "name") == {
        1: "one",
        None: "none",
        3: None,
    }


def test_lookup_join_allows_aqe_skew_join_after_aggregation(spark, as_if_large):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "hash(id)"
    )
    low_skew_thresholds = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_skew_thresholds):
        joined_df = relational.lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined_df)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS key", "id")
    top_df = ordering.top_k(df, ["key"], [F.desc("id")], 2)
    assert_same_rows(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])
    assert "Partial" in get_final_plan(top_df)


def make_skewed_rows(n_rows: int = 600) -> list[tuple]:
    rng = random.Random(3)
    keys = rng.choices(
        ["hot", None, "a", "b", "c"], weights=[60, 20, 15, 4, 1], k=n_rows
    )
    values = (
        rng.choice([None, 0.0, 0.0, float(rng.randint(-9, 9)), rng.random()])
        for _ in keys
    )
    return [*zip(keys, values), ("alone", 4.0), ("blank", None)]


def group_values_by_key(rows: list[tuple]) -> dict:
    groups = {
        key: [v for k, v in rows if k == key and v is not None] for key, _ in rows
    }
    return {key: values for key, values in groups.items() if values}


def test_running_totals_accumulate_across_slices(spark, as_if_large):
    rows = [
        (key, step, step % 7 - 2) for step, (key, _) in enumerate(make_skewed_rows())
    ]
    df = create_local_df(spark, rows, "key string, step bigint, w bigint")
    totals_df = ordering.with_running_totals(df, ["key"], [F.desc("step")], ["w"])

    def sum_above(key: str, threshold: int) -> int:
        return sum(w for k, step, w in rows if k == key and step > threshold)

    assert_same_rows(
        totals_df,
        [(*row, sum_above(row[0], row[1]), sum_above(row[0], -1)) for row in rows],
    )
    hot_slices_df = (
        spark.read.parquet(*totals_df.inputFiles())
        .where("key = 'hot'")
        .select("_slice")
    )
    assert hot_slices_df.distinct().count() > 1


def test_quantiles_match_numpy(spark, as_if_large):
    rows = make_skewed_rows()
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1.0}
    df = create_local_df(spark, rows, "key string, v double")
    result_df = ordering.quantiles(df, ["key"], "v", probabilities)
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in group_values_by_key(rows).items()
    ]
    assert_same_rows(result_df, expected)


def test_tied_values_have_the_same_percent_rank(spark, as_if_large):
    rows = make_skewed_rows()
    df = create_local_df(spark, rows, "key string, v double")
    expected = [
        (
            key,
            v,
            (
                sum(other < v for other in values) / (len(values) - 1)
                if values[1:]
                else None
            ),
        )
        for key, values in group_values_by_key(rows).items()
        for v in values
    ]
    assert_same_rows(ordering.with_percent_rank(df, ["key"], "v", "rank"), expected)


def test_count_dominators_matches_brute_force_across_blocks(spark, as_if_large):
    rng = random.Random(5)
    coordinates = [float("-inf"), 0.0, 1.0, 2.0, 3.0]
    rows = [
        (rng.choice([1, 1, 1, 2, None]), rng.choices(coordinates, k=3))
        for _ in range(250)
    ]
    df = create_local_df(spark, rows, "key bigint, at array<double>")

    def dominates(other: list, point: list) -> bool:
        return other != point and all(a >= b for a, b in zip(other, point))

    expected = [
        (key, point, sum(k == key and dominates(other, point) for k, other in rows))
        for key, point in rows
    ]
    assert_same_rows(count_dominators(df, ["key"], "at", block_size=16), expected)


def test_fingerprints_ignore_only_row_order(spark):
    base = [("a", None), ("b", "c")]
    variants = [
        base,
        base + base[:1],
        base + base[:1] * 2,
        [(None, "a"), ("b", "c")],
        [("a", ""), ("b", "c")],
        [("A", None), ("b", "c")],
        [("a ", None), ("b", "c")],
        [("a", None), ("bc", "")],
        [("a", "c"), ("b", None)],
        [],
    ]

    def compute_fingerprint(rows: list) -> str:
        return (
            fingerprints(create_local_df(spark, rows, "x string, y string"))
            .first()
            .fingerprint
        )

    assert len(set(map(compute_fingerprint, variants))) == len(variants)
    assert compute_fingerprint(base[::-1]) == compute_fingerprint(base)


def test_table_fingerprint_includes_rows_with_null_keys(spark):
    df = create_local_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (None, "b")], "key bigint, text string"
    )
    expected = [("table", None, *fingerprints(df).first())]
    expected += [
        ("slice", *row) for row in fingerprints(df.dropna(), ["key"]).collect()
    ]
    assert_same_rows(table_fingerprint(df, "key", "slice"), expected)


def test_count_dominators_handles_blocks_resolved_by_their_bounds(spark):
    chain = [("chain", [float(i), float(i)]) for i in range(40)]
    pareto_front = [("front", [float(i), float(-i)]) for i in range(40)]
    points_df = spark.createDataFrame(
        chain * 2 + pareto_front, "key string, at array<double>"
    )
    expected = [(*row, 2 * (39 - int(row[1][0]))) for row in chain * 2] + [
        (*row, 0) for row in pareto_front
    ]
    assert_same_rows(count_dominators(points_df, ["key"], "at", block_size=8), expected)
