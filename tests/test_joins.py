"""Test interval, as-of, nearest-neighbour and inner-product joins against brute force."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from atrium.operators import asof
from atrium.operators.asof import asof_join
from atrium.operators.inner_products import generate_candidate_pairs, top_inner_products
from atrium.operators.intervals import interval_join
from atrium.operators.neighbours import nearest_neighbours
from atrium.sources.tables import create_local_df
from atrium.sources.workspace import materialize
from tests.support import assert_same_rows, get_final_plan, collect_rows, written_plans

KEYS = ["hot"] * 5 + ["a", "b", None]
SMALLEST, GREATEST = -(2**63), 2**63 - 1


def assert_only_equi_joins(*plans: str) -> None:
    assert "NestedLoop" not in "".join(plans) and "Cartesian" not in "".join(plans)


def random_intervals(seed: int) -> list[tuple]:
    """Generate point, short, long, reversed, null-bounded, duplicate and full-range intervals."""
    rng = random.Random(seed)
    starts = [rng.randint(-300, 300) for _ in range(150)]
    lengths = [-1, 0, 0, 1, 15, 16, 40, 5000]
    rows = [(rng.choice(KEYS), start, start + rng.choice(lengths)) for start in starts]
    return [*rows, *rows[:9], ("a", None, 5), ("a", 5, None), ("b", SMALLEST, GREATEST)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_returns_each_overlapping_pair_once(spark, as_if_large, how):
    left = random_intervals(1)
    right = random_intervals(2)
    expected = []
    for key, start, end in left:
        matches = [
            (right_start, right_end)
            for right_key, right_start, right_end in right
            if None not in (key, start, end, right_start, right_end)
            and right_key == key
            and max(start, right_start) <= min(end, right_end)
        ]
        expected += [
            (key, start, end, *m) for m in matches or [(None, None)] * (how == "left")
        ]

    left_df = create_local_df(spark, left, "key string, start bigint, end bigint")
    right_df = create_local_df(spark, right, "key string, first bigint, last bigint")
    joined = interval_join(
        left_df, right_df, ["key"], ("start", "end"), ("first", "last"), how
    )
    assert_only_equi_joins(get_final_plan(joined))
    assert_same_rows(joined, expected)


def test_timestamps_join_intervals_without_keys_and_invalid_arguments_raise(spark):
    noon = datetime(2024, 2, 1, 12)
    minute = timedelta(minutes=1)
    times = [(n, noon + n * minute) for n in (-1, 0, 5, 6)]
    events = create_local_df(spark, times, "n int, at timestamp")
    periods = create_local_df(
        spark, [(noon, noon + 5 * minute)], "opens timestamp, closes timestamp"
    )
    joined = interval_join(events, periods, [], ("at", "at"), ("opens", "closes"))
    assert_same_rows(joined.select("n"), [(0,), (5,)])
    with pytest.raises(ValueError, match="Both sides"):
        interval_join(events, events, [], ("at", "at"), ("at", "at"))
    with pytest.raises(TypeError, match="whole numbers"):
        asof_join(events.selectExpr("n / 2 AS half"), periods, [], "half", "opens")


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"allow_exact": False, "tolerance": 9},
        {"forward": True, "tolerance": 0},
        {"forward": True},
    ],
    ids=str,
)
def test_asof_join_finds_nearest_match_with_ties_and_skewed_key(
    spark, as_if_large, options
):
    rng = random.Random(3)
    times = [*range(-60, 200), None]
    left = [(rng.choice([*KEYS, "alone"]), rng.choice(times)) for _ in range(700)]
    right = [
        (rng.choice(KEYS), rng.choice(times[::20]), rng.randrange(99))
        for _ in range(70)
    ]
    right += [("alone", -50, 1), ("a", SMALLEST, 2), ("a", GREATEST, 3)]
    sign = -1 if options.get("forward") else 1
    min_gap = int(not options.get("allow_exact", True))

    def find_match(key: str | None, time: int | None) -> tuple:
        candidates = [
            (sign * right_time, value, right_time)
            for right_key, right_time, value in right
            if None not in (key, time, right_time)
            and right_key == key
            and min_gap
            <= sign * (time - right_time)
            <= options.get("tolerance", math.inf)
        ]
        return max(candidates, default=(None,) * 3)[:0:-1]

    left_df = create_local_df(spark, left, "key string, time bigint")
    right_df = create_local_df(spark, right, "key string, at bigint, value int")
    joined = asof_join(left_df, right_df, ["key"], "time", "at", **options)
    assert_only_equi_joins(get_final_plan(joined))
    assert_same_rows(joined, [(*row, *find_match(*row)) for row in left])


def test_asof_join_forward_fills_across_all_slices_of_a_key(
    spark, as_if_large, monkeypatch
):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(asof, "materialize", materialize_spy)
    right_df = create_local_df(spark, [(10, "first")], "at bigint, value string")
    joined = asof_join(spark.range(4000), right_df, [], "id", "at")
    assert_same_rows(joined.groupBy("value").count(), [(None, 10), ("first", 3990)])
    assert (
        max(n for _, n in collect_rows(materialized[0].groupBy("_slice").count()))
        < 1600
    )


def random_skewed_points(seed: int, n_points: int, n_dims: int) -> list[tuple]:
    """Generate skewed points: a third identical, a grid with ties, a tight cluster and outliers."""
    rng = random.Random(seed)
    samplers = [
        *[lambda: 1.0] * 3,
        *[lambda: float(rng.randrange(5))] * 2,
        *[lambda: rng.gauss(3, 1e-6)] * 2,
        lambda: rng.gauss(0, 1),
        lambda: rng.gauss(0, 500),
    ]
    rows = []
    for point_id in range(n_points):
        sampler = rng.choice(samplers)
        rows.append((point_id, rng.choice(KEYS), *(sampler() for _ in range(n_dims))))
    edge_cases = [
        ("few", 0.0),
        ("few", 2.0),
        ("few", 2.0),
        ("one", 0.0),
        ("a", None),
        ("a", math.nan),
    ]
    return [
        *rows,
        *((n_points + i, key, *[x] * n_dims) for i, (key, x) in enumerate(edge_cases)),
    ]


@pytest.mark.parametrize(("width", "k"), [(3, 2), (1, 4)])
def test_nearest_neighbours_match_brute_force_with_ties(spark, as_if_large, width, k):
    rows = random_skewed_points(width, 700, width)
    features = [f"f{i}" for i in range(width)]
    valid_rows = [row for row in rows if None not in row and not math.isnan(row[2])]
    expected = []
    for point_id, key, *coords in valid_rows:
        candidate_rows = (
            row
            for row in valid_rows
            if row[1] == key and row[0] != point_id and row[0] % 4
        )
        distances = [
            (math.dist(coords, other_coords), code)
            for code, _, *other_coords in candidate_rows
        ]
        ranked = sorted(distances, key=lambda pair: (round(pair[0], 9), pair[1]))[:k]
        expected += [
            (point_id, i + 1, code, distance)
            for i, (distance, code) in enumerate(ranked)
        ]

    schema = ", ".join(
        ["code bigint, key string", *(f"{name} double" for name in features)]
    )
    points = create_local_df(spark, rows, schema)
    with written_plans() as plans:
        candidates = points.where("code % 4 > 0")
        actual = nearest_neighbours(points, candidates, "code", features, k, ["key"])
    assert_only_equi_joins(*plans)
    assert_same_rows(actual, expected)


def test_nearest_neighbours_scale_to_100k_points(spark):
    grid = spark.range(100_000).selectExpr(
        "id", "id % 400 AS x", "2 * (id DIV 400) AS y"
    )
    actual = nearest_neighbours(grid, grid, "id", ["x", "y"], k=1)
    correct = actual.where(
        "distance = 1 AND neighbour = IF(id % 400 = 0, id + 1, id - 1)"
    )
    assert correct.count() == actual.count() == 100_000


def test_top_inner_products_match_brute_force_and_prune_candidates(spark):
    rng = np.random.default_rng(0)
    queries = np.vstack([rng.integers(-9, 10, (59, 4)), [0] * 4])
    items = np.rint(rng.normal(0, 1, (1500, 4)) * rng.lognormal(0, 1.5, (1500, 1)))
    scores = queries @ items.T
    excluded = {
        (q, int(item))
        for q in range(30)
        for item in np.argsort(-scores[q])[: 2 * q : 2]
    }
    excluded |= {(30, item) for item in range(1497)}
    expected = []
    for query, query_scores in enumerate(scores):
        ranked = [
            i
            for i in np.argsort(-query_scores, kind="stable").tolist()
            if (query, i) not in excluded
        ]
        expected += [
            (query, item, float(query_scores[item]), i + 1)
            for i, item in enumerate(ranked[:5])
        ]

    input_dfs = [
        create_local_df(
            spark,
            enumerate((1.0 * rows).tolist()),
            f"{name} int, factors array<double>",
        )
        for name, rows in (("query", queries), ("item", items))
    ]
    input_dfs.append(create_local_df(spark, excluded, "query int, item int"))
    actual = top_inner_products(*input_dfs, width=4, k=5)
    assert_only_equi_joins(get_final_plan(actual))
    assert_same_rows(actual, expected)
    assert (
        generate_candidate_pairs(*input_dfs, width=4, k=5).agg(F.count("*")).first()[0]
        < scores.size / 8
    )
