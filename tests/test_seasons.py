"""Tests for seasonality, forecasts, change points, gap causes and daily features on synthetic data."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pytest

from atrium.models.runs import load_run_history
from atrium.quality.outages import gap_causes
from atrium.series import jobs
from atrium.series.changes import detect_change_points
from atrium.series.features import store_day_features
from atrium.series.forecast import forecast_trend
from atrium.series.seasons import decompose, seasonal_forecast
from atrium.series.smoothing import fit_seasonal_model
from atrium.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_by_key

MONDAY = date(2021, 1, 4)
WEEKLY_PATTERN = np.array([-120, -90, -30, 0, 60, 300, -120])


def day(number: int) -> date:
    return MONDAY + timedelta(int(number))


def make_daily_df(spark, series: dict[int, dict[int, float]]):
    rows = [
        (key, day(offset), float(y))
        for key, values in series.items()
        for offset, y in values.items()
    ]
    return create_local_df(
        spark, rows, "key int, visit_date date, y double"
    ).repartition(3)


def december_peak(days: np.ndarray) -> np.ndarray:
    return np.exp(
        -(
            (
                (np.array([day(offset).timetuple().tm_yday for offset in days]) - 335)
                / 15
            )
            ** 2
        )
    )


@pytest.fixture(scope="module")
def planted() -> tuple[np.ndarray, ...]:
    """Return a three-year series with an outage, missing days and outliers, plus its true components."""
    rng = np.random.default_rng(0)
    days = np.setdiff1d(np.flatnonzero(rng.random(1100) < 0.95), np.arange(500, 540))
    components = (
        1000 + 0.2 * days,
        WEEKLY_PATTERN[days % 7],
        400 * december_peak(days),
    )
    values = sum(components) + rng.normal(0, 25, len(days))
    values[rng.choice(len(days), 15)] *= 10
    return days, values, *components


def test_decompose_recovers_true_components_and_is_additive(spark, planted):
    days, values, trend, weekly, yearly = planted
    result = decompose(
        make_daily_df(spark, {1: dict(zip(days, values))}), "y", ["key"]
    ).toPandas()
    result = result.sort_values("visit_date")
    assert list(result.visit_date) == list(map(day, days))
    assert np.allclose(
        result.trend + result.weekly + result.yearly + result.remainder, values
    )
    assert np.allclose([result.weekly.mean(), result.yearly.mean()], 0)
    assert abs(result.trend - trend - yearly.mean()).max() < 15
    assert abs(result.weekly - weekly).max() < 10
    assert abs(result.yearly - yearly + yearly.mean()).max() < 70
    for component, date_format in (("weekly", "%a"), ("yearly", "%m%d")):
        season_keys = [
            visit_date.strftime(date_format) for visit_date in result.visit_date
        ]
        assert (result.groupby(season_keys)[component].nunique() == 1).all()


def test_seasonal_model_is_robust_to_an_outlier_at_any_position(planted):
    days, values, *_ = planted
    baseline = np.array(fit_seasonal_model(days, values).parts(days))
    for index in [*range(0, len(days), 13), -1]:
        spiked = values.copy()
        spiked[index] *= 10
        assert abs(
            fit_seasonal_model(days, spiked).parts(days) - baseline
        ).max() < 0.01 * np.median(values)


def test_decompose_handles_short_constant_and_sparse_series(spark):
    series = {
        1: dict.fromkeys(range(13), 5),
        2: dict.fromkeys(range(400), 7.5),
        3: {offset: 100 + WEEKLY_PATTERN[offset % 7] for offset in range(364)},
        4: {offset: offset % 5 for offset in [-700_000, *range(0, 140, 7), 2_000_000]},
    }
    rows = decompose(make_daily_df(spark, series), "y", ["key"]).collect()
    assert len(rows) == 400 + 364 + 22 and all(
        map(math.isfinite, (x for r in rows for x in r[2:]))
    )
    assert {row[3:] for row in rows if row.key == 2} == {(7.5, 0, 0, 0)}
    weekly_rows = [row[1:] for row in rows if row.key == 3]
    assert_same_rows(
        weekly_rows, [(d, y, 100.0, y - 100, 0.0, 0.0) for d, y, *_ in weekly_rows]
    )


def test_seasonal_forecast_has_no_test_leakage_and_uses_linear_trend_baseline(
    spark, planted
):
    days, values, *_ = planted
    is_test = days > days[-1] - 91
    series = {1: values, 2: np.where(is_test, -3, values)}
    history = {
        key: dict(zip(days, series_values)) for key, series_values in series.items()
    }
    history[3] = dict.fromkeys(range(104), 1)
    forecast_df = seasonal_forecast(make_daily_df(spark, history), "y", ["key"])
    forecast_df = create_local_df(
        spark, forecast_df.collect(), forecast_df.schema.toDDL()
    )
    original_df, perturbed_df = (
        forecast_df.where(f"key = {key} AND data_split = 'test'") for key in series
    )
    assert_same_rows(
        original_df.drop("key", "actual"), perturbed_df.drop("key", "actual")
    )
    test_actuals = dict(zip(map(day, days[is_test]), values[is_test]))
    assert collect_by_key(original_df, "forecast_date", "actual") == test_actuals
    assert forecast_df.where("key = 3 OR NOT forecast BETWEEN 0 AND 1e6").isEmpty()

    def get_trend_forecast(observations: dict, horizon: int) -> dict:
        trend_df = forecast_trend(
            make_daily_df(spark, {1: observations}), "y", ["key"], horizon
        )
        return collect_by_key(trend_df, "forecast_date", "forecast")

    future_baseline = collect_by_key(
        forecast_df.where("key = 1 AND actual IS NULL"), "forecast_date", "baseline"
    )
    assert future_baseline == pytest.approx(get_trend_forecast(history[1], 364))
    test_baseline = get_trend_forecast(dict(zip(days[~is_test], values)), 120)
    assert all(
        row.baseline == pytest.approx(test_baseline[row.forecast_date])
        for row in original_df.collect()
    )


def test_seasonal_forecast_outperforms_linear_baseline_on_sample_data(
    spark, sample_dir, tmp_path
):
    forecast_df = jobs.seasonal_forecast(spark, sample_dir, str(tmp_path))
    (run,) = load_run_history(spark, f"{tmp_path}/models/seasonal_forecast")
    assert run["metrics"]["forecast"]["mae"] < 0.7 * run["metrics"]["baseline"]["mae"]
    errors_df = spark.read.parquet(run["artifacts"]["test_errors"])
    assert errors_df.count() == 2 * forecast_df.select("mall_id").distinct().count()
    future_df = forecast_df.where("data_split = 'future'").selectExpr(
        "*", "month(forecast_date) AS m"
    )
    monthly_means = collect_by_key(
        future_df.groupBy("m").avg("forecast"), "m", "avg(forecast)"
    )
    assert monthly_means[12] > 1.25 * monthly_means[6]


def enumerate_segmentations(start: int, n: int, min_length: int):
    yield (start, n)
    for change_point in range(start + min_length, n - min_length + 1):
        yield from (
            (start, *rest)
            for rest in enumerate_segmentations(change_point, n, min_length)
        )


def segment_costs(values: dict[int, int], penalty: float):
    """Return an exact squared-error cost function on weekday-adjusted values, and the penalty per split."""
    by_weekday = defaultdict(list)
    for offset, y in values.items():
        by_weekday[offset % 7].append(y)
    adjusted = [
        y - Fraction(sum(w := by_weekday[offset % 7]), len(w))
        for offset, y in values.items()
    ]
    sums, squares = (np.cumsum([0, *(y**power for y in adjusted)]) for power in (1, 2))

    def cost(start: int, end: int) -> Fraction:
        return (
            squares[end]
            - squares[start]
            - (sums[end] - sums[start]) ** 2 / (end - start)
        )

    return cost, Fraction(penalty * math.log(len(values))) * cost(0, len(values)) / len(
        values
    )


def expected_segments(
    key: int, values: dict[int, int], bounds: tuple, min_length: int
) -> list[tuple]:
    points = list(values.items())
    constant_runs = (list(run) for _, run in groupby(points, lambda point: point[1]))
    segments = [("level", points[start:end]) for start, end in pairwise(bounds)]
    segments += [("stuck", run) for run in constant_runs if len(run) >= min_length]
    return [
        (
            key,
            kind,
            day(segment[0][0]),
            day(segment[-1][0]),
            len(segment),
            sum(y for _, y in segment) / len(segment),
        )
        for kind, segment in segments
    ]


def make_level_shift_series(
    rng: random.Random, n: int, noise: int, step: int = 1
) -> dict[int, int]:
    level, values = 0, {}
    for offset in sorted(rng.sample(range(n + n // 6), n)):
        level = rng.choice([0, 6, 12]) if rng.random() < 0.12 else level
        values[offset * step] = level + rng.randint(0, noise)
    return values


@pytest.mark.parametrize(
    "shortest, penalty, longest", [(7, 3.0, 42), (2, 0.5, 14), (1, 0, 9)]
)
def test_change_points_match_brute_force_including_ties(
    spark, shortest, penalty, longest
):
    rng = random.Random(shortest)
    series = {
        key: make_level_shift_series(
            rng, rng.randint(1, longest), rng.choice([0, 0, 3]), rng.choice([1, 7])
        )
        for key in range(300)
    }
    expected = []
    for key, values in series.items():
        cost, split_penalty = segment_costs(values, penalty)
        candidates = (
            (
                sum(cost(*span) + split_penalty for span in pairwise(bounds)),
                len(bounds),
                bounds,
            )
            for bounds in enumerate_segmentations(0, len(values), shortest)
        )
        expected += expected_segments(key, values, min(candidates)[-1], shortest)
    assert len(expected) > 400
    assert_same_rows(
        detect_change_points(
            make_daily_df(spark, series), "y", ["key"], shortest, penalty
        ),
        expected,
    )


def test_pruning_preserves_optimal_segmentation_of_long_series(spark):
    rng, expected = random.Random(0), []
    series = {key: make_level_shift_series(rng, 160, noise=key) for key in range(8)}
    for key, values in series.items():
        (cost, split_penalty), best = segment_costs(values, 1.0), {160: (0, 0, (160,))}
        for start in reversed(range(154)):
            best[start] = min(
                (
                    cost(start, end) + split_penalty + suffix_cost,
                    n_segments + 1,
                    (start, *bounds),
                )
                for end, (suffix_cost, n_segments, bounds) in best.items()
                if end >= start + 7
            )
        expected += expected_segments(key, values, best[0][-1], 7)
    assert_same_rows(
        detect_change_points(make_daily_df(spark, series), "y", ["key"], penalty=1.0),
        expected,
    )


def make_readings(days, **columns) -> list[dict]:
    return [{"date": f"{day(offset):%d/%m/%Y}", **columns} for offset in days]


def test_gap_causes_match_hand_computed_classification(table):
    mall_readings = make_readings([3, 4, 7, 8, 10, 30, 31, 32], mall_id=1)
    store_readings = [
        *make_readings([0, 2, 9, 12, 15, 30, 32, 40], store_code=1, mall_id=2),
        {"date": "never", "store_code": 1, "mall_id": 1},
        *make_readings([4, 7], store_code=2),
    ]
    assert_same_rows(
        gap_causes(
            table("fact_stores", store_readings * 2),
            table("fact_malls", mall_readings * 2),
        ),
        [
            (1, day(1), day(1), 1, 1, 0, 0, 1, 0, "unknown"),
            (1, day(3), day(8), 6, 1, 2, 4, 0, 1, "mixed"),
            (1, day(10), day(11), 2, 1, 1, 1, 0, 1, "mixed"),
            (1, day(13), day(14), 2, 1, 2, 0, 0, 1, "mall"),
            (1, day(16), day(29), 14, 1, 14, 0, 0, 1, "mall"),
            (1, day(31), day(31), 1, 1, 0, 1, 0, 0, "store"),
            (1, day(33), day(39), 7, 1, 0, 0, 7, 0, "unknown"),
            (2, day(5), day(6), 2, None, 0, 0, 2, 0, "unknown"),
        ],
    )


def test_store_day_features_forward_fill_each_mall_metric_independently(table):
    mall_readings = [
        *make_readings([1], mall_id=1, people_in=100, average_dwell_time=30.0),
        *make_readings([3, 3], mall_id=1, people_in=0),
        *make_readings([3], mall_id=1, people_in=-10),
        *make_readings([6], mall_id=1, average_dwell_time=50.0),
    ]
    store_readings = [
        *make_readings([0, 1, 5, 900], store_code=7, mall_id=1, people_in=4)
    ]
    store_readings += make_readings([5], store_code=8, people_in=6)
    assert_same_rows(
        store_day_features(
            table("fact_stores", store_readings), table("fact_malls", mall_readings)
        ),
        [
            (7, day(0), 1, 4, 4.0, None, None, None, None),
            (7, day(1), 1, 4, 4.0, 100.0, 0, 30.0, 0),
            (7, day(5), 1, 4, 4.0, -5.0, 2, 30.0, 4),
            (7, day(900), 1, 4, 4.0, -5.0, 897, 50.0, 894),
            (8, day(5), None, 6, 6.0, None, None, None, None),
        ],
    )
