"""Tests for daily time series: ordering, strict date parsing, autocorrelation and forecasts."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from atrium.definitions import sql_definition
from atrium.operators.autocorrelation import acf, autocorrelation, pacf
from atrium.series import forecast, jobs
from atrium.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_final_plan,
    collect_rows,
    run_sql,
)

Z_95 = 1.959964
START_DATE = date(2024, 1, 1)


def make_daily_df(spark, series: dict[int, list]):
    rows = [
        (key, START_DATE + timedelta(day), value)
        for key, values in series.items()
        for day, value in enumerate(values)
        if value is not None
    ]
    return create_local_df(spark, rows[::-1], "key bigint, visit_date date, y double")


def reference_correlogram(values: list[float]) -> list[tuple]:
    """Return (lag, ACF, ACF band, PACF, PACF band) rows, solving the Yule-Walker equations directly."""
    n = len(values)
    lags = range(min(math.ceil(10 * math.log10(n)), n // 2) + 1)
    if len(set(values)) == 1:
        return [(lag, None, None, None, None) for lag in lags]
    centred = np.array(values) - np.mean(values)
    r = np.array([centred[lag:] @ centred[: n - lag] for lag in lags]) / (
        centred @ centred
    )
    rows = [(0, 1.0, 0.0, 1.0, 0.0)]
    for lag in lags[1:]:
        toeplitz = r[abs(np.subtract.outer(range(lag), range(lag)))]
        pacf_value = float(np.linalg.solve(toeplitz, r[1 : lag + 1])[-1])
        acf_band = Z_95 * math.sqrt((1 + 2 * sum(r[1:lag] ** 2)) / n)
        rows.append((lag, float(r[lag]), acf_band, pacf_value, Z_95 / math.sqrt(n)))
    return rows


def test_autocorrelation_of_short_constant_and_long_series(spark):
    noise = np.random.default_rng(0).normal(size=100)
    series = {
        1: [5.0],
        2: [1.0, 4.0],
        3: [0.1] * 9,
        4: [10.0, 12.0, None, 15.0, 20.0, 30.0, 8.0, 11.0],
        5: (1e6 + 10 * np.sin(np.arange(100) * 2 * np.pi / 7) + noise).tolist(),
    }
    expected = [
        (key, *row)
        for key, values in series.items()
        for row in reference_correlogram(
            [value for value in values if value is not None]
        )
    ]
    assert_same_rows(
        autocorrelation(make_daily_df(spark, series), "y", "visit_date", ["key"]),
        expected,
    )


def test_acf_and_pacf_match_known_values(spark):
    daily_df = make_daily_df(
        spark, {1: [10, 12, 11, 15, 20, 30, 8, 11, 13, 12, 16, 21, 32, 9]}
    )
    acf_df, pacf_df = (f(daily_df, "y", "visit_date", nlags=2) for f in (acf, pacf))
    expected = [(1, 0.036146, 0.523822), (2, -0.155583, 0.524506)]
    assert np.allclose(sorted(collect_rows(acf_df)), [(0, 1, 0), *expected], atol=1e-6)
    assert collect_by_key(pacf_df, "lag_no", "pacf")[2] == pytest.approx(
        -0.157095, abs=1e-6
    )


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_autocorrelation_jobs_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_rows = sorted(run_sql(data_dir, sql_definition(jobs.daily_avg_footfall))[1])
    expected_portfolio = reference_correlogram(
        [value for _, value in daily_rows if value is not None]
    )
    assert_same_rows(jobs.footfall_autocorrelation(spark, data_dir), expected_portfolio)

    footfall_by_store = defaultdict(list)
    for store, _, footfall, *_ in sorted(
        run_sql(data_dir, sql_definition(jobs.rolling_average))[1]
    ):
        footfall_by_store[store].append(footfall)
    expected = [
        (store, lag, acf_value, pacf_value)
        for store, values in footfall_by_store.items()
        for lag, acf_value, _, pacf_value, _ in reference_correlogram(values)
    ]
    assert_same_rows(jobs.store_autocorrelation(spark, data_dir), expected)


def test_forecast_extrapolates_linear_trend_exactly_including_unseen_weekdays(spark):
    no_sundays = [None if day % 7 == 6 else 100.0 - 5 * day for day in range(20)]
    daily_df = make_daily_df(spark, {1: no_sundays, 2: [1.0] * 13})
    expected = [
        (1, START_DATE + timedelta(19 + n), n, 100.0 - 5 * (19 + n))
        for n in range(1, 11)
    ]
    assert_same_rows(
        forecast.forecast_trend(daily_df, "y", ["key"], horizon=10), expected
    )


def test_backtest_does_not_train_on_holdout_period(spark):
    daily_df = make_daily_df(spark, {1: [10.0] * 14 + [13.0] * 28})
    assert_same_rows(
        forecast.backtest_trend(daily_df, "y", ["key"]), [(1, 14, 28, 3.0, 3.0, None)]
    )


def test_series_jobs_return_sorted_rows(spark, messy_dir):
    dates = [
        row.visit_date for row in jobs.daily_avg_footfall(spark, messy_dir).collect()
    ]
    mall_dates = [
        (row[0], row[2])
        for row in collect_rows(jobs.mall_footfall_series(spark, messy_dir))
    ]
    mall_ids = [row.mall_id for row in jobs.mall_choices(spark, messy_dir).collect()]
    assert dates == sorted(dates)
    assert mall_dates == sorted(mall_dates)
    assert mall_ids == sorted({mall_id for mall_id, _ in mall_dates})


def test_mall_id_filter_selects_one_mall_and_is_pushed_down(spark, messy_dir):
    series_df = jobs.mall_footfall_series(spark, messy_dir, mall_id=77)
    assert set(collect_rows(series_df.select("mall_label", "is_default"))) == {
        ("Mall 77", True)
    }
    assert "EqualTo(mall_id,77)" in get_final_plan(series_df)


@pytest.mark.parametrize(
    "job",
    [jobs.daily_avg_footfall, jobs.mall_footfall_series, jobs.footfall_autocorrelation],
)
def test_strict_mode_fails_on_invalid_date(spark, messy_dir, job):
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="Invalid date"):
        job(spark, messy_dir, strict=True).collect()
