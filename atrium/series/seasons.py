"""Seasonal decomposition and forecasting of daily series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import regression_metrics
from atrium.series.batches import map_series, make_per_series_kernel
from atrium.series.forecast import (
    MIN_HISTORY_DAYS,
    fit_linear_trends,
    mark_holdout,
    predict_linear_trend,
)
from atrium.series.smoothing import fit_seasonal_model

# Forecasts are capped at this multiple of the maximum observed value.
_MAX_GROWTH = 10


def decompose(daily_df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Decompose each series into ``trend``, ``weekly``, ``yearly`` and ``remainder`` components.

    Within a series, ``weekly`` depends only on the weekday and ``yearly`` only on month and day,
    and both have zero mean. ``yearly`` is 0 with less than a year of observations, and series with
    less than two weeks are dropped. Outliers go into the remainder and do not affect the other
    components.
    """
    fields = (
        f"{name} double"
        for name in (value_col, "trend", "weekly", "yearly", "remainder")
    )
    schema = ", ".join(["visit_date date", *fields])
    return map_series(
        daily_df, value_col, keys, make_per_series_kernel(_decompose_series), schema
    )


def seasonal_forecast(
    daily_df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    horizon: int = 364,
    test_days: int = 91,
) -> DataFrame:
    """Return each series' seasonal ``forecast`` and linear ``baseline`` for test and future dates.

    "test" rows cover the last ``test_days`` calendar days, with observed values in ``actual``; both
    models are trained only on earlier data. "future" rows cover the next ``horizon`` days and use
    the full history. Series with less than two weeks of data before the test period are dropped.

    The model is fitted on a log scale because seasonality is multiplicative: a busy month
    increases traffic the most on busy weekdays.
    """
    if min(horizon, test_days) < 1:
        raise ValueError("horizon and test_days must be at least one day")
    kernel = make_per_series_kernel(
        partial(_forecast_series, horizon=horizon, test_days=test_days)
    )
    schema = "forecast_date date, data_split string, actual double, forecast double"
    splits = F.expr("explode(IF(held_out, array('future'), array('future', 'test')))")
    train_df = mark_holdout(daily_df, keys, test_days).withColumn("data_split", splits)
    forecasts_df = map_series(daily_df, value_col, keys, kernel, schema)
    trends_df = fit_linear_trends(train_df, value_col, [*keys, "data_split"])
    return forecasts_df.join(trends_df, [*keys, "data_split"]).select(
        *forecasts_df.columns, predict_linear_trend("forecast_date").alias("baseline")
    )


def forecast_errors(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2`` on the test split, grouped by ``keys`` and ``model``."""
    test_df = forecasts_df.where("data_split = 'test'")
    return (
        test_df.unpivot(
            [*keys, "actual"], ["forecast", "baseline"], "model", "predicted"
        )
        .groupBy(*keys, "model")
        .agg(F.count("*").alias("n_test"), *regression_metrics("actual", "predicted"))
    )


def _decompose_series(
    days: np.ndarray, values: np.ndarray
) -> Sequence[np.ndarray] | None:
    if len(days) < MIN_HISTORY_DAYS:
        return None
    components = fit_seasonal_model(days, values).parts(days)
    return days, values, *components, values - sum(components)


def _forecast_series(
    days: np.ndarray, values: np.ndarray, horizon: int, test_days: int
) -> Sequence[np.ndarray] | None:
    n_train = np.searchsorted(days, days[-1] - test_days, "right")
    if n_train < MIN_HISTORY_DAYS:
        return None
    future_days = days[-1] + np.arange(1, horizon + 1, dtype=days.dtype)
    test_predictions = _fit_and_predict(
        days[:n_train], values[:n_train], days[n_train:]
    )
    return (
        np.append(days[n_train:], future_days),
        np.repeat(["test", "future"], [len(test_predictions), horizon]),
        np.append(values[n_train:], np.full(horizon, np.nan)),
        np.append(test_predictions, _fit_and_predict(days, values, future_days)),
    )


def _fit_and_predict(
    days: np.ndarray, values: np.ndarray, target_days: np.ndarray
) -> np.ndarray:
    """Fit on a log scale and predict ``target_days``. Negative counts are clipped to 0."""
    counts = np.maximum(values, 0)
    log_predictions = sum(fit_seasonal_model(days, np.log1p(counts)).parts(target_days))
    return np.expm1(np.clip(log_predictions, 0, np.log1p(_MAX_GROWTH * counts.max())))
