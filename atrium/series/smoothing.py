"""Robust decomposition of a single daily series into trend, weekly and yearly components.

As in STL (Cleveland et al., 1990), each component is smoothed in turn on the residuals of the
others, and outliers are then downweighted. Here, days may be missing and both seasonal components
are strictly periodic. The fit is initialised from medians, so outliers get negligible weight even
in the first iteration.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Minimum number of observations required to fit yearly seasonality.
MIN_YEARLY_HISTORY_DAYS = 365

# Half-width of the trend kernel and spacing of the knots where it is evaluated, both in days.
TREND_BANDWIDTH_DAYS = 500
_KNOT_SPACING = 28

# Half-width of the yearly kernel in days. Where data is sparse, the estimate shrinks towards a
# wider-kernel mean, weighted as _WIDE_WEIGHT observations.
YEARLY_BANDWIDTH_DAYS = 11
_WIDE_REACH, _WIDE_WEIGHT = 30, 4.0

# Multiples of the median absolute residual at which influence starts to saturate, and vanishes.
_USUAL_REMAINDERS, _SPIKE_REMAINDERS = 3, 30
_N_PASSES = 8

# Month offsets in a leap year, so that every (month, day) pair has a unique index.
_MONTH_STARTS = np.cumsum([0, 31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30])
_DAYS_IN_LEAP_YEAR = 366


class SeasonalModel(NamedTuple):
    """A piecewise linear trend (``levels`` at ``knots``) with weekly and yearly lookup tables."""

    knots: np.ndarray
    levels: np.ndarray
    weekly: np.ndarray
    yearly: np.ndarray

    def parts(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the trend, weekly and yearly components for the given days.

        Beyond the last knot, the trend is extrapolated with the damped slope of its last year.
        Shorter histories are damped faster.
        """
        last_knot = self.knots[-1]
        lookback = np.clip(last_knot - self.knots[0], 1, 365)
        slope = (
            self.levels[-1] - np.interp(last_knot - lookback, self.knots, self.levels)
        ) / lookback
        damped_horizon = (
            -2 * lookback * np.expm1(-np.maximum(days - last_knot, 0) / (2 * lookback))
        )
        trend = np.interp(days, self.knots, self.levels) + slope * damped_horizon
        return trend, self.weekly[days % 7], self.yearly[_day_of_year(days)]


def fit_seasonal_model(days: np.ndarray, values: np.ndarray) -> SeasonalModel:
    """Fit a series with ascending ``days``. Each seasonal component has zero mean over them."""
    weekdays = days % 7
    year_days = _day_of_year(days)
    smoother = _TrendSmoother(days)
    median = np.median(values)
    values = values - median

    weekly = np.zeros(7)
    yearly = np.zeros(_DAYS_IN_LEAP_YEAR)
    trend = _running_median(values)
    for weekday in np.unique(weekdays):
        weekly[weekday] = np.median((values - trend)[weekdays == weekday])
    residuals = values - weekly[weekdays] - _running_median(values - weekly[weekdays])

    for _ in range(_N_PASSES):
        weights = _robustness_weights(residuals)
        levels = smoother(values - weekly[weekdays] - yearly[year_days], weights)
        detrended = values - np.interp(days, smoother.knots, levels)
        weekly = _weighted_weekday_means(
            weekdays, detrended - yearly[year_days], weights
        )
        if len(days) >= MIN_YEARLY_HISTORY_DAYS:
            yearly = _smooth_yearly_seasonality(
                year_days, detrended - weekly[weekdays], weights
            )
        residuals = detrended - weekly[weekdays] - yearly[year_days]

    weekly_mean = weekly[weekdays].mean()
    yearly_mean = yearly[year_days].mean()
    levels = levels + median + weekly_mean + yearly_mean
    return SeasonalModel(
        smoother.knots, levels, weekly - weekly_mean, yearly - yearly_mean
    )


class _TrendSmoother:
    """Local linear regression (LOESS), evaluated at knots chosen from the observed days."""

    def __init__(self, days: np.ndarray):
        _, knot_idx = np.unique((days - days[0]) // _KNOT_SPACING, return_index=True)
        self.knots = np.union1d(days[knot_idx], days[-1:]).astype(np.int64)
        starts = np.searchsorted(days, self.knots - TREND_BANDWIDTH_DAYS)
        ends = np.searchsorted(days, self.knots + TREND_BANDWIDTH_DAYS)
        neighbour_idx = starts[:, None] + np.arange((ends - starts).max())
        self._near = np.minimum(neighbour_idx, len(days) - 1)
        self._offsets = days[self._near] - self.knots[:, None]
        self._closeness = _tricube(self._offsets / TREND_BANDWIDTH_DAYS) * (
            neighbour_idx < len(days)
        )

    def __call__(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        local_weights = self._closeness * weights[self._near]
        local_weights /= local_weights.sum(axis=1, keepdims=True)
        mean_offsets = np.vecdot(local_weights, self._offsets)
        offsets = self._offsets - mean_offsets[:, None]
        weighted_values = local_weights * values[self._near]
        slopes = np.vecdot(weighted_values, offsets) / np.maximum(
            np.vecdot(local_weights, offsets**2), 1
        )
        return weighted_values.sum(axis=1) - slopes * mean_offsets


def _smooth_yearly_seasonality(
    year_days: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    def convolve_circular(signal: np.ndarray, bandwidth: int) -> np.ndarray:
        wrapped = np.concatenate([signal[-bandwidth:], signal, signal[:bandwidth]])
        return np.convolve(
            wrapped, _tricube(np.arange(-bandwidth, bandwidth + 1) / bandwidth), "valid"
        )

    value_sums, weight_sums = (
        np.bincount(year_days, x, _DAYS_IN_LEAP_YEAR)
        for x in (weights * values, weights)
    )
    seasonal = np.zeros(_DAYS_IN_LEAP_YEAR)
    for bandwidth in (_WIDE_REACH, YEARLY_BANDWIDTH_DAYS):
        total_weight = convolve_circular(weight_sums, bandwidth) + _WIDE_WEIGHT
        seasonal = (
            convolve_circular(value_sums, bandwidth) + _WIDE_WEIGHT * seasonal
        ) / total_weight
    return seasonal


def _weighted_weekday_means(
    weekdays: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    weight_sums = np.bincount(weekdays, weights, 7)
    return np.bincount(weekdays, weights * values, 7) / np.where(
        weight_sums > 0, weight_sums, 1
    )


def _robustness_weights(residuals: np.ndarray) -> np.ndarray:
    """Return weights under which influence saturates early but vanishes only for extreme outliers.

    With an earlier cutoff, a seasonal estimate whose years disagree would converge to one of them,
    and a single observation could flip it. Weights are strictly positive, so every weighted mean
    is defined.
    """
    magnitudes = np.abs(residuals)
    magnitudes = magnitudes / (
        max(np.median(magnitudes), 1e-9 * magnitudes.max()) or 1.0
    )
    biweights = np.maximum(1 - (magnitudes / _SPIKE_REMAINDERS) ** 2, 1e-3) ** 2
    return biweights / np.hypot(1, magnitudes / _USUAL_REMAINDERS)


def _running_median(values: np.ndarray, half_width: int = 7) -> np.ndarray:
    padded = np.pad(values, half_width, "symmetric")
    return np.median(
        np.lib.stride_tricks.sliding_window_view(padded, 2 * half_width + 1), axis=1
    )


def _tricube(distances: np.ndarray) -> np.ndarray:
    return np.maximum(1 - np.abs(distances) ** 3, 0) ** 3


def _day_of_year(days: np.ndarray) -> np.ndarray:
    dates = days.astype("datetime64[D]")
    months = dates.astype("datetime64[M]")
    return _MONTH_STARTS[months.astype(np.int64) % 12] + (dates - months).astype(
        np.int64
    )
