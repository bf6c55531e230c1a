"""Vectorized autocorrelation and partial autocorrelation for many daily time series."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.relational import drop_null_rows

# Pickle the NumPy helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEASURES = ("acf", "acf_band", "pacf", "pacf_band")


def autocorrelation(
    df: DataFrame,
    value: str,
    order_by: str,
    keys: Sequence[str] = (),
    nlags: int | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Compute ``acf`` and ``pacf`` with ``1 - alpha`` confidence bands per series and ``lag_no``.

    The input has one row per series and day, so each series is small enough to collect into one
    array. Lags count non-null observations, not days, and run up to ``nlags``, which defaults to
    ``min(ceil(10 log10 n), n / 2)``. All lags use the full series' mean and variance, and the
    ``acf`` band uses Bartlett's formula. All measures are null for a constant series.
    """
    z = round(NormalDist().inv_cdf(1 - alpha / 2), 6)
    lag_limits_sql = (
        "ceil(10 * log10(n)), n DIV 2" if nlags is None else f"{int(nlags)}, n - 1"
    )
    observation = F.struct(order_by, F.col(value).cast("double").alias("y"))
    series = (
        drop_null_rows(df, value)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(observation))["y"].alias("ys"),
            F.count("*").alias("n"),
        )
        .where("n > 0")
        .withColumn("max_lag", F.expr(f"least({lag_limits_sql})"))
    )

    def compute_correlations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n"].to_numpy()
            max_lag = batch["max_lag"].to_numpy()
            acf_values = _compute_acf(
                batch["ys"].flatten().to_numpy(), n, max_lag.max()
            )
            bartlett_factor = 2 * (np.cumsum(acf_values**2, axis=1) - acf_values**2) - 1
            band = (
                acf_values[:, :1]
                * (np.arange(acf_values.shape[1]) > 0)
                * z
                / np.sqrt(n)[:, None]
            )
            matrices = (
                acf_values,
                band * np.sqrt(abs(bartlett_factor)),
                _compute_pacf(acf_values),
                band,
            )
            row, lag = np.nonzero(np.arange(acf_values.shape[1]) <= max_lag[:, None])
            measures = (
                pa.array(matrix[row, lag], from_pandas=True) for matrix in matrices
            )
            columns = [
                *(batch[key].take(row) for key in keys),
                lag.astype(np.int32),
                *measures,
            ]
            yield pa.record_batch(columns, names=[*keys, "lag_no", *MEASURES])

    schema = series.select(*keys).schema.add("lag_no", "integer")
    for name in MEASURES:
        schema = schema.add(name, "double")
    return series.mapInArrow(compute_correlations, schema)


def acf(
    df: DataFrame, value: str, order_by: str, keys: Sequence[str] = (), **options
) -> DataFrame:
    """Return only ``acf`` and its confidence ``band`` from ``autocorrelation``."""
    correlations = autocorrelation(df, value, order_by, keys, **options)
    return correlations.select(*keys, "lag_no", "acf", F.col("acf_band").alias("band"))


def pacf(
    df: DataFrame, value: str, order_by: str, keys: Sequence[str] = (), **options
) -> DataFrame:
    """Return only ``pacf`` and its confidence ``band`` from ``autocorrelation``."""
    correlations = autocorrelation(df, value, order_by, keys, **options)
    return correlations.select(
        *keys, "lag_no", "pacf", F.col("pacf_band").alias("band")
    )


def _compute_acf(values: np.ndarray, lengths: np.ndarray, max_lag: int) -> np.ndarray:
    """Compute a series-by-lag ACF matrix from concatenated series. Constant series are all NaN."""
    offsets = np.cumsum(lengths) - lengths
    positions = np.arange(len(values)) - np.repeat(offsets, lengths)
    centred = values - np.repeat(np.add.reduceat(values, offsets) / lengths, lengths)
    lagged_products = (
        centred * np.roll(centred, lag) * (positions >= lag)
        for lag in range(max_lag + 1)
    )
    sums = np.column_stack(
        [np.add.reduceat(product, offsets) for product in lagged_products]
    )
    has_variance = np.maximum.reduceat(values, offsets) > np.minimum.reduceat(
        values, offsets
    )
    return sums / np.where(has_variance, sums[:, 0], np.nan)[:, None]


def _compute_pacf(acf_values: np.ndarray) -> np.ndarray:
    """Compute the last Yule-Walker coefficient of each order by Durbin-Levinson (Durbin, 1960)."""
    pacf_values = acf_values.copy()
    coefficients = acf_values[:, :0]
    residual_variance = acf_values[:, 0]
    for lag in range(1, acf_values.shape[1]):
        predicted_acf = (coefficients * acf_values[:, lag - 1 : 0 : -1]).sum(axis=1)
        last_coef = pacf_values[:, lag] = (
            acf_values[:, lag] - predicted_acf
        ) / residual_variance
        coefficients = np.column_stack(
            [coefficients - last_coef[:, None] * coefficients[:, ::-1], last_coef]
        )
        residual_variance = residual_variance * (1 - last_coef**2)
    return pacf_values
