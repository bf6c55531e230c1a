"""Forecasts from a linear trend plus weekday effects, fitted in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions.measures import regression_metrics

# A series needs at least two weeks of observations to be fitted.
MIN_HISTORY_DAYS = 14


def forecast_trend(
    daily_df: DataFrame, value_col: str, keys: Sequence[str], horizon: int = 28
) -> DataFrame:
    """Forecast ``horizon`` days past the last observation of each series with enough history."""
    if horizon < 1:
        raise ValueError("horizon must be at least one day")
    return (
        fit_linear_trends(daily_df, value_col, keys)
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("forecast_date", F.date_add("last_date", "days_ahead"))
        .withColumn("forecast", predict_linear_trend("forecast_date"))
        .select(*keys, "forecast_date", "days_ahead", "forecast")
    )


def backtest_trend(
    daily_df: DataFrame, value_col: str, keys: Sequence[str], horizon: int = 28
) -> DataFrame:
    """Hold out each series' last ``horizon`` calendar days, fit on the rest and score the holdout."""
    split_df = mark_holdout(daily_df, keys, horizon)
    return (
        split_df.where("held_out")
        .join(
            fit_linear_trends(split_df.where("NOT held_out"), value_col, keys),
            list(keys),
        )
        .withColumn("forecast", predict_linear_trend("visit_date"))
        .groupBy(*keys, "n_train")
        .agg(F.count("*").alias("n_test"), *regression_metrics(value_col, "forecast"))
    )


def mark_holdout(daily_df: DataFrame, keys: Sequence[str], n_days: int) -> DataFrame:
    """Add a ``held_out`` flag for rows in the last ``n_days`` calendar days of each series."""
    last_date = F.max("visit_date").over(Window.partitionBy(*keys))
    return daily_df.withColumn("held_out", F.datediff(last_date, "visit_date") < n_days)


def fit_linear_trends(
    daily_df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute each series' least-squares ``slope`` and its overall and per-weekday centroids.

    The trend plus a weekday's mean residual equals the line with that slope through the weekday's
    centroid, so no second pass is needed to compute residuals.
    """

    def centroid_sql(condition: str) -> str:
        mean_day = f"avg(unix_date(visit_date)) FILTER (WHERE {condition})"
        return f"struct({mean_day} AS day, avg({value_col}) FILTER (WHERE {condition}) AS level)"

    weekday_centroids = ", ".join(
        centroid_sql(f"weekday(visit_date) = {weekday}") for weekday in range(7)
    )
    return (
        daily_df.groupBy(*keys)
        .agg(
            F.count("*").alias("n_train"),
            F.max("visit_date").alias("last_date"),
            F.regr_slope(value_col, F.unix_date("visit_date")).alias("slope"),
            F.expr(f"{centroid_sql('true')} AS overall"),
            F.expr(f"array({weekday_centroids}) AS by_weekday"),
        )
        .where(F.col("n_train") >= MIN_HISTORY_DAYS)
    )


def predict_linear_trend(date_col: str) -> Column:
    """Predict trend plus mean weekday residual at ``date_col`` on ``fit_linear_trends`` output."""

    def predict_from(centroid: str) -> Column:
        return F.expr(
            f"{centroid}.level + slope * (unix_date({date_col}) - {centroid}.day)"
        )

    return F.coalesce(
        predict_from(f"by_weekday[weekday({date_col})]"), predict_from("overall")
    )
