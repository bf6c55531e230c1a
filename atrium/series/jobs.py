"""Daily footfall jobs over a data directory. With ``strict``, invalid dates raise an error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.models.runs import start_run
from atrium.operators.autocorrelation import autocorrelation
from atrium.operators.relational import union_with_label
from atrium.series import (
    changes,
    daily,
    features,
    forecast,
    seasons,
    smoothing,
    tenants,
)
from atrium.sources.tables import load_tables, write_table
from atrium.sources.workspace import JobOutputs, materialize
from atrium.stores.master import get_store_attributes


def daily_avg_footfall(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute average daily footfall across malls."""
    fact_malls = load_tables(spark, data_dir)["fact_malls"]
    return daily.daily_avg_footfall(fact_malls, strict).orderBy("visit_date")


def mall_footfall_series(
    spark: SparkSession, data_dir: str, mall_id: int | None = None, strict: bool = False
) -> DataFrame:
    """Return labelled daily readings for charting, optionally filtered to one mall."""
    tables = load_tables(spark, data_dir)
    return daily.mall_footfall_series(
        tables["fact_malls"], tables["dim_malls"], mall_id, strict
    )


def mall_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malls with footfall data to chart, sorted by id, with the default flagged."""
    tables = load_tables(spark, data_dir)
    return daily.mall_choices(tables["fact_malls"], tables["dim_malls"])


def footfall_autocorrelation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute the autocorrelation of portfolio footfall by lag, with 95% confidence bands."""
    daily_df = daily.daily_avg_footfall(
        load_tables(spark, data_dir)["fact_malls"], strict
    )
    return autocorrelation(daily_df, "avg_people_in", "visit_date")


def store_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of each store's daily entries."""
    daily_df = daily.store_days(load_tables(spark, data_dir)["fact_stores"])
    acf_df = autocorrelation(daily_df, "people_in", "visit_date", ["store_code"])
    return acf_df.select("store_code", "lag_no", "acf", "pacf")


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mall's footfall seasonality by weekday and month."""
    daily_df = daily.mall_days(load_tables(spark, data_dir)["fact_malls"])
    return daily.seasonal_profile(daily_df, "people_in", ["mall_id"])


def tenant_traffic_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic seasonality by weekday and month for each store and category."""
    tables = load_tables(spark, data_dir)
    daily_df = daily.store_days(tables["fact_stores"])
    return tenants.tenant_traffic_patterns(
        daily_df, get_store_attributes(tables["dim_blocks"])
    )


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth by category, per mall and overall."""
    tables = load_tables(spark, data_dir)
    daily_df = daily.store_days(tables["fact_stores"])
    return tenants.category_trends(daily_df, get_store_attributes(tables["dim_blocks"]))


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily entries with their 7-day rolling mean as a model feature."""
    daily_df = daily.store_days(load_tables(spark, data_dir)["fact_stores"])
    return daily.rolling_average(daily_df, "people_in", ["store_code"])


def forecast_footfall(
    spark: SparkSession, data_dir: str, horizon: int = 28
) -> DataFrame:
    """Forecast each mall's footfall, four weeks ahead by default."""
    daily_df = daily.mall_days(load_tables(spark, data_dir)["fact_malls"])
    return forecast.forecast_trend(daily_df, "people_in", ["mall_id"], horizon)


def forecast_backtest(
    spark: SparkSession, data_dir: str, horizon: int = 28
) -> DataFrame:
    """Backtest each mall's forecast, on its last four weeks by default."""
    daily_df = daily.mall_days(load_tables(spark, data_dir)["fact_malls"])
    return forecast.backtest_trend(daily_df, "people_in", ["mall_id"], horizon)


def store_day_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write store-day features, including the mall's latest known footfall and dwell time."""
    tables = load_tables(spark, data_dir)
    features_df = features.store_day_features(
        tables["fact_stores"], tables["fact_malls"]
    )
    output_path = JobOutputs(spark, data_dir, out_dir).path(
        "processed", "store_day_features.parquet"
    )
    return write_table(features_df, output_path)


def footfall_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each mall's footfall into trend, weekly and yearly seasonality, and remainder."""
    daily_df = daily.mall_days(load_tables(spark, data_dir)["fact_malls"])
    return seasons.decompose(daily_df, "people_in", ["mall_id"])


def seasonal_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = 364,
    test_days: int = 91,
) -> DataFrame:
    """Forecast each mall's footfall a year ahead and backtest on the last quarter, by default.

    The run stores each mall's test errors for both the seasonal model and the linear baseline.
    """
    daily_df = materialize(daily.mall_days(load_tables(spark, data_dir)["fact_malls"]))
    run = start_run(spark, data_dir, out_dir, "seasonal_forecast")
    predictions_df = seasons.seasonal_forecast(
        daily_df, "people_in", ["mall_id"], horizon, test_days
    )
    forecasts_df = run.save_table("forecasts", predictions_df)
    run.save_table("test_errors", seasons.forecast_errors(forecasts_df, ["mall_id"]))
    parameters = {
        "horizon": horizon,
        "test_days": test_days,
        "trend_reach": smoothing.TREND_BANDWIDTH_DAYS,
        "yearly_reach": smoothing.YEARLY_BANDWIDTH_DAYS,
    }
    overall_errors = seasons.forecast_errors(forecasts_df, []).collect()
    run.record(parameters, {row.model: row.asDict() for row in overall_errors})
    return forecasts_df


def traffic_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts and stuck counters in the daily entries of each mall and store."""
    tables = load_tables(spark, data_dir)
    columns = ("entity_id", "visit_date", "people_in")
    series_by_type = {
        "mall": daily.mall_days(tables["fact_malls"]).toDF(*columns),
        "store": daily.store_days(tables["fact_stores"]).toDF(*columns),
    }
    daily_df = union_with_label(series_by_type, "entity_type")
    return changes.detect_change_points(
        daily_df, "people_in", ["entity_type", "entity_id"]
    )
