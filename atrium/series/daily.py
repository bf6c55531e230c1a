"""Daily aggregation of counter readings, with gap, seasonality and rolling statistics.

Readings are always aggregated to one row per series and day before any window function runs, so
window partition size is bounded by the number of days, not by a mall's or store's reading count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions.dates import iso_weekday, parse_date
from atrium.malls.profiles import add_mall_names
from atrium.operators.relational import (
    distinct_keys,
    drop_null_rows,
    with_column_no_pushdown,
)
from atrium.sources.workspace import materialize


def parse_dates(df: DataFrame, column: str = "date", strict: bool = True) -> DataFrame:
    """Parse day-first date strings. Invalid values raise if ``strict``, otherwise become null."""
    return with_column_no_pushdown(df, column, _as_date(df, column, strict))


def with_visit_date(readings: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``visit_date`` from ``date`` (string or date type) and drop rows without a valid date."""
    dated_df = with_column_no_pushdown(
        readings, "visit_date", _as_date(readings, "date", strict)
    )
    return drop_null_rows(dated_df, "visit_date")


def daily_avg_footfall(fact_malls: DataFrame, strict: bool = False) -> DataFrame:
    """Return mean entries per day, without deduplicating readings or filling missing days.

    Readings are pre-aggregated by date string, so each string is parsed once rather than per row.
    """
    totals_df = fact_malls.groupBy("date").agg(
        F.expr("sum(double(people_in)) AS total"), F.expr("count(people_in) AS n")
    )
    by_date = with_visit_date(totals_df, strict).groupBy("visit_date")
    return by_date.agg(F.expr("try_divide(sum(total), sum(n)) AS avg_people_in"))


def mall_days(fact_malls: DataFrame) -> DataFrame:
    """Average ``people_in`` per mall and day over distinct readings, which may be restated."""
    readings = with_visit_date(
        drop_null_rows(fact_malls, "mall_id", "people_in").distinct()
    )
    return readings.groupBy("mall_id", "visit_date").agg(
        F.avg("people_in").alias("people_in")
    )


def store_days(fact_stores: DataFrame) -> DataFrame:
    """Sum ``people_in`` per store and day over the distinct readings of all the store's blocks."""
    readings = with_visit_date(
        drop_null_rows(fact_stores, "store_code", "people_in").distinct()
    )
    return readings.groupBy("store_code", "visit_date").agg(
        F.sum("people_in").alias("people_in")
    )


def mall_footfall_series(
    fact_malls: DataFrame,
    dim_malls: DataFrame,
    mall_id: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return labelled readings sorted by mall and date, optionally filtered to one mall.

    ``is_default`` flags the rows of the smallest mall id, which is displayed first.
    """
    if mall_id is not None:
        fact_malls = fact_malls.where(F.col("mall_id") == mall_id)
    readings = drop_null_rows(with_visit_date(fact_malls, strict), "mall_id")
    min_ids_df = with_visit_date(
        fact_malls.groupBy("date").agg(F.min("mall_id").alias("mall_id")), strict
    )
    return (
        _with_label_and_default(readings, dim_malls, min_ids_df)
        .select("mall_id", "mall_label", "visit_date", "people_in", "is_default")
        .orderBy("mall_id", "visit_date")
    )


def mall_choices(fact_malls: DataFrame, dim_malls: DataFrame) -> DataFrame:
    """Return the sorted ids and labels of malls with a series, flagging the first as default."""
    mall_ids_df = materialize(distinct_keys(with_visit_date(fact_malls), "mall_id"))
    return _with_label_and_default(mall_ids_df, dim_malls, mall_ids_df).orderBy(
        "mall_id"
    )


def coverage_gaps(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the date ranges with no readings between each series' first and last reading."""
    dates_df = distinct_keys(with_visit_date(readings), *keys, "visit_date")
    previous_date = F.lag("visit_date").over(
        Window.partitionBy(*keys).orderBy("visit_date")
    )
    return (
        dates_df.withColumn("previous", previous_date)
        .selectExpr(
            *keys,
            "date_add(previous, 1) AS gap_start",
            "date_sub(visit_date, 1) AS gap_end",
            "datediff(visit_date, previous) - 1 AS n_days",
        )
        .where("n_days > 0")
    )


def period_totals(
    daily_df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_days`` and ``total`` for each series by ISO weekday and by month."""
    periods = F.stack(
        F.lit(2),
        F.lit("weekday"),
        iso_weekday("visit_date"),
        F.lit("month"),
        F.month("visit_date"),
    )
    return (
        daily_df.select(*keys, value_col, periods.alias("period_type", "period_no"))
        .groupBy(*keys, "period_type", "period_no")
        .agg(F.count(value_col).alias("n_days"), F.sum(value_col).alias("total"))
    )


def seasonal_profile(
    daily_df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute each series' mean by ISO weekday and by month, and its ratio to the overall mean."""
    totals_df = period_totals(daily_df, value_col, keys)
    window = Window.partitionBy(*keys, "period_type")
    overall_mean = F.try_divide(
        F.sum("total").over(window), F.sum("n_days").over(window)
    )
    period_mean = F.try_divide("total", "n_days")
    metrics = {
        f"avg_{value_col}": period_mean,
        "seasonal_index": F.try_divide(period_mean, overall_mean),
    }
    return totals_df.withColumns(metrics).drop("total")


def rolling_average(
    daily_df: DataFrame, value_col: str, keys: Sequence[str], window_days: int = 7
) -> DataFrame:
    """Add the mean and non-null count (``n_days``) over the last ``window_days`` calendar days."""
    date_window = Window.partitionBy(*keys).orderBy(F.unix_date("visit_date"))
    trailing_window = date_window.rangeBetween(1 - window_days, 0)
    return daily_df.withColumns(
        {
            "n_days": F.count(value_col).over(trailing_window),
            f"avg_{window_days}d": F.avg(value_col).over(trailing_window),
        }
    )


def _as_date(df: DataFrame, column: str, strict: bool) -> Column:
    return (
        F.col(column)
        if dict(df.dtypes)[column] == "date"
        else parse_date(column, strict)
    )


def _with_label_and_default(
    df: DataFrame, dim_malls: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    default_mall_id = candidates_df.select(F.min("mall_id")).scalar()
    return (
        add_mall_names(df, dim_malls, fallback=True)
        .withColumnRenamed("mall_name", "mall_label")
        .withColumn("is_default", F.col("mall_id") == default_mall_id)
    )
