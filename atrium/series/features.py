"""Point-in-time daily model features, using only data available on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.operators.asof import asof_join
from atrium.operators.relational import drop_null_rows
from atrium.series.daily import with_visit_date, rolling_average
from atrium.sources.workspace import materialize
from atrium.stores.master import deduplicate_readings

_MALL_MEASURES = {"footfall": "people_in", "dwell": "average_dwell_time"}


def store_day_features(fact_stores: DataFrame, fact_malls: DataFrame) -> DataFrame:
    """Return daily store entries and 7-day means with the mall's latest footfall and dwell time.

    Each mall measure is as-of joined: the latest value on or before the day, with no staleness
    limit, along with its age in days. Value and age are null if there is no match. Each store-day
    is assigned the smallest mall id among its readings.
    """
    by_store_day = with_visit_date(deduplicate_readings(fact_stores)).groupBy(
        "store_code", "visit_date"
    )
    daily_df = by_store_day.agg(
        F.min("mall_id").alias("mall_id"), F.sum("people_in").alias("people_in")
    )
    rolling_df = rolling_average(
        drop_null_rows(daily_df, "people_in"), "people_in", ["store_code"]
    )
    measures_df = _get_latest_measures(fact_malls)
    return asof_join(
        materialize(rolling_df), measures_df, ["mall_id"], "visit_date", "day"
    ).selectExpr(
        *("store_code", "visit_date", "mall_id", "people_in", "avg_7d"),
        "footfall.value AS mall_people_in",
        "datediff(visit_date, footfall.day) AS footfall_age_days",
        "dwell.value AS mall_dwell",
        "datediff(visit_date, dwell.day) AS dwell_age_days",
    )


def _get_latest_measures(fact_malls: DataFrame) -> DataFrame:
    """Forward-fill each measure as a (``value``, ``day``) struct over a mall's reporting days."""
    daily_df = (
        with_visit_date(drop_null_rows(fact_malls, "mall_id").distinct())
        .groupBy("mall_id", F.col("visit_date").alias("day"))
        .agg(*(F.avg(column).alias(name) for name, column in _MALL_MEASURES.items()))
    )
    window = Window.partitionBy("mall_id").orderBy("day")
    last_non_null_sql = "last(IF({0} IS NULL, NULL, struct({0} AS value, day)), true)"
    filled_cols = {
        name: F.expr(last_non_null_sql.format(name)).over(window)
        for name in _MALL_MEASURES
    }
    return daily_df.withColumns(filled_cols)
