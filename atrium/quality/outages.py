"""Attribution of gaps in store readings to store-level or mall-level counter outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import sum_if
from atrium.operators.intervals import interval_join
from atrium.operators.relational import (
    distinct_keys,
    drop_null_rows,
    lookup_join,
    union_with_label,
)
from atrium.series.daily import coverage_gaps, with_visit_date
from atrium.sources.workspace import materialize

_GAP_BOUNDS = ("gap_start", "gap_end")


def gap_causes(fact_stores: DataFrame, fact_malls: DataFrame) -> DataFrame:
    """Return each gap in a store's readings, with its days classified by the mall counter's status.

    ``mall_days`` overlap one of ``n_outages`` gaps in the mall's own readings. ``store_days`` are
    days on which the mall did report. ``unknown_days`` fall before the mall's first reading or
    after its last, or belong to a store with no mall. ``cause`` is the category shared by all days
    of the gap, or "mixed". Each store is assigned the minimum ``mall_id`` in its readings.

    Gap intervals are deduplicated per mall, so an outage shared by many stores is joined once.
    """
    store_malls_df = fact_stores.groupBy("store_code").agg(
        F.min("mall_id").alias("mall_id")
    )
    gaps_df = materialize(
        coverage_gaps(fact_stores, ["store_code"]).join(store_malls_df, "store_code")
    )
    mall_intervals_df = materialize(_build_mall_intervals(fact_malls))

    gap_intervals_df = distinct_keys(gaps_df, "mall_id", *_GAP_BOUNDS)
    overlap_days_sql = (
        "datediff(least(gap_end, last_day), greatest(gap_start, first_day)) + 1"
    )
    is_outage = F.col("span") == "outage"
    overlaps_df = (
        interval_join(
            gap_intervals_df,
            mall_intervals_df,
            ["mall_id"],
            _GAP_BOUNDS,
            ("first_day", "last_day"),
        )
        .withColumn("n_shared", F.expr(overlap_days_sql))
        .groupBy("mall_id", *_GAP_BOUNDS)
        .agg(
            sum_if(is_outage, "n_shared").alias("n_silent"),
            sum_if(~is_outage, "n_shared").alias("n_known"),
            F.count_if(is_outage).alias("n_outages"),
        )
    )
    cause_sql = """
        CASE n_days WHEN mall_days THEN 'mall' WHEN store_days THEN 'store'
                    WHEN unknown_days THEN 'unknown' ELSE 'mixed' END"""
    return (
        lookup_join(gaps_df, overlaps_df, ["mall_id", *_GAP_BOUNDS])
        .fillna(0, ["n_silent", "n_known", "n_outages"])
        .selectExpr(
            *("store_code", *_GAP_BOUNDS, "n_days", "mall_id"),
            "int(n_silent) AS mall_days",
            "int(n_known - n_silent) AS store_days",
            "int(n_days - n_known) AS unknown_days",
            "int(n_outages) AS n_outages",
        )
        .withColumn("cause", F.expr(cause_sql))
    )


def _build_mall_intervals(fact_malls: DataFrame) -> DataFrame:
    """Return each mall's "service" interval (first to last reading) and its "outage" intervals."""
    grouped_by_mall = with_visit_date(drop_null_rows(fact_malls, "mall_id")).groupBy(
        "mall_id"
    )
    service_df = grouped_by_mall.agg(
        F.min("visit_date").alias("first_day"), F.max("visit_date").alias("last_day")
    )
    outages_df = coverage_gaps(fact_malls, ["mall_id"]).selectExpr(
        "mall_id", "gap_start AS first_day", "gap_end AS last_day"
    )
    return union_with_label({"service": service_df, "outage": outages_df}, "span")
