"""Growth trends and seasonality in daily entries, by store and category.

Both metrics compare each store only with itself, so openings, closures and broken counters do not
appear as growth or seasonality. Window functions run on rows aggregated by period or category,
never on raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.dictionary import CATEGORY_LEVELS
from atrium.operators.relational import drop_null_rows
from atrium.series.daily import period_totals


def category_trends(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Compute like-for-like weekly growth per mall and mid-level category.

    Rows with a null ``mall_id`` aggregate all malls. A day is included only if entries are positive
    both on that day and exactly a week earlier. ``relative_growth`` is normalised by the mall's
    overall growth, and ``trend_index`` is its cumulative product over weeks.
    """
    date_window = Window.partitionBy("store_code").orderBy(F.unix_date("visit_date"))
    categories_df = drop_null_rows(stores_df, "mall_id", "bl2_label").select(
        "store_code", "mall_id", "bl2_label"
    )
    group_keys = ["bl2_label", "week_start"]
    weekly_df = (
        daily_df.where("people_in > 0")
        .withColumn("prior", F.max("people_in").over(date_window.rangeBetween(-7, -7)))
        .where("prior IS NOT NULL")
        .join(categories_df, "store_code")
        .withColumn("week_start", F.trunc("visit_date", "week"))
        .groupingSets([["mall_id", *group_keys], group_keys], "mall_id", *group_keys)
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("people_in").alias("visits"),
            F.sum("prior").alias("prior_visits"),
        )
    )
    week_window = Window.partitionBy("mall_id", "week_start")
    mall_growth = F.sum("visits").over(week_window) / F.sum("prior_visits").over(
        week_window
    )
    cumulative_window = Window.partitionBy("mall_id", "bl2_label").orderBy("week_start")
    return (
        weekly_df.withColumn("growth_factor", F.col("visits") / F.col("prior_visits"))
        .withColumn("relative_growth", F.col("growth_factor") / mall_growth)
        .withColumn("trend_index", F.product("relative_growth").over(cumulative_window))
    )


def tenant_traffic_patterns(daily_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Compute mean entries and ``seasonal_index`` by weekday and month per store and category.

    The index is the ratio of actual entries to those expected from the same stores' daily averages.
    """
    store_window = Window.partitionBy("store_code", "period_type")
    stack_args = ", ".join(f"'{level}', {level}" for level in CATEGORY_LEVELS)
    stack_sql = (
        f"stack({1 + len(CATEGORY_LEVELS)}, 'store', string(store_code), {stack_args})"
    )
    baseline_filter = "FILTER (WHERE baseline > 0)"
    return (
        period_totals(daily_df, "people_in", ["store_code"])
        .withColumn(
            "baseline",
            F.sum("total").over(store_window) / F.sum("n_days").over(store_window),
        )
        .join(stores_df.select("store_code", *CATEGORY_LEVELS), "store_code", "left")
        .selectExpr("*", f"{stack_sql} AS (group_level, member)")
        .where("member IS NOT NULL")
        .groupBy("group_level", "member", "period_type", "period_no")
        .agg(
            F.expr("sum(n_days) AS n_store_days"),
            F.expr("sum(double(total)) / sum(n_days) AS avg_people_in"),
            F.expr(
                f"sum(double(total)) {baseline_filter} / sum(n_days * baseline) {baseline_filter} AS seasonal_index"
            ),
        )
    )
