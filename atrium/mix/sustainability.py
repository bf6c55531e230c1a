"""Prioritization of tenant sustainability improvements within each mall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import round_for_ranking
from atrium.mix.rules import strictest_limits
from atrium.operators.ordering import quantiles, with_running_totals
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import materialize


def sustainability_path(stores: DataFrame, mix_rules: DataFrame) -> DataFrame:
    """Return steps that raise below-median stores to their category median, largest gain first.

    The gain is GLA times the rating increase. Each step reports the mall's running area-weighted
    rating and whether it meets the mall's strictest ``min_sri`` rule, if there is one.
    """
    rated_stores = drop_null_rows(stores, "mall_id", "sri_score").where("gla > 0")
    rated_stores = materialize(
        rated_stores.select("mall_id", "store_code", "bl1_label", "gla", "sri_score")
    )
    medians = quantiles(
        drop_null_rows(rated_stores, "bl1_label"),
        ["bl1_label"],
        "sri_score",
        {"target_sri": 0.5},
    )
    below_median = (
        lookup_join(rated_stores, medians, ["bl1_label"], "inner")
        .selectExpr(
            "*",
            "gla * (target_sri - sri_score) AS rise",
            "round(rise, 6) AS gain",
            "1 AS steps",
        )
        .where("gain > 0")
    )
    mall_totals = (
        rated_stores.groupBy("mall_id")
        .agg(F.expr("sum(gla * sri_score) AS mass"), F.expr("sum(gla) AS area"))
        .join(strictest_limits(mix_rules, ["mall_id"], "min_sri"), "mall_id", "left")
    )
    steps = with_running_totals(
        below_median, ["mall_id"], [F.desc("gain"), "store_code"], ["steps", "rise"]
    )
    projected_sri = F.expr("(mass + (rise_before + rise)) / area")
    return lookup_join(steps, mall_totals, ["mall_id"]).select(
        "mall_id",
        F.expr("int(steps_before + 1) AS step_no"),
        *("store_code", "sri_score", "target_sri"),
        projected_sri.alias("mall_sri"),
        F.col("min_sri").alias("mall_goal"),
        (round_for_ranking(projected_sri) >= F.col("min_sri")).alias("goal_met"),
    )
