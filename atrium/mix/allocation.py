"""Allocation of a mall's gross leasable area (GLA) across categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions.measures import paired_sum
from atrium.operators.ordering import with_positions
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import materialize

PROFILE_LEVELS = ("bl1_label", "bl2_label")

_CATEGORY_KEYS = ("category_level", "category")


def category_mix_gap(
    stores: DataFrame, level: str = "bl1_label", top_fraction: float = 0.25
) -> DataFrame:
    """Compare each category's share of a mall's GLA with its mean share in the top malls.

    Malls are grouped by their most frequent currency. The top malls are the ``top_fraction`` of
    each group by sales per square metre. A positive ``gap`` means the category is under-allocated.
    """
    category_totals = _cells(stores, level)
    densities = materialize(_compute_sales_densities(category_totals))
    malls = with_positions(densities, ["cur_code"], [F.desc("density"), "mall_id"])
    malls = malls.withColumn("n_leaders", F.ceil(F.col("group_size") * top_fraction))

    # Aggregate first so the window runs over one row per category, not per store.
    areas = category_totals.groupBy("mall_id", level).agg(F.sum("gla").alias("gla"))
    share = F.col("gla") / F.sum("gla").over(Window.partitionBy("mall_id"))
    shares = areas.withColumn("gla_share", share).join(malls, "mall_id")
    targets = (
        shares.where("position < n_leaders")
        .groupBy("cur_code", level)
        .agg(F.expr("sum(gla_share) / max(n_leaders) AS target_share"))
    )
    join_keys = ["mall_id", level, "cur_code"]
    return (
        lookup_join(malls.select("mall_id", "cur_code"), targets, ["cur_code"], "inner")
        .join(shares.select(*join_keys, "gla_share"), join_keys, "full")
        .fillna(0.0)
        .selectExpr(
            *join_keys, "gla_share", "target_share", "target_share - gla_share AS gap"
        )
    )


def compute_segment_targets(
    stores: DataFrame, segments: DataFrame, top_fraction: float = 0.25
) -> tuple[DataFrame, DataFrame]:
    """Return the ``target_share`` per segment and category, and each mall's current areas.

    The target is the mean GLA share across the segment's top malls: the ``top_fraction`` by sales
    per square metre within each currency.
    """
    category_totals = _cells(stores, *PROFILE_LEVELS)
    segments = materialize(segments.select("mall_id", "segment"))
    ranked = with_positions(
        materialize(
            _compute_sales_densities(category_totals).join(segments, "mall_id")
        ),
        ["segment", "cur_code"],
        [F.desc("density"), "mall_id"],
    )
    top_malls = ranked.where(
        F.col("position") < F.ceil(F.col("group_size") * top_fraction)
    )

    # Aggregate first so the window runs over one row per category, not per store.
    categorized_gla = F.expr("sum(IF(category IS NULL, 0, gla))")
    areas = (
        category_totals.unpivot(
            ["mall_id", "gla"], list(PROFILE_LEVELS), *_CATEGORY_KEYS
        )
        .groupBy("mall_id", *_CATEGORY_KEYS)
        .agg(F.sum("gla").alias("gla"))
        .withColumn(
            "area",
            categorized_gla.over(Window.partitionBy("mall_id", "category_level")),
        )
        .join(segments, "mall_id")
    )
    targets = (
        drop_null_rows(areas, "category")
        .join(top_malls, "mall_id", "left_semi")
        .groupBy("segment", *_CATEGORY_KEYS)
        .agg(F.expr("sum(gla / area) AS shares"))
        .join(
            top_malls.groupBy("segment").agg(F.count("*").alias("n_leaders")), "segment"
        )
        .selectExpr(
            "segment",
            *_CATEGORY_KEYS,
            "n_leaders",
            "shares / n_leaders AS target_share",
        )
    )
    return targets, areas


def compute_gla_changes(areas: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the ``gla_change`` per mall and category needed to reach the segment's target."""
    segments_with_targets = targets.select("segment", "n_leaders").distinct()
    level_totals = areas.groupBy("mall_id", "category_level", "segment").agg(
        F.max("area").alias("area")
    )
    target_shares = lookup_join(
        level_totals, targets.drop("n_leaders"), ["segment", "category_level"], "inner"
    )
    current_shares = drop_null_rows(areas, "category").withColumn(
        "gla_share", F.expr("gla / area")
    )
    agg_exprs = (
        F.zeroifnull(F.max(name)).alias(name)
        for name in ("area", "gla_share", "target_share")
    )
    merged = (
        target_shares.unionByName(current_shares, True)
        .groupBy("mall_id", *_CATEGORY_KEYS, "segment")
        .agg(*agg_exprs)
    )
    return lookup_join(merged, segments_with_targets, ["segment"], "inner").selectExpr(
        *(
            "mall_id",
            *_CATEGORY_KEYS,
            "segment",
            "n_leaders",
            "gla_share",
            "target_share",
        ),
        "area * (target_share - gla_share) AS gla_change",
    )


def optimize_gla_allocation(
    stores: DataFrame, level: str = "bl1_label", max_change: float = 0.2
) -> DataFrame:
    """Reallocate GLA across a mall's categories to maximize sales at current sales densities.

    Per mall and currency, total GLA is fixed and no category changes by more than the fraction
    ``max_change``. This linear program is a fractional knapsack: shrink every category to its
    lower bound, then allocate the freed area greedily in descending order of sales density.
    """
    if not 0 <= max_change <= 1:
        raise ValueError("max_change must lie between 0 and 1")
    categories = (
        drop_null_rows(_filter_leased_stores(stores, level), "cur_code", "sales_r12m")
        .groupBy("mall_id", "cur_code", level)
        .agg(
            F.sum("gla").alias("gla"),
            F.expr("sum(sales_r12m) / sum(gla) AS sales_per_sqm"),
        )
    )
    # The input is pre-aggregated, so the windows run over one row per category, not per store.
    mall_currency_window = Window.partitionBy("mall_id", "cur_code")
    density_window = mall_currency_window.orderBy(F.desc("sales_per_sqm"), level)
    gla = F.col("gla")
    preceding_gla = F.sum("gla").over(density_window) - gla
    remaining_budget = F.sum("gla").over(mall_currency_window) - 2 * preceding_gla
    gla_change = max_change * (
        F.least(F.greatest(remaining_budget, F.lit(0.0)), 2 * gla) - gla
    )
    best_sales = F.expr("sum(planned_gla * sales_per_sqm)").over(mall_currency_window)
    return categories.withColumn("planned_gla", gla + gla_change).withColumn(
        "best_sales", best_sales
    )


def _filter_leased_stores(stores: DataFrame, level: str) -> DataFrame:
    return drop_null_rows(stores, "mall_id", level).where("gla > 0")


def _cells(stores: DataFrame, level: str, *sublevels: str) -> DataFrame:
    """Materialize totals by mall, currency and category for stores with a non-null ``level``."""
    return materialize(
        _filter_leased_stores(stores, level)
        .groupBy("mall_id", "cur_code", level, *sublevels)
        .agg(
            F.count("*").alias("n_stores"),
            F.sum("gla").alias("gla"),
            F.sum("sales_r12m").alias("sales"),
            paired_sum("gla", "sales_r12m").alias("trading_gla"),
        )
    )


def _compute_sales_densities(category_totals: DataFrame) -> DataFrame:
    """Return each mall's sales ``density`` in its most frequent currency, dropping nulls."""
    return (
        drop_null_rows(category_totals, "cur_code")
        .groupBy("mall_id", "cur_code")
        .agg(
            F.expr("sum(n_stores) AS n"),
            F.expr("sum(sales) / sum(trading_gla) AS density"),
        )
        .groupBy("mall_id")
        .agg(F.expr("min(struct(-n, cur_code, density)) AS main"))
        .select("mall_id", "main.cur_code", "main.density")
        .where("density IS NOT NULL")
    )
