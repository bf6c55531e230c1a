"""Recommendations for tenants to add or replace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import RANKING_DECIMALS, round_for_ranking
from atrium.operators.graph.edges import node_degrees
from atrium.operators.ordering import with_positions, quantiles, top_k
from atrium.operators.relational import (
    distinct_keys,
    drop_null_rows,
    expand_range,
    lookup_join,
    union_all,
)
from atrium.sources.workspace import materialize
from atrium.stores.benchmarks import store_score

# Default sustainability factor for retailers with no rated stores.
UNRATED_FACTOR = 0.5

# Factors in [0, 1] are bucketed so that near-equal values can be matched with an equi-join.
_SRI_FACTOR_BUCKETS = 100_000


def recommend_replacements(
    stores: DataFrame, edges: DataFrame, k: int = 5
) -> DataFrame:
    """Return each mall's ``k`` lowest-scoring satellite stores with below-median co-visits.

    Removing such a store has a low direct cost and little impact on other stores' traffic.
    """
    strengths = node_degrees(edges, []).selectExpr("node AS store_code", "strength")
    tenants = materialize(
        store_score(stores, carried=["is_anchor"])
        .join(strengths, "store_code", "left")
        .fillna({"strength": 0})
    )
    medians = quantiles(tenants, ["mall_id"], "strength", {"mall_median": 0.5})
    candidates = lookup_join(tenants, medians, ["mall_id"]).where(
        "NOT is_anchor AND score IS NOT NULL AND strength < mall_median"
    )
    return top_k(
        candidates, ["mall_id"], [round_for_ranking("score"), "store_code"], k
    ).select("mall_id", "rank_no", "store_code", "score", "strength", "mall_median")


def recommend_additions(
    stores: DataFrame, affinity: DataFrame, k: int = 5
) -> DataFrame:
    """Return, for each mall, the ``k`` highest-scoring retailers that have no store there.

    A retailer's ``score`` is its category's area-weighted lift with the mall's tenants, multiplied
    by its mean rating / 100. ``affinity`` is the ``category_affinity`` matrix.

    This avoids a cross join of malls and retailers. Within a category the ranking is the same for
    every mall, so the best absent retailers are near the top of that category's list. Scoring only
    those ranges gives exactly the same result as scoring every retailer.
    """
    stores = materialize(
        stores.select("mall_id", "retailer_code", "bl2_label", "gla", "sri_score")
    )
    tenants = drop_null_rows(stores, "mall_id", "bl2_label").where("gla > 0")
    mall_affinities = materialize(_compute_category_affinity(tenants, affinity))

    # Build one list per category, sorted by descending factor, plus a null-keyed list of all
    # retailers sorted by code, which is the tie-break order for retailers that score 0.
    retailers = materialize(_get_retailer_attributes(stores))
    entries = retailers.withColumn("list", F.expr("explode(array(bl2_label, NULL))"))
    factor_order = F.expr("IF(list IS NULL, 0, sri_factor)").desc()
    ranked_lists = materialize(
        with_positions(entries, ["list"], [factor_order, "retailer_code"])
    )

    queries = mall_affinities.withColumnRenamed("bl2_label", "list").unionByName(
        tenants.select("mall_id").distinct(), allowMissingColumns=True
    )
    top_ranges = materialize(
        get_candidate_ranges(
            queries.withColumn("n_wanted", F.lit(k)), ranked_lists, stores
        )
    )
    ranges = union_all(
        df.select("mall_id", "list", "start", "length")
        for df in (top_ranges, _find_tied_ranges(top_ranges, ranked_lists))
    )
    candidates = (
        find_absent_retailers(ranges, ranked_lists, stores)
        .select("mall_id", "retailer_code", "bl2_label", "sri_factor")
        .distinct()
    )
    scored = (
        lookup_join(candidates, mall_affinities, ["mall_id", "bl2_label"])
        .fillna({"affinity": 0.0})
        .withColumn("score", F.expr("affinity * sri_factor"))
    )
    return top_k(
        scored, ["mall_id"], [round_for_ranking("score").desc(), "retailer_code"], k
    ).select(
        "mall_id",
        "rank_no",
        "retailer_code",
        "bl2_label",
        "affinity",
        "sri_factor",
        "score",
    )


def get_candidate_ranges(
    queries: DataFrame, ranked_lists: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return, per queried mall and ``list``, the range containing its top absent retailers.

    ``ranked_lists`` assigns retailers a ``position`` in a ``list``. Each range has ``start`` 0, and
    its ``length`` is ``n_wanted`` plus the number of that list's retailers already in the mall.
    """
    existing_retailers = lookup_join(
        _get_mall_retailer_pairs(stores),
        ranked_lists.select("retailer_code", "list"),
        ["retailer_code"],
        "inner",
    )
    existing_counts = existing_retailers.groupBy("mall_id", "list").agg(
        F.count("*").alias("n_taken")
    )
    return lookup_join(
        queries, existing_counts, ["mall_id", "list"], match_nulls=True
    ).withColumns(
        {"start": F.lit(0), "length": F.expr("n_wanted + coalesce(n_taken, 0)")}
    )


def find_absent_retailers(
    ranges: DataFrame, ranked_lists: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the ``ranked_lists`` entries in each mall's ranges that have no store in that mall."""
    list_sizes = ranked_lists.where("position = 0").select("list", "group_size")
    ranges_with_sizes = lookup_join(
        ranges, list_sizes, ["list"], "inner", match_nulls=True
    )
    length = F.expr("least(length, group_size - start)")
    positions = expand_range(
        ranges_with_sizes, F.col("start"), length, "position"
    ).drop("group_size")
    entries = lookup_join(
        positions, ranked_lists, ["list", "position"], "inner", match_nulls=True
    )
    return entries.join(
        _get_mall_retailer_pairs(stores), ["mall_id", "retailer_code"], "left_anti"
    )


def _get_mall_retailer_pairs(stores: DataFrame) -> DataFrame:
    return distinct_keys(stores, "mall_id", "retailer_code")


def _get_retailer_attributes(stores: DataFrame) -> DataFrame:
    """Return each retailer's most frequent category (smallest on ties) and its ``sri_factor``."""
    return (
        drop_null_rows(stores, "retailer_code")
        .groupBy("retailer_code")
        .agg(
            F.mode("bl2_label", deterministic=True).alias("bl2_label"),
            F.coalesce(F.avg("sri_score") / 100, F.lit(UNRATED_FACTOR)).alias(
                "sri_factor"
            ),
        )
        .where("bl2_label IS NOT NULL")
    )


def _compute_category_affinity(tenants: DataFrame, affinity: DataFrame) -> DataFrame:
    """Compute each category's area-weighted mean lift with a mall's tenants, where any exists."""
    areas = tenants.groupBy("mall_id", F.col("bl2_label").alias("category_a")).agg(
        F.sum("gla").alias("gla")
    )
    totals = areas.groupBy("mall_id").agg(F.sum("gla").alias("total_gla"))
    lifts = affinity.where("category_level = 'bl2_label'")
    return (
        lookup_join(areas, lifts, ["category_a"], "inner")
        .groupBy("mall_id", F.col("category_b").alias("bl2_label"))
        .agg(F.expr("sum(gla * lift) AS pull"))
        .join(totals, "mall_id")
        .selectExpr("mall_id", "bl2_label", "pull / total_gla AS affinity")
    )


def _find_tied_ranges(top_ranges: DataFrame, ranked_lists: DataFrame) -> DataFrame:
    """Find later ranges with a slightly lower factor that tie with a top range's last entry.

    Scores are rounded before ranking, so a retailer outside the top range can still win the
    tie-break with a smaller retailer code.
    """
    tiers = (
        ranked_lists.groupBy("list", F.col("sri_factor").alias("tier_factor"))
        .agg(F.min("position").alias("start"))
        .withColumn("cell", F.floor(F.col("tier_factor") * _SRI_FACTOR_BUCKETS))
    )
    last_entries = lookup_join(
        top_ranges.drop("start").withColumn("position", F.expr("length - 1")),
        ranked_lists.select("list", "position", "sri_factor"),
        ["list", "position"],
        "inner",
    )
    min_factor = F.expr(
        f"greatest(sri_factor - try_divide(2e-{RANKING_DECIMALS}, affinity), 0)"
    )
    max_factor = F.col("sri_factor")
    buckets = F.sequence(
        F.floor(min_factor * _SRI_FACTOR_BUCKETS),
        F.floor(max_factor * _SRI_FACTOR_BUCKETS),
    )
    bucketed_entries = last_entries.withColumn("cell", F.explode(buckets))
    scores = [
        round_for_ranking(F.col("affinity") * F.col(name))
        for name in ("tier_factor", "sri_factor")
    ]
    return lookup_join(bucketed_entries, tiers, ["list", "cell"], "inner").where(
        (F.col("start") >= F.col("length")) & (scores[0] == scores[1])
    )
