"""Hierarchical communities and k-truss decomposition of each mall's co-visit graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.network.covisits import MALL_KEYS
from atrium.operators.graph.modularity import detect_hierarchical_communities
from atrium.operators.graph.truss import add_truss_groups, compute_truss_numbers
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import materialize


def community_hierarchy(edges: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each store's ``community`` at every hierarchy level, with the level's ``modularity``.

    Level 1 is the finest. An isolated store is a singleton community at every level, and a mall
    with no edges has a single level with null modularity.
    """
    hierarchy = materialize(
        detect_hierarchical_communities(edges, MALL_KEYS).withColumnRenamed(
            "node", "store_code"
        )
    )
    levels = hierarchy.select("mall_id", "level_no", "modularity").distinct()
    mall_stores = drop_null_rows(stores, "mall_id").select("store_code", "mall_id")
    return (
        lookup_join(mall_stores, levels, MALL_KEYS)
        .fillna({"level_no": 1})
        .join(
            hierarchy.drop("mall_id", "modularity"), ["store_code", "level_no"], "left"
        )
        .withColumn("community", F.coalesce("community", "store_code"))
        .select("store_code", "level_no", "mall_id", "community", "modularity")
    )


def dense_synergy_groups(edges: DataFrame) -> DataFrame:
    """Return each co-visited pair with its ``truss_no`` and the innermost truss containing it.

    In a k-truss, any two adjacent stores have at least k - 2 common neighbours.
    """
    return add_truss_groups(
        materialize(compute_truss_numbers(edges, MALL_KEYS)), MALL_KEYS
    ).selectExpr(
        *("mall_id", "src AS store_a", "dst AS store_b", "n_triangles", "truss_no"),
        *("group_id", "group_size", "group_weight"),
    )
