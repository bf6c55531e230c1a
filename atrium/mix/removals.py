"""Estimated impact of removing a tenant on the mall and its other stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.graph.edges import (
    join_node_attributes,
    symmetrize_edges,
    node_degrees,
)
from atrium.operators.relational import drop_null_rows
from atrium.sources.workspace import materialize


def tenant_removal_impact(stores: DataFrame, edges: DataFrame) -> DataFrame:
    """Estimate how removing each store alone changes its own and its neighbours' visits and sales.

    A co-visit neighbour with the same ``bl2_label`` is a substitute: it gains the removed store's
    visits and sales in proportion to its share of that store's co-visits. Any other neighbour is a
    complement: it loses a fraction of its own visits and sales, equal to the pair's co-visits
    divided by its visits and capped at 1.
    """
    edges = materialize(edges)
    store_metrics = drop_null_rows(stores, "mall_id").selectExpr(
        "store_code AS node",
        "mall_id",
        "bl2_label",
        "struct(visits, cur_code, sales_r12m) AS trade",
    )
    nodes = materialize(
        store_metrics.join(node_degrees(edges, []).drop("degree"), "node", "left")
    )
    removed_stores = nodes.selectExpr(
        "mall_id", "node", "node", "'removed'", "trade", "-1D"
    )
    loss_factor_sql = (
        "IF(dst_trade.visits > 0, -least(weight / dst_trade.visits, 1), NULL)"
    )
    neighbours = (
        symmetrize_edges(join_node_attributes(edges, nodes.drop("mall_id")))
        .withColumn("alike", F.expr("src_bl2_label = dst_bl2_label"))
        .selectExpr(
            *("mall_id", "src AS removed_store", "dst AS store_code"),
            "IF(alike, 'substitute', 'complement') AS role",
            "IF(alike, src_trade, dst_trade) AS trade",
            f"IF(alike, weight / src_strength, {loss_factor_sql}) AS factor",
        )
    )
    return neighbours.union(removed_stores).selectExpr(
        *("mall_id", "removed_store", "store_code", "role"),
        "factor * trade.visits AS visits_change",
        "trade.cur_code",
        "factor * trade.sales_r12m AS sales_change",
    )


def net_removal_impact(impact: DataFrame) -> DataFrame:
    """Aggregate each removal's mall-wide ``net_change`` in visits, and in sales per currency."""
    unpivot_sql = (
        "stack(2, 'visits', NULL, visits_change, 'sales', cur_code, sales_change)"
    )
    return (
        impact.selectExpr(
            "mall_id", "removed_store", f"{unpivot_sql} AS (measure, cur_code, change)"
        )
        .groupBy("mall_id", "removed_store", "measure", "cur_code")
        .agg(F.sum("change").alias("net_change"))
        .where("measure = 'visits' OR net_change IS NOT NULL")
    )
