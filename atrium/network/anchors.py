"""Co-visit metrics relating anchor stores to satellite (non-anchor) stores.

Functions expect edges from ``build_mall_edges`` with the ``is_anchor`` attribute. The metrics
measure association, not causation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import sum_if
from atrium.operators.graph.components import connected_components
from atrium.operators.graph.edges import symmetrize_edges
from atrium.operators.ordering import quantiles
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import materialize


def summarize_anchor_edges(edges: DataFrame) -> DataFrame:
    """Aggregate the neighbours and co-visits of each non-isolated store by anchor status."""
    dst_is_anchor = F.col("dst_is_anchor")
    return (
        symmetrize_edges(edges)
        .withColumnsRenamed({"src": "store_code", "src_is_anchor": "is_anchor"})
        .groupBy("store_code", "mall_id", "is_anchor")
        .agg(
            F.count("*").alias("degree"),
            F.count_if(~dst_is_anchor).alias("n_satellites"),
            sum_if(~dst_is_anchor, "weight").alias("satellite_visits"),
            F.sum("weight").alias("total_visits"),
            (sum_if(dst_is_anchor, "weight") / F.sum("weight")).alias("anchor_share"),
        )
    )


def anchor_spillover(edges: DataFrame, stores: DataFrame) -> DataFrame:
    """Count each anchor's satellite neighbours and compute their share of its co-visits."""
    count_cols = ["n_satellites", "satellite_visits", "total_visits"]
    anchor_stats = (
        summarize_anchor_edges(edges)
        .where("is_anchor")
        .select("store_code", *count_cols)
    )
    return (
        stores.where("is_anchor AND mall_id IS NOT NULL")
        .select("store_code", "mall_id", "gla")
        .join(anchor_stats, "store_code", "left")
        .fillna(0, count_cols)
        .withColumn("spillover_share", F.try_divide("satellite_visits", "total_visits"))
    )


def anchor_halo(edges: DataFrame, capture_rates: DataFrame) -> DataFrame:
    """Compute the difference in mean capture rate between exposed and other satellites per mall.

    A satellite is exposed if its share of co-visits with anchors exceeds the median for the
    mall's satellites.
    """
    satellites = materialize(
        summarize_anchor_edges(edges)
        .where("NOT is_anchor")
        .join(drop_null_rows(capture_rates, "capture_rate"), "store_code")
        .select("mall_id", "anchor_share", "capture_rate")
    )
    medians = quantiles(satellites, ["mall_id"], "anchor_share", {"median_share": 0.5})
    return (
        lookup_join(satellites, medians, ["mall_id"])
        .withColumn("exposed", F.expr("anchor_share > median_share"))
        .groupBy("mall_id")
        .agg(
            F.expr("count_if(exposed) AS n_exposed"),
            F.expr("count_if(NOT exposed) AS n_other"),
            F.expr("avg(capture_rate) FILTER (WHERE exposed) AS exposed_capture"),
            F.expr("avg(capture_rate) FILTER (WHERE NOT exposed) AS other_capture"),
        )
        .withColumn("halo", F.expr("exposed_capture - other_capture"))
    )


def anchor_removal_impact(edges: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each mall's co-visit loss and network fragmentation if all anchors were removed.

    An isolated store counts as its own connected component.
    """
    edges = edges.withColumn("lost", F.expr("src_is_anchor OR dst_is_anchor"))
    store_counts = (
        drop_null_rows(stores, "mall_id")
        .groupBy("mall_id")
        .agg(
            F.expr("count_if(is_anchor) AS n_anchors"),
            F.expr("count_if(NOT is_anchor) AS rest"),
        )
    )
    losses = (
        symmetrize_edges(edges)
        .groupBy("mall_id")
        .agg(
            F.expr("sum(IF(lost, weight, 0)) / sum(weight) AS lost_share"),
            F.expr("count(DISTINCT IF(src_is_anchor, NULL, src)) AS linked_satellites"),
        )
    )
    component_stats = _compute_removal_components(edges)
    return (
        store_counts.join(losses, "mall_id", "left")
        .join(component_stats, "mall_id", "left")
        .fillna(0, ["linked_satellites", *component_stats.columns])
        .selectExpr(
            "mall_id",
            "n_anchors",
            "lost_share",
            "n_anchors + rest - linked_before + components_before AS groups_before",
            "rest - linked_after + components_after AS groups_after",
            "greatest(largest_component, least(rest, 1)) AS largest_after",
            "linked_satellites - linked_after AS n_stranded",
        )
    )


def _compute_removal_components(edges: DataFrame) -> DataFrame:
    """Summarize connected components before and after removing the ``lost`` edges.

    Both phases are computed in a single run. Isolated stores are excluded.
    """
    phase = F.expr("explode(IF(lost, array('before'), array('before', 'after')))")
    components = connected_components(
        edges.withColumn("phase", phase), ["mall_id", "phase"]
    )
    return (
        components.groupBy("mall_id", "phase", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("mall_id")
        .agg(
            F.expr("count_if(phase = 'before') AS components_before"),
            F.expr("count_if(phase = 'after') AS components_after"),
            F.expr("sum(size) FILTER (WHERE phase = 'before') AS linked_before"),
            F.expr("sum(size) FILTER (WHERE phase = 'after') AS linked_after"),
            F.expr("max(size) FILTER (WHERE phase = 'after') AS largest_component"),
        )
    )
