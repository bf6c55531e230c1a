"""Build each mall's co-visit graph and compute centrality, communities, top pairs and triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import round_for_ranking
from atrium.operators.graph.betweenness import betweenness, estimate_betweenness
from atrium.operators.graph.communities import label_propagation
from atrium.operators.graph.edges import (
    join_node_attributes,
    symmetrize_edges,
    node_degrees,
)
from atrium.operators.graph.pagerank import pagerank
from atrium.operators.graph.triangles import find_triangles_by_edge
from atrium.operators.ordering import top_k
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import materialize
from atrium.stores.master import deduplicate_visit_pairs

MALL_KEYS = ["mall_id"]


def build_mall_edges(
    cross_visits: DataFrame, stores: DataFrame, *attributes: str
) -> DataFrame:
    """Build deduplicated edges between known stores in the same mall, with ``src`` < ``dst``.

    Store ``attributes`` are joined to both endpoints as ``src_<name>`` and ``dst_<name>``.
    """
    nodes = drop_null_rows(stores, "mall_id").selectExpr(
        "store_code AS node", "mall_id", *attributes
    )
    return (
        join_node_attributes(deduplicate_visit_pairs(cross_visits), nodes)
        .where("src_mall_id = dst_mall_id")
        .withColumnRenamed("src_mall_id", "mall_id")
        .drop("dst_mall_id")
    )


def covisit_edges(cross_visits: DataFrame, stores: DataFrame) -> DataFrame:
    """Return a symmetric edge table with each edge from ``build_mall_edges`` in both directions."""
    return symmetrize_edges(build_mall_edges(cross_visits, stores)).select(
        "mall_id", "src", "dst", "weight"
    )


def degree_centrality(edges: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each store's degree, total co-visits and degree centrality within its mall."""
    store_counts = stores.groupBy("mall_id").agg(F.count("*").alias("n_stores"))
    degrees = _join_to_all_stores(node_degrees(edges, []), stores).fillna(0)
    return (
        lookup_join(degrees, store_counts, MALL_KEYS)
        .withColumn("centrality", F.expr("try_divide(degree, n_stores - 1)"))
        .drop("n_stores")
    )


def betweenness_centrality(edges: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the exact betweenness centrality of each store."""
    return _join_to_all_stores(betweenness(edges, MALL_KEYS), stores).fillna(0)


def betweenness_approx(
    edges: DataFrame, stores: DataFrame, error: float = 0.05
) -> DataFrame:
    """Estimate betweenness. The error scales with ``group_size``, the connected component size."""
    estimates = estimate_betweenness(edges, MALL_KEYS, error)
    return _join_to_all_stores(estimates, stores).fillna(
        {"group_size": 1, "betweenness": 0.0}
    )


def detect_communities(
    edges: DataFrame, stores: DataFrame, sweeps: int = 5
) -> DataFrame:
    """Return each store's ``community`` and its size. Isolated stores are singleton communities."""
    labels = _join_to_all_stores(label_propagation(edges, MALL_KEYS, sweeps), stores)
    assignments = materialize(
        labels.selectExpr(
            "store_code", "mall_id", "coalesce(label, store_code) AS community"
        )
    )
    community_sizes = assignments.groupBy("community").agg(
        F.count("*").alias("community_size")
    )
    return lookup_join(assignments, community_sizes, ["community"])


def hub_pagerank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank for non-isolated stores. Ranks sum to 1 within each mall."""
    return pagerank(edges, MALL_KEYS, damping).selectExpr(
        "node AS store_code", "mall_id", "pagerank"
    )


def top_synergy_pairs(edges: DataFrame, k: int = 10) -> DataFrame:
    """Return each mall's top ``k`` pairs by ``lift``, the ratio of actual to expected co-visits."""
    strengths = node_degrees(edges, []).drop("degree")
    mall_totals = edges.groupBy("mall_id").agg(
        F.expr("2 * double(sum(weight)) AS mall_strength")
    )
    pairs = lookup_join(
        join_node_attributes(edges, strengths), mall_totals, MALL_KEYS
    ).withColumn(
        "lift", F.expr("weight * mall_strength / (double(src_strength) * dst_strength)")
    )
    return top_k(
        pairs, MALL_KEYS, [round_for_ranking("lift").desc(), "src", "dst"], k
    ).selectExpr(
        "mall_id", "rank_no", "src AS store_a", "dst AS store_b", "weight", "lift"
    )


def top_synergy_groups(edges: DataFrame, k: int = 10) -> DataFrame:
    """Return each mall's top ``k`` triangles by minimum edge weight, with the count ``n_trios``.

    Each triangle is enumerated once, and each edge emits only its triangle count and local top ``k``.
    """
    sort_keys_sql = """
        transform(triangles, t -> struct(
            -array_min(t.weights) AS weakest,
            -(t.weights[0] + t.weights[1] + t.weights[2]) AS total,
            t.nodes AS nodes))"""
    edge_triangles = materialize(
        find_triangles_by_edge(edges, MALL_KEYS).selectExpr(
            "mall_id",
            "size(triangles) AS n",
            f"slice(sort_array({sort_keys_sql}), 1, {k}) AS best",
        )
    )
    top_triangles = top_k(
        edge_triangles.select("mall_id", F.inline("best")),
        MALL_KEYS,
        ["weakest", "total", "nodes"],
        k,
    )
    triangle_counts = edge_triangles.groupBy("mall_id").agg(F.sum("n").alias("n_trios"))
    store_exprs = (
        f"nodes[{index}] AS store_{letter}" for index, letter in enumerate("abc")
    )
    return top_triangles.join(triangle_counts, "mall_id").selectExpr(
        "mall_id",
        "rank_no",
        *store_exprs,
        "-weakest AS min_weight",
        "-total AS total_weight",
        "n_trios",
    )


def _join_to_all_stores(node_metrics: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join node metrics to every store with a ``mall_id``. Isolated stores get nulls."""
    store_metrics = node_metrics.drop("mall_id").withColumnRenamed("node", "store_code")
    mall_stores = drop_null_rows(stores, "mall_id").select("store_code", "mall_id")
    return mall_stores.join(store_metrics, "store_code", "left")
