"""Job entry points for co-visit network analysis of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.network import affinity, anchors, covisits, groups
from atrium.sources.tables import load_tables, write_table
from atrium.sources.workspace import JobOutputs, materialize
from atrium.stores import kpis
from atrium.stores.master import get_store_attributes


def covisit_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every mall's co-visit graph as a symmetric edge table."""
    tables = load_tables(spark, data_dir)
    edges = covisits.covisit_edges(
        tables["cross_visits"], get_store_attributes(tables["dim_blocks"])
    )
    output_path = JobOutputs(spark, data_dir, out_dir).path(
        "processed", "covisit_edges.parquet"
    )
    return write_table(edges, output_path)


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify traffic hubs by counting the stores that each store shares customers with."""
    return covisits.degree_centrality(*_load_graph(spark, data_dir))


def betweenness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify bridge stores, which lie on the shortest co-visit paths between other stores."""
    edges, stores = _load_graph(spark, data_dir)
    return covisits.betweenness_centrality(materialize(edges), stores)


def betweenness_approx(
    spark: SparkSession, data_dir: str, error: float = 0.05
) -> DataFrame:
    """Estimate betweenness centrality, sampling shortest paths in very large malls."""
    edges, stores = _load_graph(spark, data_dir)
    return covisits.betweenness_approx(materialize(edges), stores, error)


def store_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of stores that share customers."""
    edges, stores = _load_graph(spark, data_dir)
    return covisits.detect_communities(materialize(edges), stores)


def community_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each mall's hierarchy of store communities, from fine to coarse."""
    edges, stores = _load_graph(spark, data_dir)
    return groups.community_hierarchy(materialize(edges), stores)


def dense_synergy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each mall's densely connected store groups (k-trusses) and each pair's truss number."""
    edges, _ = _load_graph(spark, data_dir)
    return groups.dense_synergy_groups(materialize(edges))


def hub_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stores by weighted PageRank in the co-visit graph, regardless of store size."""
    edges, _ = _load_graph(spark, data_dir)
    return covisits.hub_pagerank(materialize(edges))


def top_synergy_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each mall's top ``k`` store pairs by co-visit lift, which adjusts for popularity."""
    edges, _ = _load_graph(spark, data_dir)
    return covisits.top_synergy_pairs(materialize(edges), k)


def top_synergy_groups(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each mall's top ``k`` store triangles by minimum edge weight."""
    edges, _ = _load_graph(spark, data_dir)
    return covisits.top_synergy_groups(materialize(edges), k)


def anchor_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each anchor's co-visits that involve satellite stores."""
    return anchors.anchor_spillover(*_load_graph(spark, data_dir, "is_anchor"))


def anchor_halo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the capture rates of satellite stores with high and low anchor exposure."""
    edges, _ = _load_graph(spark, data_dir, "is_anchor")
    capture_rates = kpis.capture_rate(load_tables(spark, data_dir)["fact_stores"])
    return anchors.anchor_halo(edges, capture_rates)


def anchor_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of removing all anchors from each mall's network."""
    edges, stores = _load_graph(spark, data_dir, "is_anchor")
    return anchors.anchor_removal_impact(materialize(edges), stores)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected co-visits for each pair of categories."""
    edges, _ = _load_graph(spark, data_dir, *affinity.AFFINITY_LEVELS)
    return affinity.category_affinity(edges)


def cannibalization_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each store's co-visits that involve direct competitors."""
    edges, _ = _load_graph(spark, data_dir, "bl3_label", "retailer_code")
    return affinity.cannibalization_risk(edges)


def _load_graph(
    spark: SparkSession, data_dir: str, *attributes: str
) -> tuple[DataFrame, DataFrame]:
    """Load ``(edges, stores)`` from ``data_dir``, joining the store ``attributes`` to the edges."""
    tables = load_tables(spark, data_dir)
    stores = get_store_attributes(tables["dim_blocks"])
    return (
        covisits.build_mall_edges(tables["cross_visits"], stores, *attributes),
        stores,
    )
