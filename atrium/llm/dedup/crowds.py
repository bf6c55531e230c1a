"""Resolve dense clusters of near-duplicates without pairwise comparisons.

Each trie node shared by many shingle sets gets a pivot: the shingles found in the majority of a
small sample of those sets. Each set is compared with its pivot, and exact bounds then resolve
pairs in bulk. Two sets are linked if their Jaccard similarity meets the threshold.

- By the triangle inequality, any two sets within half the maximum Jaccard distance of the pivot are
  linked. Their links are counted without being enumerated.
- If only connected components are needed, a link to the hub (the set nearest the pivot) is enough.
- A shingle unique to one member cannot be in any intersection. A set with too many unique shingles
  is isolated: it is linked to no other member.

Sampling affects only the pivot. Sets that no bound resolves fall back to pairwise comparison.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.llm.tasks import join_lookup
from atrium.operators.ordering import top_k
from atrium.operators.relational import lookup_join, with_column_no_pushdown
from atrium.sources.workspace import materialize, short_lived_tables

# Minimum sets per trie node for a dense cluster, and the number sampled to compute its pivot.
MIN_CROWD = 48
_PIVOT_SAMPLE_SIZE = 21


def resolve_dense_clusters(
    leaves: DataFrame, shingles_df: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return each ``node`` that can skip pairwise comparison within its dense cluster.

    ``crowd`` is the cluster ID, which is the cluster's minimum node. The ``linked`` members form one
    connected component, and the others have no links within the cluster. With ``count_links``,
    every pair of linked members is linked directly.

    ``leaves`` holds the shortest ``prefix`` at which sets can be paired in each trie. Each set is
    compared with the pivot of its most populated prefix. Prefixes from the same group of
    near-duplicates yield the same pivot, so their sets end up in one cluster.
    """
    with short_lived_tables(leaves.sparkSession) as checkpoint:
        dense_prefixes_df = checkpoint(
            leaves.groupBy("prefix").count().where(F.col("count") >= MIN_CROWD)
        )
        if dense_prefixes_df.isEmpty():
            return empty_dense_clusters(leaves)
        dense_leaves_df = lookup_join(leaves, dense_prefixes_df, ["prefix"], "inner")
        densest_prefix = F.expr("max(struct(count, prefix)).prefix AS prefix")
        assignments_df = checkpoint(dense_leaves_df.groupBy("node").agg(densest_prefix))
        candidates_df = lookup_join(
            leaves, assignments_df.select("prefix").distinct(), ["prefix"], "left_semi"
        )
        sample_df = top_k(
            candidates_df,
            ["prefix"],
            [F.xxhash64("node", "prefix")],
            _PIVOT_SAMPLE_SIZE,
        )
        pivots_df = checkpoint(
            _compute_pivots(
                _join_shingles(checkpoint(sample_df), "prefix", shingles_df)
            )
        )

        assigned_sets_df = _join_shingles(assignments_df, "prefix", shingles_df)
        with_pivots_df = lookup_join(assigned_sets_df, pivots_df, ["prefix"], "inner")
        members_df = checkpoint(_add_pivot_overlap(with_pivots_df))
        if count_links:
            linked_df = members_df.where(
                _reaches("common", "either", (1 + threshold) / 2)
            )
        else:
            hub_overlap_df = _compare_to_hubs(
                members_df, checkpoint(_select_hubs(members_df)), shingles_df
            )
            linked_df = hub_overlap_df.where(_reaches("common", "either", threshold))
        isolated_df = _find_isolated_members(
            checkpoint(_with_max_partner_size(members_df, threshold))
        )
        flagged_df = linked_df.selectExpr("node", "name", "true AS linked").unionByName(
            isolated_df.selectExpr("node", "name", "false AS linked")
        )
        # Deduplicate: a hub with no neighbours is flagged as both linked and isolated.
        resolved_df = checkpoint(
            flagged_df.groupBy("node", "name").agg(F.max("linked").alias("linked"))
        )
        cluster_ids_df = resolved_df.groupBy("name").agg(F.min("node").alias("crowd"))
        return materialize(
            lookup_join(resolved_df, cluster_ids_df, ["name"]).drop("name")
        )


def empty_dense_clusters(sets_df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``resolve_dense_clusters``."""
    return sets_df.selectExpr("node", "true AS linked", "node AS crowd").limit(0)


def get_dense_cluster_links(clusters_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Summarise the links of each linked member, in the same schema as the tiled comparison.

    ``reached`` is the cluster's minimum linked node, and ``n_similar`` counts the documents of the
    other linked members.
    """
    members_df = clusters_df.where("linked").join(
        sets_df.select("node", "n_copies"), "node"
    )
    totals_df = members_df.groupBy("crowd").agg(
        F.sum("n_copies").alias("n_documents"), F.min("node").alias("reached")
    )
    with_totals_df = lookup_join(members_df, totals_df, ["crowd"]).where(
        "n_documents > n_copies"
    )
    return with_totals_df.selectExpr(
        "node", "reached", "n_documents - n_copies AS n_similar"
    )


def _join_shingles(
    sets_df: DataFrame, column: str, shingles_df: DataFrame
) -> DataFrame:
    """Join the shingles to a materialized ``sets_df`` on ``node``, keeping its ``column``."""
    return join_lookup(
        shingles_df, F.col("node"), sets_df.select("node", column), "inner"
    )


def _compute_pivots(sample_df: DataFrame) -> DataFrame:
    """Compute the majority-vote ``pivot`` of each ``prefix``, with the pivot's hash as ``name``."""
    return (
        sample_df.select("prefix", F.explode("shingles").alias("shingle"))
        .groupBy("prefix", "shingle")
        .count()
        .where(2 * F.col("count") > _PIVOT_SAMPLE_SIZE)
        .groupBy("prefix")
        .agg(F.sort_array(F.collect_list("shingle")).alias("pivot"))
        .withColumn("name", F.xxhash64("pivot"))
    )


def _add_pivot_overlap(df: DataFrame) -> DataFrame:
    """Compute each set's overlap with its pivot.

    ``extras`` holds the shingles not in the pivot, ``common`` is the intersection size and
    ``either`` is the union size.
    """
    return with_column_no_pushdown(
        df, "extras", F.array_except("shingles", "pivot")
    ).selectExpr(
        *("node", "name", "extras", "bigint(size(shingles)) AS n_shingles"),
        "bigint(size(shingles)) - size(extras) AS common",
        "bigint(size(pivot)) + size(extras) AS either",
    )


def _select_hubs(members_df: DataFrame) -> DataFrame:
    """Select the member of each cluster with the highest Jaccard similarity to the pivot."""
    return members_df.groupBy("name").agg(
        F.expr("max(struct(common / either, node)).node AS node")
    )


def _compare_to_hubs(
    members_df: DataFrame, hubs_df: DataFrame, shingles_df: DataFrame
) -> DataFrame:
    """Recompute each member's overlap, using its cluster's hub as the pivot."""
    pivots_df = _join_shingles(hubs_df, "name", shingles_df).selectExpr(
        "name", "shingles AS pivot"
    )
    return _add_pivot_overlap(
        lookup_join(
            _join_shingles(members_df, "name", shingles_df), pivots_df, ["name"]
        )
    )


def _with_max_partner_size(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each member's size and ``largest``, an upper bound on the size of its neighbours.

    The bound assumes the best case: a neighbour that has all of the member's non-unique shingles.
    """
    unique_counts_df = (
        members_df.select("name", "node", F.explode("extras").alias("shingle"))
        .groupBy("name", "shingle")
        .agg(F.count("*").alias("n_holders"), F.min("node").alias("node"))
        .where("n_holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    max_overlap = "(n_shingles - coalesce(n_private, 0))"
    max_size_sum = f"{max_overlap} * {threshold.numerator + threshold.denominator} DIV {threshold.numerator}"
    return members_df.join(unique_counts_df, "node", "left").selectExpr(
        "node", "name", "n_shingles", f"{max_size_sum} - n_shingles AS largest"
    )


def _find_isolated_members(members_df: DataFrame) -> DataFrame:
    """Return the members for which the size bounds, in either direction, rule out every link.

    Each cluster is summarised by its Pareto frontier, ``steps``: the sizes that allow a larger
    neighbour than any smaller size does. Its length is at most the longest document's word count.
    """
    preceding_window = "PARTITION BY name ORDER BY size ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    frontier_df = (
        members_df.groupBy("name", F.col("n_shingles").alias("size"))
        .agg(F.max("largest").alias("allows"))
        .withColumn("rises", F.expr(f"allows > max(allows) OVER ({preceding_window})"))
        .where("rises IS NOT FALSE")
        .groupBy("name")
        .agg(F.expr("collect_list(struct(size, allows)) AS steps"))
    )
    has_candidate = (
        "exists(steps, step -> step.size <= largest AND n_shingles <= step.allows)"
    )
    return lookup_join(members_df, frontier_df, ["name"]).where(f"NOT {has_candidate}")


def _reaches(numerator: str, denominator: str, min_ratio: Fraction) -> Column:
    return (
        F.expr(numerator) * min_ratio.denominator
        >= F.expr(denominator) * min_ratio.numerator
    )
