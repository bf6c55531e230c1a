"""Category affinity and cannibalization metrics based on co-visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import sum_if
from atrium.operators.graph.edges import symmetrize_edges
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import materialize

AFFINITY_LEVELS = ("bl2_label", "bl3_label")


def category_affinity(
    edges: DataFrame, levels: Sequence[str] = AFFINITY_LEVELS
) -> DataFrame:
    """Return the symmetric category co-visit matrix in long format, aggregated across malls.

    ``lift`` is the ratio of a pair's observed visits to those expected from the two categories'
    totals under independence. ``edges`` must include the ``levels`` attributes.
    """
    stack_args = ", ".join(f"'{level}', src_{level}, dst_{level}" for level in levels)
    pair_keys = ["category_level", "category_a", "category_b"]
    category_pairs = symmetrize_edges(edges).select(
        "weight", F.expr(f"stack({len(levels)}, {stack_args})").alias(*pair_keys)
    )
    matrix = materialize(
        drop_null_rows(category_pairs, *pair_keys)
        .groupBy(pair_keys)
        .agg(F.sum("weight").alias("visits"))
    )

    def with_total(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        # Use exact decimal products so rounding cannot misclassify a lift of exactly 1.
        total = F.sum("visits").cast("decimal(19, 0)").alias(output_col)
        return lookup_join(df, matrix.groupBy(keys).agg(total), keys)

    return (
        matrix.transform(with_total, ["category_level"], "total")
        .transform(with_total, ["category_level", "category_a"], "total_a")
        .transform(with_total, ["category_level", "category_b"], "total_b")
        .selectExpr(
            *matrix.columns,
            "visits * total AS observed",
            "total_a * total_b AS expected",
        )
        .selectExpr(
            *matrix.columns,
            "double(observed) / double(expected) AS lift",
            """CASE WHEN observed > expected THEN 'complementary'
                    WHEN observed < expected THEN 'competing'
                    ELSE 'neutral' END AS relation""",
        )
    )


def cannibalization_risk(edges: DataFrame, level: str = "bl3_label") -> DataFrame:
    """Compute the share of each store's co-visits with other retailers in the same category.

    ``edges`` must include the ``level`` and ``retailer_code`` attributes.
    """
    is_competitor = F.expr(
        f"src_{level} = dst_{level} AND src_retailer_code <> dst_retailer_code"
    )
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("store_code"), "mall_id")
        .agg(
            F.count_if(is_competitor).alias("n_rivals"),
            sum_if(is_competitor, "weight").alias("rival_visits"),
            F.sum("weight").alias("total_visits"),
        )
        .withColumn("risk", F.expr("rival_visits / total_visits"))
    )
