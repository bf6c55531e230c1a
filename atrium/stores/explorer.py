"""Per-store summaries and score breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atrium.operators import ordering
from atrium.operators.graph.edges import symmetrize_edges
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.stores.benchmarks import (
    MONEY_MEASURE,
    SCORE_MEASURES,
    measure_ranks,
    store_score,
)

# Display names for `SCORE_MEASURES`, in the same order.
MEASURE_NAMES = (
    "sales_per_sqm",
    "capture_rate",
    "dwell_minutes",
    "inverse_ocr",
    "sri_score",
)


def store_explorer(
    stores: DataFrame, dim_blocks: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return one row per store with its name, blocks, KPIs, score and co-visit partners.

    ``stores`` should be a materialized store table. ``block_ids`` is sorted in ascending order,
    and ``partners`` by shared customer count in descending order.
    """

    def to_comma_separated(ids: Column) -> Column:
        return F.concat_ws(",", ids.cast("array<string>"))

    blocks_df = (
        drop_null_rows(dim_blocks, "store_code")
        .groupBy("store_code")
        .agg(
            F.min("store_name").alias("store_name"),
            to_comma_separated(F.sort_array(F.collect_set("block_id"))).alias(
                "block_ids"
            ),
        )
    )
    partners_df = (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("store_code"))
        .agg(
            to_comma_separated(
                F.expr("sort_array(collect_list(struct(-weight, dst))).dst")
            ).alias("partners"),
            F.sum("weight").alias("strength"),
        )
    )
    return (
        stores.join(blocks_df, "store_code")
        .join(store_score(stores).select("store_code", "score"), "store_code", "left")
        .join(partners_df, "store_code", "left")
        .fillna({"partners": "", "strength": 0})
        .select(
            *("store_code", "mall_id", "store_name", "block_ids", "gla", "cur_code"),
            *(
                "sales_per_sqm",
                "ocr",
                "capture_rate",
                "dwell_minutes",
                "sri_score",
                "score",
            ),
            *("partners", "strength"),
        )
    )


def look_up_store(
    explorer_df: DataFrame, dim_blocks: DataFrame, store_code: int
) -> tuple[DataFrame, DataFrame]:
    """Return a store's explorer row and raw block rows. Both are empty for an unknown code."""
    store_filter = F.col("store_code") == store_code
    return explorer_df.where(store_filter), dim_blocks.where(store_filter)


def store_diagnosis(stores: DataFrame, replacements: DataFrame) -> DataFrame:
    """Break down store scores into one row per store and measure.

    ``stores`` should be a materialized store table. ``mall_rank`` is the rank used in the score,
    and ``is_weakest`` flags each store's lowest. ``standing`` compares the value with the
    mid-level category across malls; sales are only compared within the same currency.
    ``replace_rank`` is the store's rank in ``replacements``.
    """
    mall_stores_df = drop_null_rows(stores, "mall_id")
    ranks_df = measure_ranks(
        mall_stores_df, SCORE_MEASURES, ["mall_id"], carried=["bl2_label"]
    ).withColumns(
        {
            "mall_rank": F.expr("coalesce(rank, 0)"),
            "number": F.array_position(
                F.lit(list(SCORE_MEASURES)), F.col("measure")
            ).cast("int"),
        }
    )
    peer_keys = ["measure", "bl2_label", "cur_code"]
    is_comparable = f"bl2_label IS NOT NULL AND (measure <> '{MONEY_MEASURE}' OR cur_code IS NOT NULL)"
    counts_df = ordering.value_counts(ranks_df.where(is_comparable), peer_keys, "value")
    medians_df = counts_df.groupBy(peer_keys).agg(
        ordering.quantile("value", 0.5).alias("peer_median")
    )
    pct_rank = ordering.percent_rank()
    standing = (
        F.when(pct_rank >= 0.75, "over")
        .when(pct_rank <= 0.25, "under")
        .otherwise("middle")
    )
    standings_df = counts_df.select(*peer_keys, "value", standing.alias("standing"))
    rank_window = Window.partitionBy("store_code").orderBy("mall_rank", "number")
    return (
        ranks_df.transform(
            lookup_join, standings_df, [*peer_keys, "value"], match_nulls=True
        )
        .transform(lookup_join, medians_df, peer_keys, match_nulls=True)
        .join(
            replacements.selectExpr("store_code", "rank_no AS replace_rank"),
            "store_code",
            "left",
        )
        .select(
            "store_code",
            F.element_at(F.lit(list(MEASURE_NAMES)), F.col("number")).alias("measure"),
            *("mall_id", "value", "mall_rank"),
            (F.row_number().over(rank_window) == 1).alias("is_weakest"),
            *("peer_median", "standing", "replace_rank"),
        )
    )
