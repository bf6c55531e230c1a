"""Store master data: source tables deduplicated and aggregated to one row per store.

A store can span several blocks, and its financials and ratings can be restated. Reducing each
table to one row per store before joining prevents join fan-out from inflating sales and visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.dictionary import ANCHOR_GLA, CATEGORY_LEVELS, SRI_RANGE
from atrium.functions.measures import ratio_of_sums, weighted_mean
from atrium.operators.relational import drop_null_rows, lookup_join


def get_store_attributes(
    dim_blocks: DataFrame, anchor_gla: float = ANCHOR_GLA
) -> DataFrame:
    """Return each store's mall, retailer, categories, total ``gla`` and ``is_anchor`` flag.

    Duplicate rows are dropped. Conflicts between blocks resolve to the smallest non-null value.
    """
    attribute_cols = ["mall_id", "retailer_code", *CATEGORY_LEVELS]
    return (
        drop_null_rows(dim_blocks, "store_code")
        .distinct()
        .groupBy("store_code")
        .agg(
            *(F.expr(f"min({name}) AS {name}") for name in attribute_cols),
            F.expr("sum(gla) AS gla"),
            F.expr(f"coalesce(sum(gla) >= {float(anchor_gla)!r}D, false) AS is_anchor"),
        )
    )


def get_size_categories(dim_blocks: DataFrame) -> DataFrame:
    """Return the ``gla_category`` of each store's largest classified block.

    Ties resolve to the smallest category value.
    """
    largest_block_category = F.expr(
        "min(struct(gla IS NULL, 0D - gla, gla_category)).gla_category"
    )
    classified_df = drop_null_rows(dim_blocks, "store_code", "gla_category")
    return classified_df.groupBy("store_code").agg(
        largest_block_category.alias("gla_category")
    )


def deduplicate_financials(store_financials: DataFrame) -> DataFrame:
    """Keep each store's record with the greatest sales, then costs, then currency (nulls last)."""
    return (
        drop_null_rows(store_financials, "codstr")
        .groupBy("codstr")
        .agg(F.expr("max(struct(sales_r12m, total_costs_r12m, cur_code)) AS best"))
        .selectExpr(
            "codstr AS store_code",
            "best.cur_code",
            "best.sales_r12m",
            "best.total_costs_r12m",
        )
    )


def with_financials(stores: DataFrame, store_financials: DataFrame) -> DataFrame:
    """Add currency, sales, costs, ``sales_per_sqm`` and the occupancy cost ratio ``ocr``."""
    return stores.join(
        deduplicate_financials(store_financials), "store_code", "left"
    ).selectExpr(
        "*",
        "try_divide(sales_r12m, gla) AS sales_per_sqm",
        "try_divide(total_costs_r12m, sales_r12m) AS ocr",
    )


def get_mall_currencies(stores: DataFrame) -> DataFrame:
    """Return each mall's most common store currency. Ties resolve to the smallest code."""
    currency_mode = F.mode("cur_code", deterministic=True).alias("mall_currency")
    return (
        drop_null_rows(stores, "mall_id", "cur_code")
        .groupBy("mall_id")
        .agg(currency_mode)
    )


def fill_currency(stores: DataFrame) -> DataFrame:
    """Fill null ``cur_code`` values with the currency of the store's mall."""
    joined_df = lookup_join(stores, get_mall_currencies(stores), ["mall_id"])
    currency = F.coalesce("cur_code", "mall_currency")
    return joined_df.withColumn("cur_code", currency).drop("mall_currency")


def filter_valid_scores(fact_sri_scores: DataFrame) -> DataFrame:
    """Keep sustainability scores that have a ``store_code`` and fall within ``SRI_RANGE``."""
    return drop_null_rows(fact_sri_scores, "store_code").where(
        F.col("sri_score").between(*SRI_RANGE)
    )


def aggregate_ratings(fact_sri_scores: DataFrame) -> DataFrame:
    """Return the count and mean of each rated store's distinct valid scores."""
    return (
        filter_valid_scores(fact_sri_scores)
        .groupBy("store_code")
        .agg(
            F.expr("count(DISTINCT sri_score) AS n_scores"),
            F.expr("avg(DISTINCT sri_score) AS sri_score"),
        )
    )


def with_rating(stores: DataFrame, fact_sri_scores: DataFrame) -> DataFrame:
    """Add ``sri_score``, which is null for unrated stores."""
    return stores.join(
        aggregate_ratings(fact_sri_scores).drop("n_scores"), "store_code", "left"
    )


def deduplicate_readings(fact_stores: DataFrame) -> DataFrame:
    """Drop duplicate counter readings and those with a null ``store_code``.

    The shuffle hashes entire rows, which avoids skew when one store has most of the readings.
    """
    return drop_null_rows(fact_stores, "store_code").distinct()


def traffic_aggs() -> list[Column]:
    """Return aggregate expressions for ``visits``, ``capture_rate`` and ``dwell_minutes``."""
    return [
        F.sum("people_in").alias("visits"),
        ratio_of_sums("people_in", "people_window_flow").alias("capture_rate"),
        weighted_mean("store_average_dwell_time", "people_in").alias("dwell_minutes"),
    ]


def with_traffic(stores: DataFrame, fact_stores: DataFrame) -> DataFrame:
    """Add the ``traffic_aggs`` metrics, aggregated over all of each store's days and blocks."""
    traffic_df = (
        deduplicate_readings(fact_stores).groupBy("store_code").agg(*traffic_aggs())
    )
    return stores.join(traffic_df, "store_code", "left")


def deduplicate_visit_pairs(cross_visits: DataFrame) -> DataFrame:
    """Return one edge per co-visited pair (``src`` < ``dst``) with its max positive ``weight``."""
    return (
        cross_visits.where("store_code_1 <> store_code_2 AND total_cross_visits > 0")
        .groupBy(
            F.expr("least(store_code_1, store_code_2) AS src"),
            F.expr("greatest(store_code_1, store_code_2) AS dst"),
        )
        .agg(F.expr("max(total_cross_visits) AS weight"))
    )
