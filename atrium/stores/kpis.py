"""Store KPIs and the combined store table. Amounts are never aggregated across currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.dictionary import ANCHOR_GLA
from atrium.functions.measures import (
    paired_sum,
    ratio_of_sums,
    sum_or_zero,
    effective_weight,
    weighted_mean,
)
from atrium.operators.graph.edges import node_degrees
from atrium.operators.ordering import quantiles
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.series.daily import parse_dates
from atrium.sources.tables import Tables
from atrium.sources.workspace import materialize
from atrium.stores import master

# Maps each imputable financial column to the flag column that marks its imputed values.
IMPUTED_FLAG_COLUMNS = {
    "sales_r12m": "sales_imputed",
    "total_costs_r12m": "costs_imputed",
}


def store_table(tables: Tables, anchor_gla: float = ANCHOR_GLA) -> DataFrame:
    """Return one row per store with its attributes, financials, traffic and rating."""
    return (
        master.get_store_attributes(tables["dim_blocks"], anchor_gla)
        .transform(master.with_financials, tables["store_financials"])
        .transform(master.with_traffic, tables["fact_stores"])
        .transform(master.with_rating, tables["fact_sri_scores"])
    )


def stores_with_financials(tables: Tables) -> DataFrame:
    """Return store attributes and financials, without traffic or ratings."""
    stores = master.get_store_attributes(tables["dim_blocks"])
    return master.with_financials(stores, tables["store_financials"])


def stores_with_ratings(tables: Tables) -> DataFrame:
    """Return store attributes and ratings, without traffic or financials."""
    stores = master.get_store_attributes(tables["dim_blocks"])
    return master.with_rating(stores, tables["fact_sri_scores"])


def stores_with_daily_traffic(tables: Tables) -> DataFrame:
    """Return ``stores_with_financials`` with ``dwell_minutes`` and mean ``daily_visits`` added.

    The mean only covers days with a non-null visitor count, so missing days do not lower it.
    """
    readings_df = parse_dates(
        master.deduplicate_readings(tables["fact_stores"]), strict=False
    )
    traffic_df = readings_df.groupBy("store_code").agg(
        weighted_mean("store_average_dwell_time", "people_in").alias("dwell_minutes"),
        paired_sum("people_in", "date").alias("visits"),
        F.expr("count(DISTINCT IF(people_in IS NULL, NULL, date)) AS n_days"),
    )
    daily_traffic_df = traffic_df.selectExpr(
        "store_code", "dwell_minutes", "try_divide(visits, n_days) AS daily_visits"
    )
    return stores_with_financials(tables).join(daily_traffic_df, "store_code", "left")


def capture_rate(fact_stores: DataFrame) -> DataFrame:
    """Compute total entries over total passers-by per store, using readings that have both."""
    return (
        master.deduplicate_readings(fact_stores)
        .groupBy("store_code")
        .agg(
            paired_sum("people_in", "people_window_flow").alias("total_people_in"),
            paired_sum("people_window_flow", "people_in").alias("total_window_flow"),
            ratio_of_sums("people_in", "people_window_flow").alias("capture_rate"),
        )
    )


def compute_store_dwell_time(fact_stores: DataFrame) -> DataFrame:
    """Compute each store's mean dwell time in minutes, weighting readings by visitor count."""
    return (
        master.deduplicate_readings(fact_stores)
        .groupBy("store_code")
        .agg(
            sum_or_zero(
                effective_weight("store_average_dwell_time", "people_in")
            ).alias("visitors"),
            weighted_mean("store_average_dwell_time", "people_in").alias(
                "dwell_minutes"
            ),
        )
    )


def sales_per_sqm(store_financials: DataFrame, dim_blocks: DataFrame) -> DataFrame:
    """Compute each store's annual sales divided by the total area of its blocks."""
    stores = master.with_financials(
        master.get_store_attributes(dim_blocks), store_financials
    )
    return stores.select("store_code", "cur_code", "sales_r12m", "gla", "sales_per_sqm")


def occupancy_cost_ratio(store_financials: DataFrame) -> DataFrame:
    """Compute occupancy costs over sales per store, including stores absent from other tables."""
    ocr = F.try_divide("total_costs_r12m", "sales_r12m")
    return master.deduplicate_financials(store_financials).withColumn("ocr", ocr)


def cross_visit_index(cross_visits: DataFrame) -> DataFrame:
    """Compute each store's mean co-visits per partner, including partners in other malls."""
    return node_degrees(master.deduplicate_visit_pairs(cross_visits), []).selectExpr(
        "node AS store_code",
        "degree AS n_partners",
        "strength AS total_visits",
        "strength / degree AS cross_visit_index",
    )


def sustainability_score(
    dim_blocks: DataFrame, fact_sri_scores: DataFrame
) -> DataFrame:
    """Return the mean of each store's distinct valid scores, or null if it has none."""
    return (
        master.get_store_attributes(dim_blocks)
        .join(master.aggregate_ratings(fact_sri_scores), "store_code", "left")
        .selectExpr(
            "store_code", "mall_id", "coalesce(n_scores, 0) AS n_scores", "sri_score"
        )
    )


def impute_by_category(stores: DataFrame, category_col: str = "bl1_label") -> DataFrame:
    """Impute missing sales and costs with the median for the same category and currency.

    Missing currencies are first filled with the mall's currency. Reported values are never
    changed, and a value stays null if no peer reports one.
    """
    peer_keys = [category_col, "cur_code"]
    stores = materialize(
        master.fill_currency(stores).select(
            "store_code", *peer_keys, *IMPUTED_FLAG_COLUMNS
        )
    )
    unpivoted_df = drop_null_rows(stores, *peer_keys).unpivot(
        peer_keys, list(IMPUTED_FLAG_COLUMNS), "figure", "amount"
    )
    medians_df = (
        quantiles(unpivoted_df, [*peer_keys, "figure"], "amount", {"median": 0.5})
        .groupBy(peer_keys)
        .agg(
            *(
                F.expr(f"max(IF(figure = '{c}', median, NULL)) AS peer_{c}")
                for c in IMPUTED_FLAG_COLUMNS
            )
        )
    )
    return lookup_join(stores, medians_df, peer_keys).selectExpr(
        "store_code",
        *peer_keys,
        *(f"coalesce({c}, peer_{c}) AS {c}" for c in IMPUTED_FLAG_COLUMNS),
        *(
            f"{c} IS NULL AND peer_{c} IS NOT NULL AS {flag}"
            for c, flag in IMPUTED_FLAG_COLUMNS.items()
        ),
    )
