"""Jobs that compute store KPIs, rankings and segments from an input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.mix.recommendations import recommend_replacements
from atrium.network.covisits import build_mall_edges
from atrium.sources.tables import load_tables, write_table
from atrium.sources.workspace import JobOutputs, materialize
from atrium.stores import benchmarks, explorer, kpis, master, peers


def store_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the model-ready table: one row per store with its attributes and KPIs."""
    output_path = JobOutputs(spark, data_dir, out_dir).path(
        "processed", "store_table.parquet"
    )
    return write_table(kpis.store_table(load_tables(spark, data_dir)), output_path)


def capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's ratio of visitors to passers-by."""
    return kpis.capture_rate(load_tables(spark, data_dir)["fact_stores"])


def store_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average visit duration for each store."""
    return kpis.compute_store_dwell_time(load_tables(spark, data_dir)["fact_stores"])


def sales_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales per square metre in its own currency."""
    tables = load_tables(spark, data_dir)
    return kpis.sales_per_sqm(tables["store_financials"], tables["dim_blocks"])


def occupancy_cost_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's rent and charges as a share of its sales."""
    return kpis.occupancy_cost_ratio(load_tables(spark, data_dir)["store_financials"])


def cross_visit_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's mean number of co-visits per partner store."""
    return kpis.cross_visit_index(load_tables(spark, data_dir)["cross_visits"])


def sustainability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sustainability scores into one rating per store."""
    tables = load_tables(spark, data_dir)
    return kpis.sustainability_score(tables["dim_blocks"], tables["fact_sri_scores"])


def impute_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing store sales and costs from category peers, and flag the imputed values."""
    return kpis.impute_by_category(
        kpis.stores_with_financials(load_tables(spark, data_dir))
    )


def peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by sales per square metre within their mid-level category and currency."""
    stores = kpis.stores_with_financials(load_tables(spark, data_dir)).where("gla > 0")
    return benchmarks.peer_ranking(stores, "sales_per_sqm", ["bl2_label", "cur_code"])


def sustainability_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sustainability leaders and laggards within each top-level category."""
    stores = kpis.stores_with_ratings(load_tables(spark, data_dir))
    return benchmarks.peer_ranking(
        stores, "sri_score", ["bl1_label"], "leader", "laggard"
    )


def store_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store from its sales, capture, dwell, cost and rating ranks within its mall."""
    return benchmarks.store_score(kpis.store_table(load_tables(spark, data_dir)))


def store_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's score by measure and compare each measure with category peers."""
    tables = load_tables(spark, data_dir)
    stores = materialize(kpis.store_table(tables))
    edges = build_mall_edges(tables["cross_visits"], stores)
    return explorer.store_diagnosis(stores, recommend_replacements(stores, edges))


def store_explorer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_code: int | None = None,
) -> DataFrame:
    """Write the lookup table of each store's blocks, performance and partners.

    If ``store_code`` is given, return only that store and write its raw block rows to a report.
    """
    tables = load_tables(spark, data_dir)
    outputs = JobOutputs(spark, data_dir, out_dir)
    stores = materialize(kpis.store_table(tables))
    blocks = tables["dim_blocks"]
    explorer_df = explorer.store_explorer(
        stores, blocks, build_mall_edges(tables["cross_visits"], stores)
    )
    explorer_df = write_table(
        explorer_df, outputs.path("processed", "store_explorer.parquet")
    )
    if store_code is not None:
        explorer_df, blocks = explorer.look_up_store(explorer_df, blocks, store_code)
        write_table(
            blocks, outputs.path("reports", f"store_{store_code}_blocks.parquet")
        )
    return explorer_df


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per square metre and cost ratio at each level of the category hierarchy."""
    stores = kpis.stores_with_financials(load_tables(spark, data_dir))
    return benchmarks.category_performance(stores)


def size_class_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per square metre and cost ratio by store size category."""
    tables = load_tables(spark, data_dir)
    size_categories_df = master.get_size_categories(tables["dim_blocks"])
    stores = kpis.stores_with_financials(tables).join(size_categories_df, "store_code")
    return benchmarks.segment_performance(stores, ["gla_category"])


def ocr_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occupancy cost ratio distribution by top-level category for stores with sales."""
    stores = kpis.stores_with_financials(load_tables(spark, data_dir)).where(
        "sales_r12m > 0"
    )
    return benchmarks.store_distribution(stores, "ocr", "bl1_label")


def sri_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of sustainability ratings within each mall."""
    stores = kpis.stores_with_ratings(load_tables(spark, data_dir))
    return benchmarks.store_distribution(stores, "sri_score", "mall_id")


def nearest_peers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Benchmark each store's sales against its nearest peers by size, traffic and dwell time."""
    stores = materialize(kpis.stores_with_daily_traffic(load_tables(spark, data_dir)))
    return peers.find_nearest_peers(master.fill_currency(stores), k)
