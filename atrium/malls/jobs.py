"""Jobs that compute mall profiles and KPIs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.malls import kpis, profiles
from atrium.network.covisits import build_mall_edges
from atrium.sources.tables import load_tables, write_table
from atrium.sources.workspace import JobOutputs
from atrium.stores.kpis import stores_with_financials, stores_with_ratings
from atrium.stores.master import get_store_attributes


def mall_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return area, footfall, dwell time and tenant diversity metrics per mall."""
    tables = load_tables(spark, data_dir)
    return profiles.mall_profile(
        tables["dim_malls"], tables["dim_blocks"], tables["fact_malls"]
    )


def mall_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mall's profile metrics with the cross-mall average."""
    tables = load_tables(spark, data_dir)
    return profiles.mall_comparison(
        tables["dim_malls"], tables["dim_blocks"], tables["fact_malls"]
    )


def named_malls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malls with a non-null name, for use in reports."""
    return profiles.named_malls(load_tables(spark, data_dir)["dim_malls"])


def total_gla_per_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each mall's total gross leasable area (GLA) to the source ``dim_malls`` rows."""
    tables = load_tables(spark, data_dir)
    return profiles.total_gla_per_mall(tables["dim_malls"], tables["dim_blocks"])


def avg_footfall_per_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean daily footfall per mall with readings, even if missing from ``dim_malls``."""
    return profiles.avg_footfall_per_mall(load_tables(spark, data_dir)["fact_malls"])


def avg_dwell_per_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean daily dwell time for each mall with readings."""
    return profiles.avg_dwell_per_mall(load_tables(spark, data_dir)["fact_malls"])


def retailers_per_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct retailers in each mall that has blocks."""
    return profiles.retailers_per_mall(load_tables(spark, data_dir)["dim_blocks"])


def categories_per_mall(
    spark: SparkSession, data_dir: str, level: str = "bl1_label"
) -> DataFrame:
    """Count the distinct categories per mall at the given hierarchy level."""
    return profiles.categories_per_mall(
        load_tables(spark, data_dir)["dim_blocks"], level
    )


def total_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and monthly footfall totals per mall."""
    return kpis.total_footfall(load_tables(spark, data_dir)["fact_malls"])


def mall_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean dwell time per mall, over visits with a recorded duration."""
    return kpis.mall_dwell_time(load_tables(spark, data_dir)["fact_malls"])


def sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per square metre of leasable area, by mall and currency."""
    tables = load_tables(spark, data_dir)
    return kpis.sales_density(
        stores_with_financials(tables), tables["dim_blocks"]
    ).drop("n_stores")


def occupancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each mall's area that is leased."""
    return kpis.occupancy_rate(load_tables(spark, data_dir)["dim_blocks"])


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each mall's stores and area by category."""
    return kpis.category_mix(
        get_store_attributes(load_tables(spark, data_dir)["dim_blocks"])
    )


def category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mall's tenant diversity, measured as category entropy."""
    return kpis.category_diversity(
        get_store_attributes(load_tables(spark, data_dir)["dim_blocks"])
    )


def anchor_satellite_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mall's ratio of anchors (large stores that drive traffic) to satellites."""
    stores = get_store_attributes(load_tables(spark, data_dir)["dim_blocks"])
    return kpis.anchor_satellite_ratio(stores)


def synergy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of co-visits per store pair in each mall."""
    tables = load_tables(spark, data_dir)
    stores = get_store_attributes(tables["dim_blocks"])
    return kpis.synergy_score(build_mall_edges(tables["cross_visits"], stores), stores)


def sustainability_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area-weighted sustainability rating of each mall's tenants."""
    return kpis.sustainability_mix(stores_with_ratings(load_tables(spark, data_dir)))


def mall_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the mall scorecard: one row per mall with all its KPIs."""
    output_path = JobOutputs(spark, data_dir, out_dir).path(
        "processed", "mall_scorecard.parquet"
    )
    return write_table(kpis.mall_scorecard(load_tables(spark, data_dir)), output_path)
