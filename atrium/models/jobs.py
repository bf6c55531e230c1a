"""Model training jobs. Models and run metadata are written to ``<out_dir>/models/<job>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.mix.jobs import recommend_additions
from atrium.models import (
    evaluation,
    explanation,
    features,
    financial,
    leases,
    newcomers,
    sales,
)
from atrium.models.runs import start_run
from atrium.models.segments import cluster_segments, mall_segments
from atrium.sources.tables import load_tables
from atrium.stores.kpis import stores_with_daily_traffic, stores_with_financials
from atrium.stores.master import get_store_attributes


def performance_drivers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the linear effects of size, category and co-visit features on capture rate."""
    tables = load_tables(spark, data_dir)
    samples = features.with_network_features(
        features.build_capture_samples(tables), tables
    )
    run = start_run(spark, data_dir, out_dir, "performance_drivers")
    return explanation.performance_drivers(samples, run)


def financial_drivers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_labels: int = financial.MAX_CATEGORIES,
) -> DataFrame:
    """Regress sales density and occupancy cost ratio on store features within each mall."""
    tables = load_tables(spark, data_dir)
    stores = features.with_network_features(stores_with_financials(tables), tables)
    run = start_run(spark, data_dir, out_dir, "financial_drivers")
    return financial.financial_drivers(stores, run, max_labels)


def feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute random forest feature importances for predicting store capture rate."""
    tables = load_tables(spark, data_dir)
    samples = features.with_network_features(
        features.build_capture_samples(tables), tables
    )
    run = start_run(spark, data_dir, out_dir, "feature_importance")
    return explanation.feature_importance(samples, run)


def predict_store_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict annual sales for every store with a positive area, even if it reports no sales."""
    samples = features.build_sales_samples(load_tables(spark, data_dir))
    run = start_run(spark, data_dir, out_dir, "predict_store_sales")
    return sales.predict_store_sales(samples, run)


def retailer_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend the retailers each mall is most likely to sign, backtested on held-out leases."""
    stores = get_store_attributes(load_tables(spark, data_dir)["dim_blocks"])
    return leases.retailer_fit(
        stores, start_run(spark, data_dir, out_dir, "retailer_fit"), k
    )


def new_retailer_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict sales and visits for each recommended retailer, backtested on existing stores."""
    stores = stores_with_daily_traffic(load_tables(spark, data_dir))
    run = start_run(spark, data_dir, out_dir, "new_retailer_impact")
    return newcomers.new_retailer_impact(
        stores, recommend_additions(spark, data_dir), run
    )


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare capture rate models using five-fold cross-validation."""
    samples = features.build_capture_samples(load_tables(spark, data_dir))
    return evaluation.compare_models(
        samples, start_run(spark, data_dir, out_dir, "compare_models")
    )


def tune_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the tree count and depth of the capture rate random forest on held-out stores."""
    samples = features.build_capture_samples(load_tables(spark, data_dir))
    return evaluation.tune_forest(
        samples, start_run(spark, data_dir, out_dir, "tune_forest")
    )


def segment_stores(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster stores by size, capture rate and dwell time."""
    stores = features.build_store_profiles(load_tables(spark, data_dir))
    return cluster_segments(
        stores, "store_code", ["log_gla", "capture_rate", "dwell_minutes"], k
    )


def segment_malls(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster malls by footfall, dwell time and weekend footfall ratio."""
    return mall_segments(load_tables(spark, data_dir)["fact_malls"], k)
