"""Jobs that validate, compare and optimize the tenant mixes in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.malls.kpis import mall_areas
from atrium.mix import (
    allocation,
    optimizer,
    recommendations,
    removals,
    rules,
    scenarios,
    sustainability,
)
from atrium.models.segments import mall_segments
from atrium.network.affinity import category_affinity
from atrium.network.covisits import build_mall_edges
from atrium.session import measured_broadcasts
from atrium.sources.tables import Tables, load_tables, write_table
from atrium.sources.workspace import JobOutputs, materialize
from atrium.stores import kpis
from atrium.stores.master import get_store_attributes


def mix_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each mall's current mix against its area, category, anchor and sustainability rules."""
    tables = load_tables(spark, data_dir)
    return rules.mix_constraints(kpis.stores_with_ratings(tables), tables["mix_rules"])


def scenario_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scenario against its mall's rules, counting new and resolved violations."""
    tables = load_tables(spark, data_dir)
    stores = kpis.stores_with_ratings(tables)
    return rules.scenario_constraints(
        stores, tables["mix_rules"], tables["mix_changes"]
    )


def compare_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scenario's impact on sales, costs, traffic, diversity and sustainability."""
    tables = load_tables(spark, data_dir)
    return scenarios.compare_mixes(kpis.store_table(tables), tables["mix_changes"])


def pareto_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the Pareto-optimal scenarios, which no other scenario dominates."""
    tables = load_tables(spark, data_dir)
    return scenarios.pareto_mixes(kpis.store_table(tables), tables["mix_changes"])


def category_mix_gap(
    spark: SparkSession, data_dir: str, level: str = "bl1_label"
) -> DataFrame:
    """Compare each mall's GLA share per category with that of the top malls by sales density."""
    stores = kpis.stores_with_financials(load_tables(spark, data_dir))
    return allocation.category_mix_gap(stores, level)


def optimize_gla_allocation(
    spark: SparkSession,
    data_dir: str,
    level: str = "bl1_label",
    max_change: float = 0.2,
) -> DataFrame:
    """Compute the GLA per category that maximizes each mall's sales, subject to ``max_change``."""
    stores = kpis.stores_with_financials(load_tables(spark, data_dir))
    return allocation.optimize_gla_allocation(stores, level, max_change)


def recommend_additions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Recommend ``k`` new retailers per mall, ranked by tenant affinity and sustainability."""
    tables = load_tables(spark, data_dir)
    edges = build_mall_edges(
        tables["cross_visits"], get_store_attributes(tables["dim_blocks"]), "bl2_label"
    )
    affinity = category_affinity(edges, ["bl2_label"])
    return recommendations.recommend_additions(
        kpis.stores_with_ratings(tables), affinity, k
    )


def recommend_replacements(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each mall's ``k`` lowest-scoring satellite stores with below-median co-visits."""
    tables = load_tables(spark, data_dir)
    edges = build_mall_edges(
        tables["cross_visits"], get_store_attributes(tables["dim_blocks"])
    )
    return recommendations.recommend_replacements(kpis.store_table(tables), edges, k)


def optimize_tenant_mix(
    spark: SparkSession, data_dir: str, max_turnover: float = 0.2
) -> DataFrame:
    """Select tenants to keep, drop and add per mall, optimizing all goals within its rules."""
    tables = load_tables(spark, data_dir)
    return _run_mix_optimizer(tables, kpis.store_table(tables), max_turnover)


def optimized_mix_impact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_turnover: float = 0.2,
) -> DataFrame:
    """Write the optimized mixes as a ``mix_changes`` table and return their impact per metric."""
    tables = load_tables(spark, data_dir)
    output_path = JobOutputs(spark, data_dir, out_dir).path(
        "processed", "mix_changes.parquet"
    )
    with measured_broadcasts(spark):
        stores = materialize(kpis.store_table(tables))
        changes = optimizer.as_mix_changes(
            _run_mix_optimizer(tables, stores, max_turnover)
        )
        return materialize(
            optimizer.mix_impact(stores, write_table(changes, output_path))
        )


def ideal_mix_by_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each segment's target mix and return the GLA changes each mall needs to match it."""
    tables = load_tables(spark, data_dir)
    segments = mall_segments(tables["fact_malls"])
    targets, areas = allocation.compute_segment_targets(
        kpis.stores_with_financials(tables), segments
    )
    output_path = JobOutputs(spark, data_dir, out_dir).path(
        "processed", "profile_mixes.parquet"
    )
    return allocation.compute_gla_changes(areas, write_table(targets, output_path))


def tenant_removal_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the per-store impact of removing each tenant, and write the mall-wide net impact."""
    tables = load_tables(spark, data_dir)
    edges = build_mall_edges(
        tables["cross_visits"], get_store_attributes(tables["dim_blocks"])
    )
    impact = removals.tenant_removal_impact(kpis.store_table(tables), edges)
    output_path = JobOutputs(spark, data_dir, out_dir).path(
        "processed", "net_removal_impact.parquet"
    )
    write_table(removals.net_removal_impact(impact), output_path)
    return impact


def sustainability_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tenant rating improvements per mall and flag the steps at which its target is met."""
    tables = load_tables(spark, data_dir)
    return sustainability.sustainability_path(
        kpis.stores_with_ratings(tables), tables["mix_rules"]
    )


def _run_mix_optimizer(
    tables: Tables, stores: DataFrame, max_turnover: float
) -> DataFrame:
    return optimizer.optimize_tenant_mix(
        stores,
        build_mall_edges(
            tables["cross_visits"], get_store_attributes(tables["dim_blocks"])
        ),
        mall_areas(tables["dim_blocks"]),
        tables["mix_rules"],
        optimizer.MixGoals(max_turnover=max_turnover),
    )
