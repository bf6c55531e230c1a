"""Area, traffic and tenant diversity metrics for comparing malls.

Input rows are not deduplicated before computing these metrics. Pass raw tables to profile the
source data, or cleaned tables to count each row once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import sum_or_zero
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import materialize

# Maps each diversity metric to the block column whose distinct values it counts.
DIVERSITY_METRICS = {
    "nb_retailers": "retailer_code",
    "nb_bl1": "bl1_label",
    "nb_bl2": "bl2_label",
    "nb_bl3": "bl3_label",
}


def deduplicate_malls(dim_malls: DataFrame) -> DataFrame:
    """Return one row per ``mall_id`` with its maximum ``mall_name``, or null if it has none."""
    grouped = drop_null_rows(dim_malls, "id").groupBy(F.col("id").alias("mall_id"))
    return grouped.agg(F.max("mall_name").alias("mall_name"))


def named_malls(dim_malls: DataFrame) -> DataFrame:
    """Return the deduplicated malls with a non-null name."""
    return drop_null_rows(deduplicate_malls(dim_malls), "mall_name")


def add_mall_names(
    df: DataFrame, dim_malls: DataFrame, fallback: bool = False
) -> DataFrame:
    """Join ``mall_name`` on ``mall_id``. With ``fallback``, missing names become "Mall <id>"."""
    with_names = lookup_join(df, named_malls(dim_malls), ["mall_id"])
    if not fallback:
        return with_names
    return with_names.withColumn(
        "mall_name", F.expr("coalesce(mall_name, 'Mall ' || mall_id)")
    )


def compute_block_metrics(dim_blocks: DataFrame) -> DataFrame:
    """Aggregate blocks per mall into ``total_gla`` (0 if all null) and the diversity metrics."""
    distinct_counts = (
        F.count_distinct(column).alias(name)
        for name, column in DIVERSITY_METRICS.items()
    )
    grouped = drop_null_rows(dim_blocks, "mall_id").groupBy("mall_id")
    return grouped.agg(sum_or_zero("gla").alias("total_gla"), *distinct_counts)


def compute_traffic_metrics(fact_malls: DataFrame) -> DataFrame:
    """Aggregate readings per mall into the unweighted means ``avg_footfall`` and ``avg_dwell``."""
    grouped = drop_null_rows(fact_malls, "mall_id").groupBy("mall_id")
    return grouped.agg(
        F.avg("people_in").alias("avg_footfall"),
        F.avg("average_dwell_time").alias("avg_dwell"),
    )


def total_gla_per_mall(dim_malls: DataFrame, dim_blocks: DataFrame) -> DataFrame:
    """Add ``total_gla`` to every ``dim_malls`` row; it is null for malls without blocks."""
    gla_totals = compute_block_metrics(dim_blocks).selectExpr(
        "mall_id AS id", "total_gla"
    )
    return lookup_join(dim_malls, gla_totals, ["id"])


def avg_footfall_per_mall(fact_malls: DataFrame) -> DataFrame:
    """Return the mean daily footfall per mall."""
    return compute_traffic_metrics(fact_malls).select("mall_id", "avg_footfall")


def avg_dwell_per_mall(fact_malls: DataFrame) -> DataFrame:
    """Return the unweighted mean daily dwell time per mall."""
    return compute_traffic_metrics(fact_malls).select("mall_id", "avg_dwell")


def retailers_per_mall(dim_blocks: DataFrame) -> DataFrame:
    """Return the exact count of distinct retailers per mall."""
    return compute_block_metrics(dim_blocks).select("mall_id", "nb_retailers")


def categories_per_mall(dim_blocks: DataFrame, level: str = "bl1_label") -> DataFrame:
    """Return the exact count of distinct categories per mall at the given hierarchy level."""
    grouped = drop_null_rows(dim_blocks, "mall_id").groupBy("mall_id")
    return grouped.agg(F.count_distinct(level).alias("nb_categories"))


def cross_mall_average(mall_metrics: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot to one row per metric and mall, and add each metric's unweighted cross-mall mean."""
    return _add_metric_averages(_unpivot_metrics(mall_metrics, metrics))


def mall_profile(
    dim_malls: DataFrame, dim_blocks: DataFrame, fact_malls: DataFrame
) -> DataFrame:
    """Return one row per mall in ``dim_malls`` with its name, area, traffic and diversity."""
    return (
        deduplicate_malls(dim_malls)
        .join(compute_block_metrics(dim_blocks), "mall_id", "left")
        .join(compute_traffic_metrics(fact_malls), "mall_id", "left")
        .select(
            "mall_id",
            "mall_name",
            "total_gla",
            "avg_footfall",
            "avg_dwell",
            *DIVERSITY_METRICS,
        )
    )


def mall_summary(dim_blocks: DataFrame, fact_malls: DataFrame) -> DataFrame:
    """Return area, retailer count and traffic for every mall that has blocks or readings."""
    return (
        compute_block_metrics(dim_blocks)
        .join(compute_traffic_metrics(fact_malls), "mall_id", "full")
        .select("mall_id", "total_gla", "nb_retailers", "avg_footfall", "avg_dwell")
    )


def mall_comparison(
    dim_malls: DataFrame, dim_blocks: DataFrame, fact_malls: DataFrame
) -> DataFrame:
    """Compare each mall's profile metrics with the cross-mall average.

    ``total_gla`` covers only malls in ``dim_malls``; the other metrics include unmatched malls.
    """
    metric_values = _unpivot_metrics(
        compute_block_metrics(dim_blocks), ["total_gla", *DIVERSITY_METRICS]
    ).unionByName(
        _unpivot_metrics(
            compute_traffic_metrics(fact_malls), ["avg_footfall", "avg_dwell"]
        )
    )
    malls = deduplicate_malls(dim_malls).withColumn("is_known", F.lit(True))
    with_names = metric_values.join(malls, "mall_id", "left").where(
        "is_known OR metric <> 'total_gla'"
    )
    return _add_metric_averages(with_names).select(
        "metric", "mall_id", "mall_name", "metric_value", "cross_mall_average"
    )


def _unpivot_metrics(mall_metrics: DataFrame, metrics: Sequence[str]) -> DataFrame:
    values = mall_metrics.selectExpr(
        "mall_id", *(f"double({name}) AS {name}" for name in metrics)
    )
    return values.unpivot("mall_id", list(metrics), "metric", "metric_value")


def _add_metric_averages(metric_values: DataFrame) -> DataFrame:
    metric_values = materialize(metric_values)
    averages = metric_values.groupBy("metric").agg(
        F.avg("metric_value").alias("cross_mall_average")
    )
    # Safe to broadcast: one row per metric, regardless of the number of malls.
    return metric_values.join(F.broadcast(averages), "metric", "left")
