"""Sales benchmarks based on each store's nearest neighbours by size, traffic and dwell time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.operators.neighbours import nearest_neighbours
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import materialize

_FEATURE_EXPRS = {
    "size": "ln(gla)",
    "traffic": "ln(daily_visits)",
    "dwell": "dwell_minutes",
}


def find_nearest_peers(stores: DataFrame, k: int = 5) -> DataFrame:
    """Find each store's ``k`` nearest peers among stores that report sales in the same currency.

    ``stores`` must include financials, ``daily_visits`` and ``dwell_minutes``. A store is eligible
    if it has a currency, a dwell time, and positive area and traffic. The three features are
    standardised across all eligible stores. ``benchmark_sales`` is the store's area times its
    peers' median sales per square metre, and ``sales_gap`` is reported sales minus that benchmark.
    """
    features_df = stores.selectExpr(
        *("store_code", "cur_code", "gla", "sales_r12m", "sales_per_sqm"),
        *(f"{sql} AS {name}" for name, sql in _FEATURE_EXPRS.items()),
    )
    eligible_df = _standardise_features(
        materialize(drop_null_rows(features_df, "cur_code", *_FEATURE_EXPRS))
    )
    candidates_df = drop_null_rows(eligible_df, "sales_r12m")
    peers_df = nearest_neighbours(
        eligible_df, candidates_df, "store_code", list(_FEATURE_EXPRS), k, ["cur_code"]
    )

    sales_density_df = candidates_df.selectExpr(
        "store_code AS neighbour", "sales_per_sqm AS peer_density"
    )
    median_density = F.median("peer_density").over(Window.partitionBy("store_code"))
    return (
        lookup_join(peers_df, sales_density_df, ["neighbour"])
        .join(eligible_df, "store_code")
        .withColumn("benchmark_sales", F.col("gla") * median_density)
        .selectExpr(
            *(
                "store_code",
                "rank_no",
                "neighbour AS peer_code",
                "distance",
                "cur_code",
            ),
            *("benchmark_sales", "sales_r12m - benchmark_sales AS sales_gap"),
        )
    )


def _standardise_features(stores: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features are set to 0."""
    stats_template = "struct(avg({0}) AS mean, IF(min({0}) < max({0}), stddev_pop({0}), 0) AS spread)"
    feature_stats = stores.selectExpr(
        *map(stats_template.format, _FEATURE_EXPRS)
    ).first()
    scaled_columns = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
    }
    return stores.withColumns(scaled_columns)
