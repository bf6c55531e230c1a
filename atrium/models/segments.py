"""K-means segmentation of stores and malls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import RANKING_DECIMALS, round_for_ranking
from atrium.models.features import repartition_deterministically, build_mall_profiles
from atrium.session import run_concurrently


def cluster_segments(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    seed: int = 42,
    restarts: int = 3,
) -> DataFrame:
    """Add a ``segment`` from 0 to ``k - 1`` using k-means on the standardised, non-null features.

    The restart with the lowest training cost is selected. Segments are numbered in order of their
    centroid's first feature, and assignments are deterministic for the same input rows.
    """
    repartitioned, n_rows = repartition_deterministically(df, key)
    scaled_features = _standardise_features(repartitioned, features)
    if not scaled_features:
        return repartitioned.withColumn("segment", F.lit(0))
    features_df = repartitioned.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(k=k, seed=seed + seed_offset, maxIter=100, tol=1e-3).fit(
            features_df
        )

    models = run_concurrently(df.sparkSession, fit_kmeans, range(restarts))
    best_model = min(
        models, key=lambda m: round(m.summary.trainingCost / n_rows, RANKING_DECIMALS)
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *df.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def mall_segments(fact_malls: DataFrame, k: int = 4) -> DataFrame:
    """Cluster malls by footfall, dwell time and weekend ratio."""
    features = ["log_footfall", "avg_dwell", "weekend_ratio"]
    return cluster_segments(build_mall_profiles(fact_malls), "mall_id", features, k)


def _standardise_features(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Scale features to mean 0 and variance 1, dropping constants as they don't affect distance."""
    stats_template = "struct(avg({0}), IF(max({0}) > min({0}), stddev_pop({0}), 0))"
    stats = df.selectExpr(*map(stats_template.format, features)).first()
    return [
        round_for_ranking((F.col(name) - mean) / stddev)
        for name, (mean, stddev) in zip(features, stats)
        if stddev
    ]
