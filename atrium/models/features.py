"""Training datasets and feature encoding for Spark ML."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.network.anchors import summarize_anchor_edges
from atrium.network.covisits import build_mall_edges
from atrium.operators.relational import drop_null_rows
from atrium.series.daily import with_visit_date
from atrium.sources.tables import Tables
from atrium.sources.workspace import checkpoint, materialize
from atrium.stores import master
from atrium.stores.kpis import stores_with_financials

N_FOLDS = 5

# Target rows per task, for a lightweight model and for a large forest.
LIGHT_MODEL_ROWS_PER_TASK = 10_000
FOREST_ROWS_PER_TASK = 1_500

# Limit the partition count, because every partition sends a histogram for every node of every tree.
# It exceeds _FEW_PARTITIONS only when each holds _PARTITION_GROWTH * LIGHT_MODEL_ROWS_PER_TASK rows.
_FEW_PARTITIONS, _PARTITION_GROWTH = 8, 20

# Above this depth, cache each row's node id to avoid traversing from the root at every level.
_SHALLOW_DEPTH = 6


def build_capture_samples(tables: Tables) -> DataFrame:
    """Return stores with a positive area and a capture rate, assigned a ``fold`` by store code."""
    stores = master.get_store_attributes(tables["dim_blocks"]).where("gla > 0")
    labelled_df = drop_null_rows(
        master.with_traffic(stores, tables["fact_stores"]), "capture_rate"
    )
    return labelled_df.selectExpr(
        "*", "ln(gla) AS log_gla", f"int(pmod(store_code, {N_FOLDS})) AS fold"
    )


def with_network_features(samples: DataFrame, tables: Tables) -> DataFrame:
    """Add each store's co-visit ``degree`` and ``anchor_share``; both are 0 if it has no edges."""
    stores = master.get_store_attributes(tables["dim_blocks"])
    edge_stats = summarize_anchor_edges(
        build_mall_edges(tables["cross_visits"], stores, "is_anchor")
    )
    feature_cols = ["degree", "anchor_share"]
    return samples.join(
        edge_stats.select("store_code", *feature_cols), "store_code", "left"
    ).fillna(0, feature_cols)


def build_sales_samples(tables: Tables) -> DataFrame:
    """Return stores with a positive area and their ``data_split``: "train", "test" or "unlabelled".

    ``daily_visits`` averages the available readings, so days without counter data do not lower it.
    """
    readings_by_store = master.deduplicate_readings(tables["fact_stores"]).groupBy(
        "store_code"
    )
    split_sql = f"""
        CASE WHEN cur_code IS NULL OR (sales_r12m > 0) IS NOT TRUE THEN 'unlabelled'
             WHEN pmod(store_code, {N_FOLDS}) = 0 THEN 'test'
             ELSE 'train' END"""
    return (
        master.fill_currency(stores_with_financials(tables))
        .where("gla > 0")
        .join(
            readings_by_store.agg(F.avg("people_in").alias("daily_visits")),
            "store_code",
            "left",
        )
        .withColumn("data_split", F.expr(split_sql))
    )


def build_store_profiles(tables: Tables) -> DataFrame:
    """Return log area, capture rate and dwell time for stores that have all three."""
    stores = drop_null_rows(build_capture_samples(tables), "dwell_minutes")
    return stores.select("store_code", "log_gla", "capture_rate", "dwell_minutes")


def build_mall_profiles(fact_malls: DataFrame) -> DataFrame:
    """Return log footfall, dwell time and weekend footfall ratio for malls that have all three."""
    weekend_avg_sql = "avg(people_in) FILTER (WHERE weekday(visit_date) >= 5)"
    return (
        with_visit_date(drop_null_rows(fact_malls, "mall_id").distinct())
        .groupBy("mall_id")
        .agg(
            F.expr("ln(avg(people_in)) AS log_footfall"),
            F.expr("avg(average_dwell_time) AS avg_dwell"),
            F.expr(f"try_divide({weekend_avg_sql}, avg(people_in)) AS weekend_ratio"),
        )
        .dropna()
    )


def repartition_deterministically(
    df: DataFrame, key: str, rows_per_task: int = LIGHT_MODEL_ROWS_PER_TASK
) -> tuple[DataFrame, int]:
    """Repartition and sort by ``key``, and return the checkpointed DataFrame and its row count.

    Spark ML draws random numbers per partition, so a seed alone does not make a fit reproducible:
    the partitioning and the row order within each partition must be deterministic too.
    """
    materialized_df = materialize(df)
    n_rows = materialized_df.count()
    n_tasks = max(1, math.ceil(n_rows / rows_per_task))
    n_full_partitions = (
        math.ceil(n_rows / LIGHT_MODEL_ROWS_PER_TASK) // _PARTITION_GROWTH
    )
    n_partitions = max(min(n_tasks, _FEW_PARTITIONS), n_full_partitions)
    return (
        checkpoint(
            materialized_df.repartition(n_partitions, key).sortWithinPartitions(key)
        ),
        n_rows,
    )


def build_feature_pipeline(
    numeric_exprs: Sequence[str], categorical_cols: Sequence[str], one_hot: bool
) -> Pipeline:
    """Build a pipeline encoding SQL expressions and categorical columns as a ``features`` vector.

    Null is treated as its own category, and categories unseen during fitting are accepted. Tree
    models use unordered category indexes; linear models need ``one_hot`` encoding.
    """
    numeric_cols = [f"number_{i}" for i in range(len(numeric_exprs))]
    string_cols, index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("txt", "ix", "on")
    )
    select_exprs = [
        *(
            f"double({sql}) AS {alias}"
            for sql, alias in zip(numeric_exprs, numeric_cols)
        ),
        *(
            f"coalesce('=' || {name}, 'missing') AS {alias}"
            for name, alias in zip(categorical_cols, string_cols)
        ),
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"),
        StringIndexer(
            inputCols=string_cols, outputCols=index_cols, handleInvalid="keep"
        ),
    ]
    if one_hot:
        stages.append(OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols))
    input_cols = [*numeric_cols, *(one_hot_cols if one_hot else index_cols)]
    return Pipeline(
        stages=[*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]
    )


def fit_trees(
    estimator: Estimator,
    numeric_exprs: Sequence[str],
    categorical_cols: Sequence[str],
    train_df: DataFrame,
) -> PipelineModel:
    """Fit the feature pipeline and a tree ensemble on the same rows, with a bin per category.

    Spark fails if a feature has more categories than there are training rows. The extra index for
    unseen categories is therefore enabled only after fitting, so every counted category has a row.
    """
    feature_model = build_feature_pipeline(
        numeric_exprs, categorical_cols, one_hot=False
    ).fit(train_df)
    indexer = feature_model.stages[1].setHandleInvalid("error")
    max_cardinality = max(map(len, indexer.labelsArray))
    estimator.setCacheNodeIds(estimator.getMaxDepth() > _SHALLOW_DEPTH)
    model = estimator.setMaxBins(max(max_cardinality, estimator.getMaxBins())).fit(
        feature_model.transform(train_df)
    )
    indexer.setHandleInvalid("keep")
    return PipelineModel([*feature_model.stages, model])
