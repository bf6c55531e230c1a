"""Retailer recommendations for malls, using collaborative filtering on existing leases."""

from __future__ import annotations

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.models.factors import ALSSettings, fit_implicit_als
from atrium.models.features import N_FOLDS
from atrium.models.runs import TrainingRun
from atrium.operators.inner_products import top_inner_products
from atrium.operators.relational import drop_null_rows, union_with_label
from atrium.session import run_concurrently
from atrium.sources.workspace import materialize

# Weight of a retailer's popularity (its share of all malls) in the score. Popularity determines
# the ranking when the latent factors carry no signal.
POPULARITY_WEIGHT = 0.1

_LEASE_KEYS = ["mall_id", "retailer_code"]


class LeaseModel(NamedTuple):
    """Mall and retailer embeddings. A pair's score is the inner product of their ``factors``."""

    malls: DataFrame
    retailers: DataFrame
    width: int


def retailer_fit(
    stores: DataFrame,
    run: TrainingRun,
    k: int = 10,
    settings: ALSSettings = ALSSettings(),
) -> DataFrame:
    """Return each mall's top ``k`` new retailers for each ``fit``: "all" leases and a "backtest".

    The backtest holds out a fifth of the leases, and ``is_hit`` flags those that it recommends.
    The run saves the model fitted on all leases, and records the backtest's hit count alongside
    that of a popularity baseline.
    """
    is_held_out = F.expr(f"pmod(min(store_code), {N_FOLDS}) = 0").alias("is_hit")
    leases = materialize(
        drop_null_rows(stores, *_LEASE_KEYS).groupBy(_LEASE_KEYS).agg(is_held_out)
    )

    def fit_and_recommend(variant: str) -> DataFrame:
        train_df = (leases if variant == "all" else leases.where("NOT is_hit")).select(
            _LEASE_KEYS
        )
        model = (
            fit_popularity_model(train_df)
            if variant == "popularity"
            else fit_lease_model(train_df, settings)
        )
        if variant == "all":
            run.save_table("mall_factors", model.malls)
            run.save_table("retailer_factors", model.retailers)
        recommendations = (
            suggest_retailers(model, train_df, k)
            .join(leases, _LEASE_KEYS, "left")
            .fillna(False)
        )
        return materialize(
            recommendations.select(
                "mall_id", "rank_no", "retailer_code", "score", "is_hit"
            )
        )

    *backtest_dfs, final_df = run_concurrently(
        run.spark, fit_and_recommend, ["backtest", "popularity", "all"]
    )
    n_held_out, n_model_hits, n_popularity_hits = (
        df.where("is_hit").count() for df in (leases, *backtest_dfs)
    )
    run.record(
        {**asdict(settings), "popularity_weight": POPULARITY_WEIGHT, "k": k},
        {
            "n_held_out": n_held_out,
            "model_hits": n_model_hits,
            "popularity_hits": n_popularity_hits,
        },
    )
    return union_with_label({"all": final_df, "backtest": backtest_dfs[0]}, "fit")


def fit_lease_model(
    leases: DataFrame, settings: ALSSettings = ALSSettings()
) -> LeaseModel:
    """Fit ALS on a materialized table of distinct leases, and append a popularity factor."""
    mall_factors, retailer_factors = fit_implicit_als(leases, *_LEASE_KEYS, settings)
    retailers_with_counts = retailer_factors.join(
        leases.groupBy("retailer_code").count(), "retailer_code"
    )
    factors_with_popularity = F.array_append(
        "factors", F.col("count") / max(mall_factors.count(), 1)
    )
    return LeaseModel(
        mall_factors.withColumn(
            "factors", F.array_append("factors", POPULARITY_WEIGHT)
        ),
        materialize(
            retailers_with_counts.select(
                "retailer_code", factors_with_popularity.alias("factors")
            )
        ),
        settings.rank + 1,
    )


def fit_popularity_model(leases: DataFrame) -> LeaseModel:
    """Fit a baseline that scores each retailer by its lease count, the same for every mall."""
    mall_factors = (
        leases.select("mall_id").distinct().withColumn("factors", F.array(F.lit(1.0)))
    )
    retailer_factors = leases.groupBy("retailer_code").agg(
        F.expr("array(double(count(*))) AS factors")
    )
    return LeaseModel(materialize(mall_factors), materialize(retailer_factors), 1)


def suggest_retailers(model: LeaseModel, leases: DataFrame, k: int = 10) -> DataFrame:
    """Return each mall's top ``k`` retailers, excluding existing leases; ties go to the lower code."""
    top_k_df = top_inner_products(
        model.malls.withColumnRenamed("mall_id", "query"),
        model.retailers.withColumnRenamed("retailer_code", "item"),
        leases.select(_LEASE_KEYS).toDF("query", "item"),
        model.width,
        k,
    )
    return top_k_df.selectExpr(
        "query AS mall_id", "rank_no", "item AS retailer_code", "score"
    )
