"""Predict a retailer's sales and visits in a mall where it has no store yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.dictionary import CATEGORY_LEVELS
from atrium.functions.measures import regression_metrics
from atrium.models import effects
from atrium.models.features import N_FOLDS
from atrium.models.runs import TrainingRun
from atrium.operators.ordering import quantiles
from atrium.operators.relational import (
    drop_null_rows,
    lookup_join,
    union_with_label,
    union_all,
)
from atrium.sources.workspace import materialize
from atrium.stores.master import get_mall_currencies

# Ordered from coarse to fine, so each feature is fitted on the residuals of the coarser ones.
CATEGORICAL_FEATURES = (*CATEGORY_LEVELS, "mall_id", "retailer_code")

_MODEL_KEYS = ["kind", "target"]

# Sales have a separate intercept per currency; visits share a single intercept.
_UNPIVOT_TARGETS_SQL = """
    stack(2, 'sales', cur_code, sales_r12m,
             'visits', '', daily_visits) AS (target, market, amount)"""


def new_retailer_impact(
    stores: DataFrame, proposals: DataFrame, run: TrainingRun
) -> DataFrame:
    """Predict annual sales and daily visits for "proposed" stores and held-out "test" stores.

    ``stores`` has financials and ``daily_visits``; ``proposals`` pairs malls with retailers. A
    proposed store uses its retailer's median area and most frequent categories. Each log target
    is modelled as linear in log area, plus category, mall and retailer effects.

    One fifth of the stores are held out and predicted by a model trained on the rest. Proposals
    use a model trained on all stores. Sales are in the mall's currency, and ``sales_uplift`` is
    their ratio to the mall's current sales. A prediction is null if the area is missing or there
    is no training data.
    """
    is_test = F.expr(
        "mall_id IS NOT NULL AND retailer_code IS NOT NULL AND (gla > 0) IS TRUE"
        f" AND pmod(store_code, {N_FOLDS}) = 0"
    )
    stores = materialize(stores.withColumn("is_test", is_test))
    train_stores = union_with_label(
        {"proposed": stores, "test": stores.where("NOT is_test")}, "kind"
    )
    samples = materialize(
        drop_null_rows(_unpivot_targets(train_stores), "market", "size", "outcome")
    )
    model = effects.fit_effects(
        samples, _MODEL_KEYS, CATEGORICAL_FEATURES, run.save_table
    )

    predictions = materialize(
        model.predict(_unpivot_targets(_select_new_stores(stores, proposals)))
    )
    _log_run(run, samples, model, predictions)
    store_cols = ["kind", "mall_id", "retailer_code", "store_code", "gla", "cur_code"]
    prediction_template = "exp(max(prediction) FILTER (WHERE target = '{}'))"
    return (
        predictions.groupBy(*store_cols, "mall_sales")
        .agg(
            F.expr(prediction_template.format("sales")).alias("predicted_sales"),
            F.expr(prediction_template.format("visits")).alias(
                "predicted_daily_visits"
            ),
        )
        .selectExpr(
            "*",
            "IF(mall_sales > 0, predicted_sales / mall_sales, NULL) AS sales_uplift",
        )
        .drop("mall_sales")
    )


def _select_new_stores(stores: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the stores to score in their mall's currency, nulling sales in other currencies."""
    category_modes = (
        F.mode(level, deterministic=True).alias(level) for level in CATEGORY_LEVELS
    )
    median_areas = quantiles(
        stores.where("gla > 0"), ["retailer_code"], "gla", {"gla": 0.5}
    )
    retailer_profiles = (
        stores.groupBy("retailer_code")
        .agg(*category_modes)
        .join(median_areas, "retailer_code", "left")
    )
    proposed = lookup_join(
        proposals.select("mall_id", "retailer_code"),
        retailer_profiles,
        ["retailer_code"],
    )
    new_stores = proposed.withColumn("kind", F.lit("proposed")).unionByName(
        stores.where("is_test").withColumn("kind", F.lit("test")),
        allowMissingColumns=True,
    )

    local_sales = F.expr("IF(cur_code = mall_currency, sales_r12m, NULL)")
    mall_totals = (
        lookup_join(stores, get_mall_currencies(stores), ["mall_id"], "inner")
        .groupBy("mall_id", "mall_currency")
        .agg(F.sum(local_sales).alias("mall_sales"))
    )
    return lookup_join(new_stores, mall_totals, ["mall_id"]).withColumns(
        {"sales_r12m": local_sales, "cur_code": F.col("mall_currency")}
    )


def _unpivot_targets(stores: DataFrame) -> DataFrame:
    unpivoted = stores.selectExpr("*", _UNPIVOT_TARGETS_SQL)
    return unpivoted.withColumns({"size": F.ln("gla"), "outcome": F.ln("amount")})


def _log_run(
    run: TrainingRun,
    samples: DataFrame,
    model: effects.EffectsModel,
    predictions: DataFrame,
) -> None:
    def count_by_model(df: DataFrame) -> dict[str, int]:
        return {
            f"{kind}_{target}": n
            for kind, target, n in df.groupBy(_MODEL_KEYS).count().collect()
        }

    terms = union_all(
        table.select(_MODEL_KEYS) for table in (model.lines, *model.effects.values())
    )
    parameters = {
        "labels": CATEGORICAL_FEATURES,
        "shrinkage_rows": effects.SHRINKAGE_ROWS,
        "n_sweeps": effects.N_SWEEPS,
        "n_samples": count_by_model(samples),
        "n_features": count_by_model(terms),
    }
    test_by_target = drop_null_rows(predictions, "outcome", "prediction").groupBy(
        "target"
    )
    metrics = test_by_target.agg(
        F.count("*").alias("n_test"), *regression_metrics("outcome", "prediction")
    )
    run.record(
        parameters, {f"log_{row.target}": row.asDict() for row in metrics.collect()}
    )
