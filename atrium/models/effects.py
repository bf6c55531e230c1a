"""Regression on high-cardinality categorical features, such as malls and retailers.

The outcome is modelled as a linear function of one size feature, plus an additive effect for each
categorical column. The effects are stored as Spark tables and fitted by backfitting: each in turn
is set to the mean partial residual, shrunk towards 0 for categories with few rows. A rare category
therefore has little effect, and a null or unseen one has none.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import short_lived_tables

# Pseudo-count: each effect is shrunk as if it had this many extra rows with a zero residual.
SHRINKAGE_ROWS = 2
N_SWEEPS = 2


class EffectsModel(NamedTuple):
    """One model per ``keys`` group; ``lines`` holds per-``market`` intercepts and a shared slope."""

    keys: Sequence[str]
    lines: DataFrame
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, null if ``size`` is null or the market was not in training."""
        joined_df = lookup_join(df, self.lines, [*self.keys, "market"])
        for cat_col, effect_df in self.effects.items():
            joined_df = lookup_join(joined_df, effect_df, [*self.keys, cat_col])
        prediction = F.expr("intercept + slope * size") + _sum_of_effects(
            list(self.effects)
        )
        return joined_df.select(*df.columns, prediction.alias("prediction"))


def fit_effects(
    samples: DataFrame,
    keys: Sequence[str],
    categorical_cols: Sequence[str],
    save_table: Callable[[str, DataFrame], DataFrame],
) -> EffectsModel:
    """Fit ``outcome`` on ``market``, ``size`` and ``categorical_cols`` of materialized samples.

    ``save_table`` persists each final table by name: "lines", or the name of its categorical column.
    """
    effects: dict[str, DataFrame] = {}
    with short_lived_tables(samples.sparkSession) as save_temp:
        df = samples.withColumns(
            {f"effect_{cat_col}": F.lit(0.0) for cat_col in categorical_cols}
        )
        for remaining_sweeps in reversed(range(N_SWEEPS)):
            persist = (
                (lambda _, table: save_temp(table)) if remaining_sweeps else save_table
            )
            baseline_target = F.col("outcome") - _sum_of_effects(categorical_cols)
            baseline_df = persist(
                "lines",
                _fit_baseline_regression(df.withColumn("rest", baseline_target), keys),
            )
            df = save_temp(
                lookup_join(
                    df.drop("intercept", "slope"), baseline_df, [*keys, "market"]
                )
            )
            for cat_col in categorical_cols:
                other_effects = _sum_of_effects(
                    [other for other in categorical_cols if other != cat_col]
                )
                residual = F.expr("outcome - intercept - slope * size") - other_effects
                effect = (F.sum(residual) / (F.count("*") + SHRINKAGE_ROWS)).alias(
                    f"effect_{cat_col}"
                )
                effect_df = persist(
                    cat_col,
                    drop_null_rows(df, cat_col).groupBy(*keys, cat_col).agg(effect),
                )
                df = lookup_join(
                    df.drop(f"effect_{cat_col}"), effect_df, [*keys, cat_col]
                )
                effects[cat_col] = effect_df
    return EffectsModel(keys, baseline_df, effects)


def _fit_baseline_regression(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit per-market intercepts and a shared slope, which shrinks towards 1 when data is sparse."""
    market_stats = df.groupBy(*keys, "market").agg(
        F.avg("size").alias("mean_size"),
        F.avg("rest").alias("mean_rest"),
        F.regr_sxy("rest", "size").alias("sxy"),
        F.regr_sxx("rest", "size").alias("sxx"),
    )
    slopes = market_stats.groupBy(*keys).agg(
        F.expr("(sum(sxy) + 1) / (sum(sxx) + 1) AS slope")
    )
    return lookup_join(market_stats, slopes, keys).selectExpr(
        *keys, "market", "mean_rest - slope * mean_size AS intercept", "slope"
    )


def _sum_of_effects(categorical_cols: Sequence[str]) -> Column:
    return F.expr(
        " + ".join(
            ["0D", *(f"coalesce(effect_{cat_col}, 0)" for cat_col in categorical_cols)]
        )
    )
