"""Table profiling: shape, completeness and numeric distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.operators.ordering import (
    QUARTILES,
    quantile,
    quantiles,
    with_running_totals,
)
from atrium.operators.relational import (
    count_duplicates,
    count_sparse_duplicates,
    drop_null_rows,
    lookup_join,
    sort_rows,
    union_with_label,
)
from atrium.sources.tables import Tables, create_local_df
from atrium.sources.workspace import materialize

# Numeric measure columns of each table, excluding IDs.
MEASURES = {
    "fact_stores": (
        "people_in",
        "people_window_flow",
        "store_average_dwell_time",
        "store_median_dwell_time",
        "shopping_average_dwell_time",
        "average_visited_stores",
    ),
    "fact_malls": (
        "people_in",
        "average_dwell_time",
        "dwell_time_sample",
        "median_dwell_time",
    ),
    "dim_blocks": ("gla",),
    "fact_sri_scores": ("sri_score",),
    "cross_visits": ("total_cross_visits",),
}

# Sketch sizes: KLL rank error rarely exceeds 0.3%; HLL distinct count error is typically 1.6%.
QUANTILE_SKETCH_SIZE = 1000
DISTINCT_SKETCH_BITS = 12


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, name, type and non-null count."""
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    return _explode_column_stats(
        df.agg(F.expr(f"array({non_null_counts_sql}) AS filled")), df
    )


def table_overview(df: DataFrame) -> DataFrame:
    """Combine ``table_info`` and ``table_shape`` with the duplicate count ``n_surplus_rows``."""
    non_null_counts_sql = ", ".join(
        f"coalesce(sum(n_copies) FILTER (WHERE {quoted(name)} IS NOT NULL), 0)"
        for name in df.columns
    )
    totals_df = count_sparse_duplicates(df).selectExpr(
        f"array({non_null_counts_sql}) AS filled",
        "coalesce(sum(n_copies), 0) AS n_rows",
        f"{len(df.columns)} AS n_columns",
        "coalesce(sum(n_copies), 0) - count(*) AS n_surplus_rows",
    )
    return _explode_column_stats(totals_df, df)


def head(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` (nulls last), or any ``n`` rows if it is empty."""
    return (sort_rows(df, order_by) if order_by else df).limit(n)


def preview(spark: SparkSession, tables: Tables, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each table as JSON strings, without a full scan."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    previews = {name: head(df.select(row_json), n) for name, df in tables.items()}
    rows = [(name, *row) for name in tables for row in previews[name].collect()]
    return create_local_df(spark, rows, "table_name string, row string").coalesce(1)


def column_cardinality(df: DataFrame) -> DataFrame:
    """Compute exact ``n_rows``, ``n_filled`` and ``n_distinct`` per ``column_no``.

    The table must not be empty. Values keep their types and are aggregated map-side before the
    shuffle.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes})
    stack_args = (
        f"{column_no}, "
        + ", ".join(
            quoted(name) if target_dtype == dtype else "NULL" for target_dtype in dtypes
        )
        for column_no, (name, dtype) in enumerate(df.dtypes, 1)
    )
    stacked_df = df.selectExpr(f"stack({len(df.columns)}, {', '.join(stack_args)})")
    has_value_sql = " OR ".join(
        f"{value_col} IS NOT NULL" for value_col in stacked_df.columns[1:]
    )
    return (
        count_duplicates(stacked_df)
        .groupBy(F.col("col0").alias("column_no"))
        .agg(
            F.expr("sum(n_copies) AS n_rows"),
            F.expr(f"sum(IF({has_value_sql}, n_copies, 0)) AS n_filled"),
            F.expr(f"count_if({has_value_sql}) AS n_distinct"),
        )
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute null rate, range, mean, standard deviation and exact quartiles per column and group."""
    return _profile_value_counts(
        count_duplicates(_unpivot_columns(df, columns, group_cols)),
        [*group_cols, "column_name"],
    )


def profile_tables(
    tables: Tables, measures: Mapping[str, Sequence[str]] = MEASURES
) -> DataFrame:
    """Compute the ``profile_columns`` statistics for multiple tables, including empty ones."""
    values_df = union_with_label(
        {
            name: _unpivot_columns(tables[name], columns)
            for name, columns in measures.items()
        },
        "table_name",
    )
    placeholders_df = create_local_df(
        values_df.sparkSession,
        [
            (name, column, None, 0)
            for name, columns in measures.items()
            for column in columns
        ],
        "table_name string, column_name string, value double, n_copies bigint",
    )
    return _profile_value_counts(
        count_duplicates(values_df).unionByName(placeholders_df),
        ["table_name", "column_name"],
    )


def profile_columns_approx(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Estimate quartiles and distinct counts per column and group using mergeable sketches.

    Scans the data once and shuffles only sketches, whose size is bounded regardless of group size.
    """

    def build_sketch_stats(name: str) -> Column:
        value = F.col(quoted(name)).cast("double")
        value_hash = F.when(value.isNotNull(), F.xxhash64(quoted(name)))
        kll_sketch = F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)
        quartiles = F.kll_sketch_get_quantile_double(
            kll_sketch, F.lit(list(QUARTILES.values()))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_filled"),
            F.when(F.count(value) > 0, quartiles).alias("at"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS)
            ).alias("n"),
        )

    stats_df = (
        drop_null_rows(df, *group_cols)
        .groupBy(*group_cols)
        .agg(F.array(*map(build_sketch_stats, columns)).alias("all"))
    )
    return stats_df.select(*group_cols, F.inline("all")).selectExpr(
        *group_cols,
        "column_name",
        "n_filled",
        *(f"at[{index}] AS {name}" for index, name in enumerate(QUARTILES)),
        "least(n, n_filled) AS n_distinct",
    )


def flag_outliers(
    df: DataFrame, column: str, group_cols: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Return the distinct rows more than ``k`` IQRs below their group's Q1 or above its Q3.

    Adds ``lower_fence``, ``upper_fence`` and ``side`` ("low" or "high").
    """
    non_null_df = drop_null_rows(df, column, *group_cols)
    iqr_margin = F.lit(float(k)) * (F.col("q3") - F.col("q1"))
    fences_df = quantiles(
        non_null_df.distinct(), group_cols, column, {"q1": 0.25, "q3": 0.75}
    ).select(
        *group_cols,
        (F.col("q1") - iqr_margin).alias("lower_fence"),
        (F.col("q3") + iqr_margin).alias("upper_fence"),
    )
    is_low = F.col(column) < F.col("lower_fence")
    is_high = F.col(column) > F.col("upper_fence")
    # Deduplicate after filtering so that this second pass shuffles only the outliers.
    outliers_df = (
        lookup_join(non_null_df, materialize(fences_df), group_cols, "inner")
        .where(is_low | is_high)
        .distinct()
    )
    return outliers_df.withColumn("side", F.when(is_low, "low").otherwise("high"))


def _explode_column_stats(totals_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Explode a one-row aggregate's ``filled`` array into one row per column of ``source_df``."""
    names, dtypes = map(list, zip(*source_df.dtypes))
    index = F.col("index")
    return totals_df.select(
        "*", F.posexplode("filled").alias("index", "n_filled")
    ).select(
        F.lit(names)[index].alias("column_name"),
        (index + 1).alias("column_no"),
        F.lit(dtypes)[index].alias("data_type"),
        "n_filled",
        *(name for name in totals_df.columns if name != "filled"),
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    quoted_cols = list(map(quoted, columns))
    cast_df = df.selectExpr(
        *group_cols, *(f"double({name}) AS {name}" for name in quoted_cols)
    )
    return cast_df.unpivot(list(group_cols), quoted_cols, "column_name", "value")


def _profile_value_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Derive all statistics from ``n_copies`` per distinct ``value``, so the table is scanned once."""
    weighted_df = counts_df.selectExpr(
        "*",
        "IF(value IS NULL, 0, n_copies) AS n",
        "coalesce(value * n_copies, 0) AS mass",
    )
    return (
        with_running_totals(weighted_df, group_cols, ["value"], ["n", "mass"])
        .withColumn("mean", F.try_divide("mass_total", "n_total"))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n_copies) AS n_rows"),
            F.expr("try_divide(sum(n_copies - n), sum(n_copies)) AS null_rate"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("max(mean) AS mean_value"),
            F.expr(
                "sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1)) AS std_dev"
            ),
            *(quantile("value", p).alias(name) for name, p in QUARTILES.items()),
        )
    )
