"""Running totals, ranks and exact quantiles within groups of any size.

A window function shuffles a whole group to one task, and ``percentile`` keeps all of a group's
values in memory. These operators range-partition the rows instead, so a large group spans many
partitions and only one subtotal per partition has to be combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank_no``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task keeps only its
    local top ``k`` per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).where(F.col("rank_no") <= k)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``.

    Weights must not be null. Null keys form a group. Rows that tie on ``order_by`` share a
    partition, so the sort key should be unique. It should also be deterministic across task
    retries, so materialize floating-point sums first. The sort runs eagerly.
    """
    range_partitioned = df.repartitionByRange(*keys, *order_by)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*keys, "_slice"]
    local_sums = _build_window_sums(
        Window.partitionBy(*partition_keys).orderBy(*order_by), weights
    )
    local_df = partitioned.withColumns(local_sums)
    if len(partitioned.inputFiles()) <= 1:
        # All rows fit in one partition, so no offsets are needed.
        return local_df.drop("_slice")

    # Safe to broadcast: each boundary splits at most one group, so under two rows per partition.
    offsets = F.broadcast(_compute_slice_offsets(partitioned, keys, weights))
    joined = lookup_join(local_df, offsets, partition_keys, match_nulls=True)
    global_sums = {
        name: F.expr(f"{name} + coalesce(_other_{name}, 0)") for name in local_sums
    }
    return joined.withColumns(global_sums).select(*df.columns, *local_sums)


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``."""
    counted = with_running_totals(
        df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    renames = {"_row_before": "position", "_row_total": "group_size"}
    return counted.withColumnsRenamed(renames).drop("_row")


def value_counts(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return a column's frequency distribution: one row per group and distinct non-null value.

    ``n`` counts the rows with that value, ``n_before`` the group's rows with a lower value, and
    ``n_total`` all of its non-null rows. Counts are partially aggregated before the shuffle.
    """
    counts = (
        drop_null_rows(df, value_column)
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("n"))
    )
    return with_running_totals(counts, keys, [value_column], ["n"])


def quantile(value_column: str, p: float) -> Column:
    """Aggregate ``value_counts`` rows to the quantile interpolated at position ``p * (n - 1)``."""
    position = f"double({p!r}) * (n_total - 1)"
    lower = f"double(max(IF(n_before <= floor({position}), {value_column}, NULL)))"
    upper = f"double(max(IF(n_before <= ceil({position}), {value_column}, NULL)))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def percent_rank() -> Column:
    """Compute the percent rank of ``value_counts`` rows; null for single-row groups."""
    return F.expr("try_divide(n_before, n_total - 1)")


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group, with one column per entry of ``probabilities``."""
    columns = (
        quantile(value_column, p).alias(name) for name, p in probabilities.items()
    )
    return value_counts(df, keys, value_column).groupBy(*keys).agg(*columns)


def with_percent_rank(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Drop rows with a null value and add the percent rank per group; null for single-row groups.

    The input is read twice, so it should be materialized or cheap to recompute.
    """
    ranks = value_counts(df, keys, value_column).select(
        *keys, value_column, percent_rank().alias(output_column)
    )
    return lookup_join(
        drop_null_rows(df, value_column),
        ranks,
        [*keys, value_column],
        "inner",
        match_nulls=True,
    )


def summarize_distribution(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return ``n_values``, min, max, exact quartiles and mean per group with non-null values."""
    return (
        value_counts(df, keys, value_column)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_values"),
            F.min(value_column).alias("min_value"),
            *(quantile(value_column, p).alias(name) for name, p in QUARTILES.items()),
            F.max(value_column).alias("max_value"),
            F.expr(f"sum(double({value_column}) * n) / sum(n)").alias("mean_value"),
        )
    )


def _build_window_sums(window: WindowSpec, weights: Sequence[str]) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for weight in weights:
        sums[f"{weight}_before"] = F.coalesce(
            F.sum(weight).over(preceding_frame), F.lit(0)
        )
        sums[f"{weight}_total"] = F.sum(weight).over(full_frame)
    return sums


def _compute_slice_offsets(
    partitioned: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Sum the weights in preceding and in all other partitions, for groups that span several."""
    subtotals = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    group_window = Window.partitionBy(*keys)
    split_groups = subtotals.withColumns(
        {
            **_build_window_sums(group_window.orderBy("_slice"), weights),
            "_n_slices": F.count("*").over(group_window),
        }
    ).where("_n_slices > 1")
    return split_groups.select(
        *keys,
        "_slice",
        *(F.expr(f"{name}_before AS _other_{name}_before") for name in weights),
        *(F.expr(f"{name}_total - {name} AS _other_{name}_total") for name in weights),
    )
