"""As-of join: match each row to the nearest earlier or later row of another table.

The times from both tables are unioned and range-partitioned, so a skewed key is split across
many partitions. The latest right row is forward-filled within each partition. Only the last
right row of each partition is carried over to later partitions, where it fills the times that
precede their first right row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions.dates import to_bigint
from atrium.functions.names import quoted
from atrium.operators.relational import (
    distinct_keys,
    drop_null_rows,
    lookup_join,
    require_disjoint_columns,
)
from atrium.sources.workspace import materialize


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    forward: bool = False,
    allow_exact: bool = True,
    tolerance: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same ``keys`` at or before its time.

    With ``forward``, match the earliest right row at or after its time instead. Equal times only
    match if ``allow_exact`` is set. ``tolerance`` is the maximum distance to a match: days for
    dates, microseconds for timestamps, otherwise integer units. Ties on time go to the greatest
    right row, comparing columns in order. Unmatched left rows, including those with a null key
    or time, get nulls.

    Both sides are deduplicated by key and time before sorting. ``left`` is read twice, so it
    should be materialized or cheap to recompute. The sort runs eagerly.
    """
    require_disjoint_columns(left, right, keys)

    def with_time_key(df: DataFrame, time_col: str) -> DataFrame:
        time = to_bigint(df, time_col)
        return df.withColumn("_time", F.bitwise_not(time) if forward else time)

    join_keys = [*keys, "_time"]
    right_cols = list(map(quoted, right.drop(*keys).columns))
    right_grouped = drop_null_rows(
        with_time_key(right, right_time), *join_keys
    ).groupBy(*map(quoted, join_keys))
    combined = right_grouped.agg(
        F.max(F.struct("_time", *right_cols)).alias("_match")
    ).unionByName(
        distinct_keys(with_time_key(left, left_time), *join_keys),
        allowMissingColumns=True,
    )
    matches = _forward_fill_matches(combined, list(keys), allow_exact)
    if tolerance is not None:
        matches = matches.where(F.try_subtract("_time", "_match._time") <= tolerance)
    joined = lookup_join(with_time_key(left, left_time), matches, join_keys)
    return joined.select(
        *map(quoted, left.columns), *(f"_match.{name}" for name in right_cols)
    )


def _forward_fill_matches(
    combined: DataFrame, keys: list[str], allow_exact: bool
) -> DataFrame:
    """Return the rows with a null ``_match``, forward-filled from the last non-null value."""
    key_cols = list(map(quoted, keys))
    range_partitioned = combined.repartitionByRange(*key_cols, "_time")
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )

    is_left_row = F.col("_match").isNull()
    order_cols = ("_time", is_left_row if allow_exact else ~is_left_row)
    fill_window = Window.partitionBy(*key_cols, "_slice").orderBy(*order_cols)
    last_match = F.last("_match", ignorenulls=True)
    fill_exprs = {"_asks": is_left_row, "_match": last_match.over(fill_window)}
    local_matches = partitioned.withColumns(fill_exprs).where("_asks")

    # Each partition boundary splits at most one key, so there are fewer carry-over rows than partitions.
    key_window = Window.partitionBy(*key_cols).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_over = (
        partitioned.groupBy(*key_cols, "_slice")
        .agg(F.max("_match").alias("_match"))
        .select(
            *key_cols, "_slice", last_match.over(preceding_window).alias("_carried")
        )
        .where("_carried IS NOT NULL")
    )
    joined = lookup_join(local_matches, F.broadcast(carry_over), [*keys, "_slice"])
    return joined.select(
        *key_cols, "_time", F.coalesce("_match", "_carried").alias("_match")
    )
