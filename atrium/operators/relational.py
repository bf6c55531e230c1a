"""Filters, joins and whole-row comparisons shared across jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.functions.names import quoted

# Maximum rows per chunk when exploding a range; chunks are distributed across tasks.
EXPANSION_CHUNK_SIZE = 10_000

# Rows that one task can group and sort in memory, and the minimum that justifies another core.
ROWS_PER_TASK = 500_000
_SMALL_TABLE_ROWS = 25_000


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even if it is later filtered on.

    The optimizer inlines an expression into every filter it pushes down, but not past a generator.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position, raising ``ValueError`` if the column count differs."""
    if len(df.columns) != len(names):
        raise ValueError(
            f"Expected {len(names)} columns {list(names)}, found {df.columns}"
        )
    return df.toDF(*names)


def sort_rows(df: DataFrame, by: Sequence[str], descending: bool = False) -> DataFrame:
    """Sort with nulls last in either direction; Spark puts them first when ascending."""
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    return df.orderBy(*(direction(quoted(name)) for name in by))


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of the columns, excluding any that contain a null."""
    return drop_null_rows(df, *columns).select(*map(quoted, columns)).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union several DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union several DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def require_disjoint_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``ValueError`` if the two sides share a column other than the join keys."""
    if shared := sorted(set(left.columns) & set(right.columns) - set(keys)):
        raise ValueError(f"Both sides have the columns {shared}; rename them on one")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a large table to a lookup table on keys that may be heavily skewed.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits the skewed partition across tasks, but only if both sides come directly from a shuffle,
    which a lookup just aggregated on the join key does not. Joining with ``<=>`` forces a separate
    shuffle for it. Null keys match only when ``match_nulls`` is set.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    aliased_lookup = (
        lookup if match_nulls else drop_null_rows(lookup, *keys)
    ).withColumnsRenamed(aliases)
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return rows.join(aliased_lookup, F.expr(condition), how).drop(*aliases.values())


def expand_range(
    df: DataFrame,
    start: Column,
    length: Column,
    output_column: str,
    chunk_size: int = EXPANSION_CHUNK_SIZE,
) -> DataFrame:
    """Repeat each row for the ``length`` whole numbers from ``start``, given in column ``name``.

    Long ranges are cut into chunks that are shuffled before they are expanded, so no single task
    builds a range of millions.
    """
    bounded = df.withColumns({"_first": start, "_last": start + length - 1})
    chunks = bounded.where("_first <= _last").withColumn(
        "_first",
        F.expr(f"explode(sequence(bigint(_first), bigint(_last), {chunk_size}))"),
    )
    range_values = F.expr(
        f"explode(sequence(_first, least(_last, _first + {chunk_size - 1})))"
    )
    repartitioned = hash_repartition(chunks, *chunks.columns)
    return repartitioned.withColumn(output_column, range_values).drop("_first", "_last")


def hash_repartition(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition across all shuffle partitions, for compute-heavy work on small inputs.

    AQE sizes partitions by bytes and would otherwise coalesce such input into a few tasks.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *map(quoted, columns))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that keeps the rows per task bounded as the table grows."""
    min_parallelism = min(
        math.ceil(n_rows / _SMALL_TABLE_ROWS), spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(n_rows / ROWS_PER_TASK), min_parallelism, 1)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their ``n_copies``, partially aggregated before the shuffle."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("n_copies"))


def count_sparse_duplicates(df: DataFrame) -> DataFrame:
    """Run ``count_duplicates`` on a materialized table of mostly unique rows. Triggers a count.

    Partial aggregation saves nothing on such data and holds a task's entire input in memory, so
    the rows are first repartitioned to bound the number of distinct rows per task.
    """
    n_partitions = estimate_num_partitions(df.sparkSession, df.count())
    return count_duplicates(
        df.withColumn("_hash", F.hash(*map(quoted, df.columns))).repartition(
            n_partitions, "_hash"
        )
    ).drop("_hash")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return only the duplicates: a row that occurs n times is returned n - 1 times."""
    duplicates = expand_range(
        count_sparse_duplicates(df), F.lit(1), F.col("n_copies") - 1, "_copy"
    )
    return duplicates.drop("n_copies", "_copy")


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows ``added`` or ``removed`` between two snapshots, with their ``n_copies``.

    Both snapshots are aggregated in one signed count, which takes a single shuffle.
    """
    columns = list(map(quoted, old.columns))
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )
    net_changes = (
        signed.groupBy(columns).agg(F.sum("_sign").alias("_net")).where("_net <> 0")
    )
    return net_changes.selectExpr(
        *columns,
        "IF(_net > 0, 'added', 'removed') AS change_type",
        "abs(_net) AS n_copies",
    )
