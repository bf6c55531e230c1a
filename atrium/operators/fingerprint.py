"""Order-independent content fingerprints for detecting changes to a table or a group of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.names import quoted

# Sums of two 64-bit row hashes, each with a different seed.
_HASH_SUM_COLUMNS = ("_hash_1", "_hash_2")
_CHECKSUM_COLUMNS = ("n_rows", *_HASH_SUM_COLUMNS)


def fingerprints(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and ``fingerprint`` per group, or for the whole table without keys.

    Equal fingerprints imply the same multiset of rows, barring hash collisions. The hash detects
    accidental changes but is not cryptographically secure.
    """
    return _aggregate_checksums(df, keys).select(*keys, "n_rows", _fingerprint_expr())


def table_fingerprint(df: DataFrame, key: str, scope: str) -> DataFrame:
    """Fingerprint the whole table (``scope`` "table") and each non-null key in a single scan."""
    key_checksums = _aggregate_checksums(df, [key])
    zero_row = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        *(f"0L AS {name}" for name in _CHECKSUM_COLUMNS)
    )
    scopes = F.when(F.isnull(key), F.lit(["table"])).otherwise(F.lit(["table", scope]))
    return (
        key_checksums.unionByName(zero_row, allowMissingColumns=True)
        .withColumn("scope", F.explode(scopes))
        .groupBy("scope", F.when(F.col("scope") != "table", F.col(key)).alias(key))
        .agg(*(F.sum(name).alias(name) for name in _CHECKSUM_COLUMNS))
        .select("scope", key, "n_rows", _fingerprint_expr())
    )


def _aggregate_checksums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null flag per column to preserve column positions.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, df.columns))
    hash_sums = (
        F.expr(
            f"coalesce(sum(CAST(xxhash64({seed}, {hash_args}) AS DECIMAL(28, 0))), 0) AS {name}"
        )
        for seed, name in enumerate(_HASH_SUM_COLUMNS)
    )
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *hash_sums)


def _fingerprint_expr() -> Column:
    return F.md5(F.concat_ws(":", *_CHECKSUM_COLUMNS)).alias("fingerprint")
