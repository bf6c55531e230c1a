"""Incremental updates to stored tables that rewrite only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.functions.dates import parse_date_sql
from atrium.operators.fingerprint import fingerprints
from atrium.operators.relational import lookup_join, union_with_label
from atrium.plans.layers import clean_table
from atrium.quality.integrity import BUSINESS_KEYS
from atrium.sources.tables import read_table, write_table
from atrium.sources.versioned import VersionedTable, hash_bucket_expr
from atrium.sources.workspace import materialize

# Partition readings by week (starting Monday), so loading recent days does not rewrite older weeks.
WEEK_PARTITION_SQL = f"coalesce(string(trunc({parse_date_sql()}, 'week')), 'undated')"
DAY_PARTITION_SQL = f"coalesce(string({parse_date_sql()}), 'undated')"

# Upper limit on the block table's bucket count, which is otherwise about one per mall.
MAX_MALL_BUCKETS = 4096

_FINGERPRINT_SCHEMA = "mall_id bigint, fingerprint string"


def get_traffic_table(
    spark: SparkSession, path: str, cluster_by: Sequence[str] = ()
) -> VersionedTable:
    """Return the versioned table of cleaned counter readings."""
    return VersionedTable(
        spark, path, WEEK_PARTITION_SQL, DAY_PARTITION_SQL, cluster_by=cluster_by
    )


def get_block_table(
    spark: SparkSession, path: str, snapshot_df: DataFrame
) -> VersionedTable:
    """Return the versioned table of cleaned blocks, hash-bucketed by mall.

    A new table gets about one bucket per mall in ``snapshot_df``, so that refreshing a subset of
    malls rewrites few unrelated ones.
    """
    n_malls = snapshot_df.agg(F.approx_count_distinct("mall_id")).first()[0]
    return VersionedTable(
        spark, path, hash_bucket_expr("mall_id", min(n_malls + 1, MAX_MALL_BUCKETS))
    )


def load_base_readings(table: VersionedTable, fact_stores: DataFrame) -> None:
    """Load the cleaned base readings once, even if other jobs have already written to the table."""
    if not any(commit["notes"].get("is_base") for commit in table.history()):
        table.append_unseen(fact_stores, {"is_base": True})


def upsert_readings(table: VersionedTable, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into the stored readings, keyed on date, block and store.

    Returns the rows that were rejected because part of the key is null or invalid.
    The operation is idempotent.
    """
    key_exprs = BUSINESS_KEYS["fact_stores"]
    has_complete_key = F.expr(" AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs))
    table.upsert(
        materialize(clean_table(updates_df.where(has_complete_key), "fact_stores")),
        key_exprs,
    )
    return updates_df.where(~has_complete_key).withColumn(
        "reason", F.lit("incomplete_key")
    )


def publish_blocks(table: VersionedTable, snapshot_df: DataFrame) -> None:
    """Clean and publish a full block snapshot, with a fingerprint of each mall's raw rows."""
    table.publish(
        clean_table(snapshot_df, "dim_blocks"), _write_fingerprints(table, snapshot_df)
    )


def refresh_blocks(table: VersionedTable, snapshot_df: DataFrame) -> DataFrame:
    """Refresh a published block table from a new full snapshot, cleaning only the changed malls.

    The previous snapshot is not needed because its fingerprints are committed with the table.
    Returns each mall's ``status`` and its row counts before and after the refresh. Rows with a
    null ``mall_id`` form one group.
    """
    before_df = table.read()
    old_metadata = table.current()["notes"]
    new_metadata = _write_fingerprints(table, snapshot_df)
    status_df = materialize(_compare_fingerprints(table, old_metadata, new_metadata))

    changed_malls_df = status_df.where("status <> 'unchanged'").select("mall_id")
    if affected_partitions := table.partitions_of(changed_malls_df):
        updates_df = lookup_join(
            snapshot_df, changed_malls_df, ["mall_id"], "left_semi", match_nulls=True
        )
        existing_df = table.read(partitions=affected_partitions)
        unchanged_df = lookup_join(
            existing_df, changed_malls_df, ["mall_id"], "left_anti", match_nulls=True
        )
        merged_df = unchanged_df.unionByName(clean_table(updates_df, "dim_blocks"))
        table.replace_partitions(merged_df, affected_partitions, new_metadata)

    row_counts_df = (
        union_with_label({"before": before_df, "after": table.read()}, "state")
        .groupBy("mall_id")
        .agg(
            *(
                F.expr(f"count_if(state = '{s}') AS rows_{s}")
                for s in ("before", "after")
            )
        )
    )
    return lookup_join(status_df, row_counts_df, ["mall_id"], match_nulls=True)


def _write_fingerprints(
    table: VersionedTable, snapshot_df: DataFrame
) -> dict[str, str]:
    """Write per-mall fingerprints under the table path and return metadata with their location."""
    relative_path = f"fingerprints/{uuid.uuid4().hex}"
    write_table(fingerprints(snapshot_df, ["mall_id"]), f"{table.path}/{relative_path}")
    return {"fingerprints": relative_path}


def _compare_fingerprints(
    table: VersionedTable, old_metadata: dict, new_metadata: dict
) -> DataFrame:
    def read_fingerprints(metadata: dict) -> DataFrame:
        return read_table(
            table.spark, f"{table.path}/{metadata['fingerprints']}", _FINGERPRINT_SCHEMA
        )

    status_sql = """
        CASE WHEN bool_and(delivery = 'new') THEN 'new'
             WHEN bool_and(delivery = 'old') THEN 'removed'
             WHEN min(fingerprint) = max(fingerprint) THEN 'unchanged'
             ELSE 'changed' END AS status"""
    combined_df = union_with_label(
        {
            "old": read_fingerprints(old_metadata),
            "new": read_fingerprints(new_metadata),
        },
        "delivery",
    )
    return combined_df.groupBy("mall_id").agg(F.expr(status_sql))
