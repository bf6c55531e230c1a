"""Join safety checks: key uniqueness, referential integrity and data coverage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.dates import parse_date, parse_date_sql
from atrium.operators.relational import (
    drop_null_rows,
    lookup_join,
    union_with_label,
    union_all,
)
from atrium.sources.tables import Tables, create_local_df
from atrium.sources.workspace import materialize
from atrium.stores.master import get_store_attributes, filter_valid_scores

# The expected unique key of each table, as SQL expressions.
BUSINESS_KEYS = {
    "dim_malls": ("id",),
    "dim_blocks": ("block_id",),
    "fact_stores": (parse_date_sql(), "block_id", "store_code"),
    "fact_malls": (parse_date_sql(), "mall_id"),
    "fact_sri_scores": ("store_code",),
    "store_financials": ("codstr",),
    "cross_visits": (
        "IF(store_code_1 < store_code_2, store_code_1, store_code_2)",
        "IF(store_code_1 < store_code_2, store_code_2, store_code_1)",
    ),
}

# Maps each mall or store foreign key to the parent column it references.
FOREIGN_KEYS = {
    "dim_blocks.mall_id": "dim_malls.id",
    "fact_stores.mall_id": "dim_malls.id",
    "fact_malls.mall_id": "dim_malls.id",
    "fact_stores.store_code": "dim_blocks.store_code",
    "fact_sri_scores.store_code": "dim_blocks.store_code",
    "store_financials.codstr": "dim_blocks.store_code",
    "cross_visits.store_code_1": "dim_blocks.store_code",
    "cross_visits.store_code_2": "dim_blocks.store_code",
}


@dataclass(frozen=True)
class KeyConflicts:
    """A one-row ``summary`` of a table's keys, and the distinct ``rows`` that share a key."""

    summary: DataFrame
    rows: DataFrame


def key_conflicts(df: DataFrame, table_name: str) -> KeyConflicts:
    """Find business keys shared by multiple distinct rows, which would cause join fan-out."""
    key_cols = {
        f"_key_{i}": F.expr(sql) for i, sql in enumerate(BUSINESS_KEYS[table_name])
    }
    key_counts_df = (
        df.distinct()
        .withColumns(key_cols)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    has_key_sql = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    # Keep one row per conflicting key and reduce all other keys to counts.
    key_stats_df = materialize(
        key_counts_df.selectExpr(
            "*", f"{has_key_sql} AS keyed", f"{has_key_sql} AND n_rows > 1 AS conflict"
        )
        .groupBy(
            "keyed",
            "conflict",
            *(F.expr(f"IF(conflict, {k}, NULL) AS {k}") for k in key_cols),
        )
        .agg(F.count("*").alias("n_keys"), F.sum("n_rows").alias("n_rows"))
    )
    summary_df = key_stats_df.selectExpr(
        "sum(n_rows) FILTER (WHERE NOT keyed) AS keyless_rows",
        "sum(n_keys) FILTER (WHERE keyed) AS n_keys",
        "sum(n_keys) FILTER (WHERE conflict) AS conflicting_keys",
        "sum(n_rows) FILTER (WHERE conflict) AS conflicting_rows",
    )
    # Deduplicate before the join so that a heavily duplicated row cannot cause skew.
    conflicts_df = lookup_join(
        df.distinct().withColumns(key_cols),
        key_stats_df.select(*key_cols),
        list(key_cols),
        "left_semi",
    )
    return KeyConflicts(summary_df.fillna(0), conflicts_df.drop(*key_cols))


def validate_joins(tables: Tables) -> DataFrame:
    """Count null and orphan child rows, and unreferenced and duplicate parent keys, per foreign key.

    Duplicate rows count once. Each table is scanned once and reduced to counts per key value.
    Child and parent keys are then compared in a single aggregation instead of one join per key.
    """
    key_values_df = union_all(
        _extract_key_values(tables[name], name) for name in _get_foreign_key_tables()
    )
    findings_df = (
        key_values_df.groupBy("child_column", "key")
        .agg(
            F.expr("count_if(is_child) AS n_child"),
            F.expr("count_if(NOT is_child) AS n_parent"),
        )
        .withColumn("known", F.isnotnull("key"))
        .groupBy("child_column")
        .agg(
            F.expr("sum(n_child) AS child_rows"),
            F.expr("sum(n_child) FILTER (WHERE NOT known) AS null_rows"),
            F.expr("sum(n_child) FILTER (WHERE known AND n_parent = 0) AS orphan_rows"),
            F.expr("count_if(known AND n_parent = 0) AS orphan_keys"),
            F.expr("count_if(known AND n_child = 0) AS unreferenced_keys"),
            F.expr("count_if(known AND n_parent > 1) AS repeated_parent_keys"),
        )
    )
    foreign_keys_df = create_local_df(
        key_values_df.sparkSession,
        FOREIGN_KEYS.items(),
        "child_column string, parent_column string",
    )
    return foreign_keys_df.join(findings_df, "child_column", "left").fillna(0)


def blocks_per_store(fact_stores: DataFrame) -> DataFrame:
    """Count the distinct blocks on which each store has readings."""
    grouped_by_store = drop_null_rows(fact_stores, "store_code").groupBy("store_code")
    return grouped_by_store.agg(F.count_distinct("block_id").alias("n_blocks"))


def multi_block_store_units(fact_stores: DataFrame, dim_blocks: DataFrame) -> DataFrame:
    """Return the ``dim_blocks`` rows of stores that have readings on more than one block."""
    store_flags_df = fact_stores.groupBy("store_code").agg(
        F.expr("min(block_id) < max(block_id) AS many")
    )
    return lookup_join(
        dim_blocks, store_flags_df.where("many"), ["store_code"], "left_semi"
    )


def summarize_date_strings(df: DataFrame) -> DataFrame:
    """Return each distinct date string with its row count and, if valid, its parsed date."""
    date_counts_df = (
        drop_null_rows(df, "date").groupBy(F.col("date").alias("date_text")).count()
    )
    return date_counts_df.withColumn("parsed_date", parse_date("date_text")).selectExpr(
        "date_text",
        "parsed_date IS NOT NULL AS is_valid",
        "parsed_date",
        "count AS n_rows",
    )


def data_coverage_report(tables: Tables) -> DataFrame:
    """Count each mall's stores: in total, with each kind of data, and with all kinds."""
    exploded_store_codes = F.explode(F.array("store_code_1", "store_code_2"))
    stores_by_flag = {
        "with_gla": drop_null_rows(tables["dim_blocks"], "gla").select("store_code"),
        "with_traffic": drop_null_rows(tables["fact_stores"], "people_in").select(
            "store_code"
        ),
        "with_sales": drop_null_rows(tables["store_financials"], "sales_r12m").select(
            "codstr"
        ),
        "with_sri": filter_valid_scores(tables["fact_sri_scores"]).select("store_code"),
        "with_cross_visits": (
            tables["cross_visits"]
            .where("total_cross_visits > 0")
            .select(exploded_store_codes)
        ),
    }
    flags_df = (
        union_with_label(
            {flag: df.toDF("store_code") for flag, df in stores_by_flag.items()}, "kind"
        )
        .groupBy("store_code")
        .agg(
            *(F.expr(f"bool_or(kind = '{flag}') AS {flag}") for flag in stores_by_flag)
        )
    )
    return (
        drop_null_rows(get_store_attributes(tables["dim_blocks"]), "mall_id")
        .join(flags_df, "store_code", "left")
        .withColumn("with_all", F.least(*stores_by_flag))
        .groupBy("mall_id")
        .agg(
            F.count("*").alias("n_stores"),
            *(F.count_if(flag).alias(flag) for flag in [*stores_by_flag, "with_all"]),
        )
    )


def _get_foreign_key_tables() -> list[str]:
    return sorted(
        {
            column.split(".")[0]
            for key_pair in FOREIGN_KEYS.items()
            for column in key_pair
        }
    )


def _extract_key_values(df: DataFrame, table_name: str) -> DataFrame:
    """Return one key value per distinct row and foreign key involving the table as child or parent."""
    struct_exprs = [
        f"struct('{child}' AS child_column, {column.split('.')[1]} AS key,"
        f" {column == child} AS is_child)"
        for child, parent in FOREIGN_KEYS.items()
        for column in (child, parent)
        if column.startswith(f"{table_name}.")
    ]
    return df.distinct().selectExpr(f"inline(array({', '.join(struct_exprs)}))")
