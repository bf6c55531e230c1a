"""Data dictionary with the schema of every table. All columns are nullable."""

from __future__ import annotations

# Schemas of the seven source tables, in CSV column order.
SOURCE_TABLES: dict[str, dict[str, str]] = {
    "dim_malls": {
        "id": "bigint",
        "country": "string",
        "mall_name": "string",
        "opening_hour": "string",
        "closing_hour": "string",
    },
    "dim_blocks": {
        "mall_id": "bigint",
        "block_id": "bigint",
        "block_type": "string",
        "store_code": "bigint",
        "store_name": "string",
        "retailer_code": "bigint",
        "bl1_label": "string",
        "bl2_label": "string",
        "bl3_label": "string",
        "gla": "double",
        "gla_category": "string",
    },
    "fact_stores": {
        "date": "string",
        "mall_id": "bigint",
        "block_id": "bigint",
        "store_code": "bigint",
        "retailer_id": "bigint",
        "people_in": "bigint",
        "people_window_flow": "bigint",
        "store_average_dwell_time": "double",
        "store_median_dwell_time": "double",
        "shopping_average_dwell_time": "double",
        "average_visited_stores": "double",
    },
    "fact_malls": {
        "date": "string",
        "mall_id": "bigint",
        "people_in": "bigint",
        "average_dwell_time": "double",
        "dwell_time_sample": "bigint",
        "median_dwell_time": "double",
    },
    "fact_sri_scores": {
        "store_code": "bigint",
        "sri_score": "double",
    },
    "store_financials": {
        "codstr": "bigint",
        "cur_code": "string",
        "sales_r12m": "double",
        "total_costs_r12m": "double",
    },
    "cross_visits": {
        "store_code_1": "bigint",
        "store_code_2": "bigint",
        "total_cross_visits": "bigint",
    },
}

# The source tables plus later updates, raw CSV records and tenant-mix planning inputs.
TABLES: dict[str, dict[str, str]] = {
    **SOURCE_TABLES,
    "dim_blocks_v2": SOURCE_TABLES["dim_blocks"],
    "fact_stores_updates": SOURCE_TABLES["fact_stores"],
    "raw_csv_records": {
        "file_name": "string",
        "table_name": "string",
        "record_no": "bigint",
        "record_bytes": "binary",
    },
    "mix_rules": {
        "rule_id": "bigint",
        "mall_id": "bigint",
        "rule_type": "string",
        "bl1_label": "string",
        "threshold": "double",
    },
    "mix_changes": {
        "scenario_id": "bigint",
        "mall_id": "bigint",
        "change_type": "string",
        "store_code": "bigint",
    },
}

# Category hierarchy columns, from coarsest to finest.
CATEGORY_LEVELS = ("bl1_label", "bl2_label", "bl3_label")

# Minimum and maximum valid sustainability rating.
SRI_RANGE = (0, 100)

# Minimum gross leasable area of an anchor store, in square metres.
ANCHOR_GLA = 1500.0


def column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return list(TABLES[table])


def table_schema(table: str) -> str:
    """Return a table's schema as a Spark DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in TABLES[table].items())
