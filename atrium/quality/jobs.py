"""Jobs that produce data quality reports for a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.dictionary import SOURCE_TABLES
from atrium.operators import relational
from atrium.quality import deliveries, integrity, outages, profiles
from atrium.series import daily
from atrium.session import run_concurrently
from atrium.sources.tables import load_tables, select_tables, write_table
from atrium.sources.workspace import JobOutputs


def table_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the source tables: columns, types, non-null counts and duplicate row counts.

    Also writes a five-row preview of each table.
    """
    tables = select_tables(load_tables(spark, data_dir))
    preview_path = JobOutputs(spark, data_dir, out_dir).path(
        "reports", "previews.parquet"
    )
    write_table(profiles.preview(spark, tables), preview_path)
    overviews = {name: profiles.table_overview(df) for name, df in tables.items()}
    return relational.union_with_label(overviews, "table_name")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source table."""
    tables = select_tables(load_tables(spark, data_dir))
    shapes = {name: profiles.table_shape(df) for name, df in tables.items()}
    return relational.union_with_label(shapes, "table_name")


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type and non-null count. Unlike ``table_overview``, shuffles no rows."""
    tables = select_tables(load_tables(spark, data_dir))
    column_stats = {name: profiles.table_info(df) for name, df in tables.items()}
    return relational.union_with_label(column_stats, "table_name")


def duplicate_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the duplicate rows that cleaning will drop, and return those in ``dim_blocks``.

    ``fact_stores`` is excluded from the report because of its size.
    """
    outputs = JobOutputs(spark, data_dir, out_dir)
    table_names = [name for name in SOURCE_TABLES if name != "fact_stores"]
    tables = select_tables(load_tables(spark, data_dir), table_names)

    def write_report(name: str) -> DataFrame:
        output_path = outputs.path("reports", "duplicate_rows", f"{name}.parquet")
        return write_table(relational.duplicate_rows(tables[name]), output_path)

    return run_concurrently(spark, write_report, table_names)[
        table_names.index("dim_blocks")
    ]


def blocks_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks on which each store has readings, sorted in descending order."""
    counts_df = integrity.blocks_per_store(load_tables(spark, data_dir)["fact_stores"])
    return relational.sort_rows(counts_df, ["n_blocks", "store_code"], descending=True)


def multi_block_store_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units of stores with readings on multiple blocks, for investigation."""
    tables = load_tables(spark, data_dir)
    return integrity.multi_block_store_units(
        tables["fact_stores"], tables["dim_blocks"]
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each source file from its values alone."""
    return deliveries.infer_column_types(
        load_tables(spark, data_dir)["raw_csv_records"]
    )


def validate_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source files for unexpected headers and records with too few or too many fields."""
    return deliveries.validate_file_layout(
        load_tables(spark, data_dir)["raw_csv_records"]
    )


def validate_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the missing, mistyped and out-of-range values in each source column.

    Also writes each invalid field with its file name and record number.
    """
    result = deliveries.validate_values(load_tables(spark, data_dir)["raw_csv_records"])
    output_path = JobOutputs(spark, data_dir, out_dir).path(
        "reports", "faulty_fields.parquet"
    )
    write_table(result.findings, output_path)
    return result.summary


def validate_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a join on mall or store would drop and the keys that would cause fan-out."""
    return integrity.validate_joins(load_tables(spark, data_dir))


def key_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the business keys with conflicting rows in each table, and write those rows."""
    outputs = JobOutputs(spark, data_dir, out_dir)
    tables = select_tables(load_tables(spark, data_dir))

    def report_conflicts(name: str) -> DataFrame:
        conflicts = integrity.key_conflicts(tables[name], name)
        write_table(
            conflicts.rows, outputs.path("reports", "key_conflicts", f"{name}.parquet")
        )
        return conflicts.summary

    return relational.union_with_label(
        dict(zip(tables, run_concurrently(spark, report_conflicts, tables))),
        "table_name",
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each numeric measure, with exact quartiles."""
    return profiles.profile_tables(load_tables(spark, data_dir))


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost, approximate profile of each mall's store traffic using sketches."""
    fact_stores = load_tables(spark, data_dir)["fact_stores"]
    measures = profiles.MEASURES["fact_stores"]
    return profiles.profile_columns_approx(fact_stores, measures, ["mall_id"])


def flag_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Return the readings whose ``people_in`` count is an IQR outlier for their store."""
    fact_stores = load_tables(spark, data_dir)["fact_stores"]
    reading_cols = ["date", "mall_id", "block_id", "store_code", "people_in"]
    outliers_df = profiles.flag_outliers(fact_stores, "people_in", ["store_code"], k)
    return outliers_df.select(*reading_cols, "lower_fence", "upper_fence", "side")


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mall and store counter outages, as ranges of consecutive days without a reading."""
    tables = load_tables(spark, data_dir)

    def find_gaps(table_name: str, key_col: str) -> DataFrame:
        return daily.coverage_gaps(tables[table_name], [key_col]).withColumnRenamed(
            key_col, "entity_id"
        )

    gaps_by_entity_type = {
        "mall": find_gaps("fact_malls", "mall_id"),
        "store": find_gaps("fact_stores", "store_code"),
    }
    return relational.union_with_label(gaps_by_entity_type, "entity_type")


def gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the days of each gap in a store's readings to mall-level or store-level outages."""
    tables = load_tables(spark, data_dir)
    return outages.gap_causes(tables["fact_stores"], tables["fact_malls"])


def data_coverage_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a report of how many stores in each mall have the data required for the KPIs."""
    output_path = JobOutputs(spark, data_dir, out_dir).path(
        "reports", "data_coverage.parquet"
    )
    return write_table(
        integrity.data_coverage_report(load_tables(spark, data_dir)), output_path
    )
