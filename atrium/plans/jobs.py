"""Jobs that load, clean, version and update the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.functions.measures import sum_or_zero
from atrium.operators import fingerprint, relational
from atrium.plans import updates
from atrium.plans.layers import Layers, clean_table
from atrium.quality.integrity import summarize_date_strings
from atrium.series import daily
from atrium.session import run_concurrently
from atrium.sources.raw import parse_stored_records
from atrium.sources.tables import load_tables, make_current, select_tables, write_table
from atrium.sources.versioned import VersionedTable
from atrium.sources.workspace import JobOutputs, materialize


def raw_to_intermediate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    fmt: str = "csv",
) -> DataFrame:
    """Cast, rename and deduplicate the raw data of all seven tables, and return a cleaning report.

    Tables whose raw files have not changed since the last run into ``out_dir`` are skipped.
    """
    layers = Layers(spark, data_dir, out_dir, fmt)
    return layers.cleaning_report(layers.clean(strict=strict))


def raw_to_mall_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "csv"
) -> DataFrame:
    """Clean the raw block and footfall files and build the per-mall summary from them."""
    layers = Layers(spark, data_dir, out_dir, fmt)
    layers.clean(["dim_blocks", "fact_malls"])
    layers.summarize()
    return layers.summary()


def ingest_dim_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw block files into typed, deduplicated rows and quarantine rejected records."""
    parsed = parse_stored_records(
        load_tables(spark, data_dir)["raw_csv_records"], "dim_blocks"
    )
    quarantine_path = JobOutputs(spark, data_dir, out_dir).path(
        "quarantine", "dim_blocks.parquet"
    )
    write_table(parsed.rejected(), quarantine_path)
    return clean_table(parsed.accepted(), "dim_blocks")


def clean_fact_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the store traffic and write it as Parquet, since downstream jobs scan it."""
    return _build_cleaned_table(spark, data_dir, out_dir, "fact_stores", "parquet")


def clean_fact_malls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and write the mall traffic."""
    return _build_cleaned_table(spark, data_dir, out_dir, "fact_malls", "parquet")


def clean_dim_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the block dimension, export it as CSV and return the table read back."""
    return _build_cleaned_table(spark, data_dir, out_dir, "dim_blocks", "csv")


def clean_dim_malls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the mall dimension, export it as CSV and return the table read back."""
    return _build_cleaned_table(spark, data_dir, out_dir, "dim_malls", "csv")


def clean_fact_sri_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and write the sustainability scores."""
    return _build_cleaned_table(spark, data_dir, out_dir, "fact_sri_scores", "parquet")


def clean_store_financials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and write the financial statements."""
    return _build_cleaned_table(spark, data_dir, out_dir, "store_financials", "parquet")


def clean_cross_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and write the co-visit counts; reversed pairs are not treated as duplicates."""
    return _build_cleaned_table(spark, data_dir, out_dir, "cross_visits", "parquet")


def parse_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write both traffic tables with parsed dates, and report how each date string was parsed.

    Rows with an invalid date are quarantined; with ``strict`` they fail the job before it writes.
    """
    outputs = JobOutputs(spark, data_dir, out_dir)
    tables = select_tables(load_tables(spark, data_dir), ["fact_stores", "fact_malls"])
    date_summaries = {name: summarize_date_strings(df) for name, df in tables.items()}
    report = materialize(relational.union_with_label(date_summaries, "table_name"))
    if strict and (invalid := report.where("NOT is_valid").first()):
        raise ValueError(f"Invalid date in {invalid.table_name}: {invalid.date_text!r}")

    writes = []
    for name, df in tables.items():
        parsed = daily.parse_dates(df.withColumn("text", F.col("date")), strict=False)
        invalid = F.expr("date IS NULL AND text IS NOT NULL")
        rejected = parsed.where(invalid).withColumn("date", F.col("text")).drop("text")
        writes += [
            (
                parsed.where(~invalid).drop("text"),
                outputs.path("processed", f"dated_{name}.parquet"),
            ),
            (rejected, outputs.path("quarantine", f"undated_{name}.parquet")),
        ]
    run_concurrently(spark, lambda args: write_table(*args), writes)
    return report


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the block and traffic tables, overall and per mall, for change detection."""
    table_names = ["dim_blocks", "dim_blocks_v2", "fact_stores", "fact_malls"]
    fingerprints = {
        name: fingerprint.table_fingerprint(df, "mall_id", scope="mall")
        for name, df in select_tables(load_tables(spark, data_dir), table_names).items()
    }
    return relational.union_with_label(fingerprints, "table_name")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added and removed between the old and new block snapshots."""
    tables = load_tables(spark, data_dir)
    return relational.snapshot_diff(tables["dim_blocks"], tables["dim_blocks_v2"])


def refresh_changed_malls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the block table from the new snapshot, cleaning only changed malls.

    If the table does not exist yet, the old snapshot is published first.
    """
    tables = load_tables(spark, data_dir)
    path = JobOutputs(spark, data_dir, out_dir).path("intermediate", "dim_blocks")
    block_table = updates.get_block_table(spark, path, tables["dim_blocks"])
    if block_table.current() is None:
        updates.publish_blocks(block_table, tables["dim_blocks"])
    statuses = updates.refresh_blocks(block_table, tables["dim_blocks_v2"])
    make_current(spark, path)
    return statuses


def merge_store_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of corrections and new days into the store traffic table.

    The cleaned store traffic is loaded into the table first, unless an earlier run did so.
    """
    tables = load_tables(spark, data_dir)
    outputs = JobOutputs(spark, data_dir, out_dir)
    traffic_table = updates.get_traffic_table(
        spark, outputs.path("intermediate", "fact_stores")
    )
    updates.load_base_readings(traffic_table, tables["fact_stores"])
    rejected = updates.upsert_readings(traffic_table, tables["fact_stores_updates"])
    write_table(rejected, outputs.path("quarantine", "fact_stores_updates.parquet"))
    make_current(spark, traffic_table.path)
    return traffic_table.read()


def restore_table_version(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the old and new block snapshots as versions, then roll back to the old one.

    Returns the row count and area per mall after each step, and for the rolled-back version.
    """
    tables = load_tables(spark, data_dir)
    path = JobOutputs(spark, data_dir, out_dir).path(
        "intermediate", "dim_blocks_versions"
    )
    block_table = VersionedTable(spark, path)
    snapshots = {}
    first_version = block_table.publish(clean_table(tables["dim_blocks"], "dim_blocks"))
    snapshots["first"] = block_table.read()
    second_version = block_table.publish(
        clean_table(tables["dim_blocks_v2"], "dim_blocks")
    )
    snapshots["second"] = block_table.read()
    block_table.revert(first_version)
    snapshots["restored"] = block_table.read()
    snapshots["kept"] = block_table.read(second_version)
    return (
        relational.drop_null_rows(
            relational.union_with_label(snapshots, "reading"), "mall_id"
        )
        .groupBy("reading", "mall_id")
        .agg(F.count("*").alias("n_rows"), sum_or_zero("gla").alias("total_gla"))
    )


def _build_cleaned_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str, fmt: str
) -> DataFrame:
    target_path = JobOutputs(spark, data_dir, out_dir).path(
        "intermediate", f"{table}.{fmt}"
    )
    cleaned = write_table(
        clean_table(load_tables(spark, data_dir).as_stored(table), table), target_path
    )
    make_current(spark, target_path)
    return cleaned
