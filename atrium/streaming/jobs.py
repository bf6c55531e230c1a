"""Streaming jobs that incrementally update output tables from a data directory.

Checkpoints are stored under ``out_dir``. Rerunning a job with the same ``out_dir`` resumes it and
reads only unprocessed files. Jobs that deduplicate their input share one deduplication table, so
under the same ``out_dir`` they must run one at a time, and each file is read only once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from atrium.plans.updates import get_traffic_table
from atrium.sources.tables import load_tables, make_current
from atrium.sources.versioned import VersionedTable
from atrium.sources.workspace import JobOutputs, scratch_scope
from atrium.streaming import shares, spells, totals
from atrium.streaming.feeds import try_stream_in_place, replay_as_stream
from atrium.streaming.ingest import incremental_clean, land_in_batches
from atrium.streaming.sinks import (
    DeduplicatedStream,
    update_from_streams,
    upsert_running_totals,
    aggregate_distinct_rows,
)

# The daily totals keep one state row per day, so a few state partitions suffice on any cluster.
DAILY_STATE_PARTITIONS = 2

# By default, a new table gets one bucket per this many shuffle partitions.
PARTITIONS_PER_BUCKET = 100

# Cluster each week's readings by location so partial aggregation reduces them before the shuffle.
_LOCATION_KEYS = {"fact_stores": ["mall_id", "store_code"], "fact_malls": ["mall_id"]}


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_deliveries: int = 2,
) -> DataFrame:
    """Clean and ingest new store traffic files, and return the full table.

    Raw files in the data directory are streamed in place. New files in ``raw_csv_records`` are
    landed in ``n_deliveries`` batches, and the stream runs after each batch.
    """
    tables = load_tables(spark, data_dir)
    outputs = JobOutputs(spark, data_dir, out_dir)
    table = get_traffic_table(spark, outputs.path("intermediate", "fact_stores"))
    quarantine_dir = outputs.path("quarantine", "fact_stores_stream")
    checkpoint_dir = outputs.path("progress", "ingest_fact_stores")
    if tables.stored_at("raw_csv_records") is None:
        incremental_clean(
            "fact_stores", data_dir, table, quarantine_dir, checkpoint_dir
        )
    else:
        raw_dir = outputs.path("raw", "fact_stores")
        records = tables["raw_csv_records"].where("table_name = 'fact_stores'")
        manifest = VersionedTable(
            spark, outputs.path("progress", "landed", "fact_stores")
        )
        with scratch_scope(spark):
            for uncommitted_dirs in land_in_batches(
                records, raw_dir, manifest, n_deliveries
            ):
                incremental_clean(
                    "fact_stores",
                    raw_dir,
                    table,
                    quarantine_dir,
                    checkpoint_dir,
                    ignored_folders=uncommitted_dirs,
                )
    make_current(spark, table.path)
    return table.read()


def stream_daily_footfall(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the portfolio's daily footfall from mall readings, including all late data."""
    outputs = JobOutputs(spark, data_dir, out_dir)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", DAILY_STATE_PARTITIONS)
    stream = replay_as_stream(
        load_tables(session, data_dir),
        "fact_malls",
        outputs.path("feeds", "fact_malls"),
    )
    daily_totals = totals.daily_footfall(stream)
    table = VersionedTable(spark, outputs.path("processed", "daily_footfall"))
    return upsert_running_totals(
        daily_totals, table, ["visit_date"], outputs.path("progress", "daily_footfall")
    )


def stream_store_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Update each store's traffic KPIs from deduplicated readings."""
    outputs = JobOutputs(spark, data_dir, out_dir)
    kpis_df = _aggregate_store_readings(
        outputs, "store_kpis", totals.store_kpis(), n_buckets
    )
    return kpis_df.select(
        "store_code", "n_rows", "visits", "capture_rate", "dwell_minutes"
    )


def stream_category_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Update the weekly entries per mall and category from store readings."""
    outputs = JobOutputs(spark, data_dir, out_dir)
    with scratch_scope(spark):
        aggregate = totals.category_traffic(load_tables(spark, data_dir)["dim_blocks"])
        return _aggregate_store_readings(
            outputs, "category_traffic", aggregate, n_buckets
        )


def stream_reporting_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Update each counter's spells of consecutive reporting days; late rows can merge spells."""
    outputs = JobOutputs(spark, data_dir, out_dir)
    path = outputs.path("processed", "reporting_spells")
    table = spells.open_spell_table(
        spark, path, n_buckets or _get_default_bucket_count(spark)
    )
    return update_from_streams(
        [_create_deduplicated_stream(outputs, "fact_stores")],
        table,
        spells.extend_spells,
    )


def stream_footfall_share(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Update each store's share of its mall's daily footfall, regardless of arrival order."""
    outputs = JobOutputs(spark, data_dir, out_dir)
    path = outputs.path("processed", "footfall_share")
    table = shares.open_share_table(
        spark, path, n_buckets or _get_default_bucket_count(spark)
    )
    mall_stream, store_stream = (
        _create_deduplicated_stream(outputs, name)
        for name in ("fact_malls", "fact_stores")
    )
    return update_from_streams(
        [mall_stream, store_stream],
        table,
        partial(shares.join_new_readings, mall_stream.seen),
    )


def _aggregate_store_readings(
    outputs: JobOutputs,
    output_name: str,
    aggregate: totals.IncrementalAggregate,
    n_buckets: int | None,
) -> DataFrame:
    partitioning = aggregate.partitioning(
        n_buckets or _get_default_bucket_count(outputs.spark)
    )
    table = VersionedTable(
        outputs.spark, outputs.path("processed", output_name), partitioning
    )
    return aggregate_distinct_rows(
        _create_deduplicated_stream(outputs, "fact_stores"), aggregate, table
    )


def _create_deduplicated_stream(
    outputs: JobOutputs, table_name: str
) -> DeduplicatedStream:
    """Create a deduplicated traffic stream, staging a copy only if it cannot be read in place."""
    tables = load_tables(outputs.spark, outputs.data_dir)
    stream = try_stream_in_place(tables, table_name)
    source_type = "folder"
    if stream is None:
        stream = replay_as_stream(tables, table_name, outputs.path("feeds", table_name))
        source_type = "copy"
    path = outputs.path("intermediate", f"seen_{table_name}")
    dedup_table = get_traffic_table(outputs.spark, path, _LOCATION_KEYS[table_name])
    return DeduplicatedStream(
        stream,
        dedup_table,
        outputs.path("progress", f"{table_name}_from_{source_type}"),
    )


def _get_default_bucket_count(spark: SparkSession) -> int:
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions // PARTITIONS_PER_BUCKET, 1)
