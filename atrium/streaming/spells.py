"""Each counter's spells (consecutive reporting days), as session windows that accept late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.operators.relational import drop_null_rows
from atrium.series.daily import with_visit_date
from atrium.sources.versioned import VersionedTable
from atrium.sources.workspace import materialize
from atrium.streaming.weeks import get_partition_bucket, week_partition_expr, week_of

_SPELL_KEYS = ["block_id", "spell_start"]


def open_spell_table(
    spark: SparkSession, path: str, n_buckets: int = 1
) -> VersionedTable:
    """Open the spell table, partitioned by end week so ongoing spells share the latest week."""
    return VersionedTable(
        spark, path, week_partition_expr("spell_end", "block_id", n_buckets)
    )


def reporting_spells(fact_stores: DataFrame) -> DataFrame:
    """Return each block's runs of consecutive reporting days, with distinct row and entry counts."""
    return _merge(_to_single_day_spells(fact_stores.distinct()))


def extend_spells(
    table: VersionedTable, readings: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Return the replacement rows and names of the partitions affected by new distinct readings.

    A reading can only fall within, extend or bridge spells that end on or after the previous day,
    so earlier weekly partitions are pruned. The batch's days are merged with each other first, so
    only spells are materialized and joined.
    """
    new_spells = _merge(_to_single_day_spells(readings))
    if not table.version():
        return new_spells, set()
    new_spells = materialize(new_spells)
    prior_day_partitions = table.partitions_of(
        new_spells.withColumn("spell_end", F.date_sub("spell_start", 1))
    )
    min_week_by_bucket = {
        get_partition_bucket(name): week_of(name)
        for name in sorted(prior_day_partitions, reverse=True)
    }
    candidate_partitions = {
        name
        for name in table.partitions()
        if get_partition_bucket(name) in min_week_by_bucket
        and week_of(name) >= min_week_by_bucket[get_partition_bucket(name)]
    }

    date_bounds = new_spells.groupBy("block_id").agg(
        F.expr("min(spell_start) - 1 AS eve"), F.expr("max(spell_end) + 1 AS morrow")
    )
    affected_spells = materialize(
        table.read(partitions=candidate_partitions)
        .join(date_bounds, "block_id")
        .where("spell_end >= eve AND spell_start <= morrow")
        .select(new_spells.columns)
    )
    merged_spells = materialize(_merge(affected_spells.unionByName(new_spells)))
    affected_partitions = table.partitions_of(
        affected_spells.unionByName(merged_spells)
    )
    unchanged_spells = table.read(partitions=affected_partitions).join(
        affected_spells, _SPELL_KEYS, "left_anti"
    )
    return unchanged_spells.unionByName(merged_spells), affected_partitions


def _to_single_day_spells(readings: DataFrame) -> DataFrame:
    """Aggregate to one spell per block and day, which bounds the rows to merge per counter."""
    return (
        with_visit_date(drop_null_rows(readings, "block_id"))
        .groupBy("block_id", "visit_date")
        .agg(F.count("*").alias("n_rows"), F.sum("people_in").alias("visits"))
        .selectExpr(
            *("block_id", "visit_date AS spell_start", "visit_date AS spell_end"),
            *("1 AS n_days", "n_rows", "visits"),
        )
    )


def _merge(spells: DataFrame) -> DataFrame:
    """Merge each block's overlapping or adjacent spells using a session window.

    A session stays open until noon on the day after a spell ends. Days are always 24 hours long,
    regardless of time zone.
    """
    start_ts = F.timestamp_seconds(F.unix_date("spell_start").cast("bigint") * 86_400)
    session_window = F.session_window(
        start_ts, F.make_interval(hours=24 * F.col("n_days") + 12)
    )
    return (
        spells.groupBy("block_id", session_window)
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.expr("datediff(max(spell_end), min(spell_start)) + 1 AS n_days"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("visits").alias("visits"),
        )
        .drop("session_window")
    )
