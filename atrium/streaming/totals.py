"""Aggregations maintained by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import paired_sum, effective_weight
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.series.daily import with_visit_date
from atrium.sources.versioned import UNPARTITIONED, hash_bucket_expr
from atrium.sources.workspace import materialize
from atrium.stores.master import get_store_attributes


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregation that can be updated from new rows without rescanning earlier input.

    ``sums`` aggregates to one row per ``keys``; its other columns must be additive across batches.
    ``ratios`` are SQL expressions over those sums, stored alongside them. ``period`` is a SQL
    expression over the keys that partitions the totals by time.
    """

    keys: Sequence[str]
    sums: Callable[[DataFrame], DataFrame]
    ratios: Mapping[str, str] = field(default_factory=dict)
    period: str = UNPARTITIONED

    def partitioning(self, n_buckets: int) -> str:
        """Return a partition expression that splits each period into ``n_buckets`` hash buckets."""
        return f"concat({self.period}, '_', {hash_bucket_expr(', '.join(self.keys), n_buckets)})"


def daily_footfall(fact_malls: DataFrame) -> DataFrame:
    """Compute the daily count, sum and mean of entries, batch or streaming. Includes duplicates."""
    return (
        with_visit_date(fact_malls)
        .groupBy("visit_date")
        .agg(
            F.count("people_in").alias("n_readings"),
            F.sum("people_in").alias("total_people_in"),
            F.avg("people_in").alias("avg_people_in"),
        )
    )


def store_kpis() -> IncrementalAggregate:
    """Define the per-store aggregate of reading count, visits, capture rate and dwell time."""

    def compute_sums(readings: DataFrame) -> DataFrame:
        dwell_weight = effective_weight("store_average_dwell_time", "people_in")
        return (
            drop_null_rows(readings, "store_code")
            .groupBy("store_code")
            .agg(
                F.count("*").alias("n_rows"),
                F.sum("people_in").alias("visits"),
                paired_sum("people_in", "people_window_flow").alias("entered"),
                paired_sum("people_window_flow", "people_in").alias("passed"),
                F.sum(dwell_weight).alias("timed_visits"),
                F.sum(dwell_weight * F.col("store_average_dwell_time")).alias(
                    "minutes"
                ),
            )
        )

    ratios = {
        "capture_rate": "try_divide(entered, passed)",
        "dwell_minutes": "try_divide(minutes, timed_visits)",
    }
    return IncrementalAggregate(["store_code"], compute_sums, ratios)


def category_traffic(dim_blocks: DataFrame) -> IncrementalAggregate:
    """Define the aggregate of reading count and entries per mall, top-level category and week.

    Unknown or unlabelled stores are grouped under a null category. Readings are pre-aggregated by
    store and week before the label join, as the label table may be too large to broadcast.
    """
    keys = ["mall_id", "bl1_label", "week_start"]
    labels = materialize(
        get_store_attributes(dim_blocks).select("store_code", "bl1_label")
    )

    def compute_sums(readings: DataFrame) -> DataFrame:
        weekly_store_totals = (
            with_visit_date(drop_null_rows(readings, "mall_id"))
            .groupBy(
                "mall_id",
                "store_code",
                F.trunc("visit_date", "week").alias("week_start"),
            )
            .agg(F.count("*").alias("n_rows"), F.sum("people_in").alias("visits"))
        )
        return (
            lookup_join(weekly_store_totals, labels, ["store_code"])
            .groupBy(keys)
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("visits").alias("visits"))
        )

    return IncrementalAggregate(keys, compute_sums, period="trunc(week_start, 'MM')")
