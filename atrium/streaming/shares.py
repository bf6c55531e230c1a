"""Each store's share of its mall's daily footfall, joining two streams in any arrival order.

State for both sides is partitioned by week. The store-side state is the share table itself, whose
entry counts are additive across batches. The mall-side state is the deduplicated mall readings.
Each side is aggregated to one row per day before the join, so restated mall rows never fan out a
store's entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.series.daily import with_visit_date, mall_days
from atrium.sources.versioned import LAYOUT_COLUMNS, VersionedTable
from atrium.streaming.weeks import week_partition_expr, week_of

_STORE_DAY_KEYS = ["mall_id", "store_code", "visit_date"]
_MALL_DAY_KEYS = ["mall_id", "visit_date"]
_SHARE_EXPR = "IF(mall_people_in > 0, store_people_in / mall_people_in, NULL)"


def open_share_table(
    spark: SparkSession, path: str, n_buckets: int = 1
) -> VersionedTable:
    """Open the share table, partitioned so that a mall reading affects only one partition."""
    return VersionedTable(
        spark,
        path,
        week_partition_expr("visit_date", "mall_id", n_buckets),
        hashed=False,
    )


def compute_footfall_shares(fact_stores: DataFrame, fact_malls: DataFrame) -> DataFrame:
    """Divide each store's daily entries by its mall's; null unless the mall count is positive."""
    return _add_footfall_share(
        _sum_daily_store_entries(fact_stores.distinct()), fact_malls
    )


def join_new_readings(
    seen_malls: VersionedTable,
    table: VersionedTable,
    malls: DataFrame,
    stores: DataFrame,
) -> tuple[DataFrame, set[str]]:
    """Return the replacement rows and names of the share partitions affected by new readings.

    ``seen_malls`` is a traffic table that must already contain the new ``malls`` readings. A store
    row is written immediately, with a null share if its mall has not reported, and is updated
    whenever the mall does. New and existing rows are combined by mall and day in a single shuffle,
    which also determines the file layout.
    """
    store_entries = _select_store_readings(stores)
    affected_partitions = set()
    if table.partitions():
        affected_partitions = table.partitions() & table.partitions_of(
            with_visit_date(malls)
        )
    affected_partitions |= table.partitions_of(store_entries)
    if seen_malls.version():
        malls = seen_malls.read(partitions=set(map(week_of, affected_partitions)))
    n_rows = stores.count() + malls.count()
    if table.version():
        existing_df = table.read(partitions=affected_partitions).select(
            store_entries.columns
        )
        store_entries = store_entries.unionByName(existing_df)
        n_rows = n_rows + existing_df.count()

    mall_footfall = with_visit_date(
        drop_null_rows(malls, "mall_id", "people_in")
    ).selectExpr("mall_id", "visit_date", "people_in AS mall_people_in")
    # Mall readings form their own group, with a null store_code.
    combined_df = store_entries.unionByName(mall_footfall, allowMissingColumns=True)
    mall_people_in = F.max("mall_people_in").over(
        Window.partitionBy(*_MALL_DAY_KEYS, "part")
    )
    shares_df = (
        table.arrange(combined_df, n_rows, *_MALL_DAY_KEYS)
        .groupBy(*_STORE_DAY_KEYS, *LAYOUT_COLUMNS)
        .agg(
            F.sum("store_people_in").alias("store_people_in"),
            F.avg("mall_people_in").alias("mall_people_in"),
        )
        .withColumn("mall_people_in", mall_people_in)
        .withColumn("footfall_share", F.expr(_SHARE_EXPR))
    )
    return drop_null_rows(shares_df, "store_code"), affected_partitions


def _select_store_readings(readings: DataFrame) -> DataFrame:
    valid_df = with_visit_date(
        drop_null_rows(readings, "mall_id", "store_code", "people_in")
    )
    return valid_df.selectExpr(*_STORE_DAY_KEYS, "people_in AS store_people_in")


def _sum_daily_store_entries(readings: DataFrame) -> DataFrame:
    by_store_day = _select_store_readings(readings).groupBy(_STORE_DAY_KEYS)
    return by_store_day.agg(F.sum("store_people_in").alias("store_people_in"))


def _add_footfall_share(
    store_entries: DataFrame, mall_readings: DataFrame
) -> DataFrame:
    mall_footfall = mall_days(mall_readings).withColumnRenamed(
        "people_in", "mall_people_in"
    )
    return lookup_join(store_entries, mall_footfall, _MALL_DAY_KEYS).withColumn(
        "footfall_share", F.expr(_SHARE_EXPR)
    )
