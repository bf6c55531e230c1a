"""Streaming sinks that write to versioned tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.sources.tables import create_local_df
from atrium.sources.versioned import VersionedTable
from atrium.sources.workspace import materialize, scratch_scope
from atrium.streaming.totals import IncrementalAggregate


class DeduplicatedStream(NamedTuple):
    """A stream paired with the table that stores its distinct rows.

    Duplicates can arrive arbitrarily late, so every row must be retained. This state lives in the
    ``seen`` table rather than a state store: it uses no executor resources between batches, each
    batch is shuffled once, and all downstream consumers can share it.
    """

    stream: DataFrame
    seen: VersionedTable
    progress_dir: str

    def rows_since(self, version: int) -> DataFrame:
        """Return the rows added to ``seen`` after ``version``, or all rows for version 0."""
        if self.seen.version() == version:
            return create_local_df(self.seen.spark, [], self.stream.schema.toDDL())
        return self.seen.added_since(version) if version else self.seen.read()


def process_available_batches(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint_dir: str
) -> None:
    """Call ``batch_fn`` on each micro-batch of the data that has arrived since the last run.

    An interrupted batch is replayed, so ``batch_fn`` must be idempotent. Any scratch tables it
    creates are removed after each batch.
    """

    def process_with_cleanup(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            batch_fn(rows, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_running_totals(
    totals: DataFrame, table: VersionedTable, keys: Sequence[str], checkpoint_dir: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation after each batch; return the table.

    The rows are running totals, not increments, so replaying a batch is idempotent.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(materialize(updates_df), keys, {"batch_id": batch_id})

    process_available_batches(totals, upsert_batch, checkpoint_dir)
    if table.current() is None:
        table.publish(create_local_df(table.spark, [], totals.schema.toDDL()))
    return table.read()


def update_from_streams(
    sources: Sequence[DeduplicatedStream],
    table: VersionedTable,
    update_fn: Callable[..., tuple[DataFrame, set[str]]],
) -> DataFrame:
    """Update ``table`` after each micro-batch of each source, and return it.

    ``update_fn`` receives the table and each source's new distinct rows. It returns the replacement
    rows and the names of the partitions to overwrite. These are committed atomically with the
    source versions they reflect, so every step is safe to retry. Batches already consumed by a run
    for another table are applied in a single catch-up update.
    """

    def apply_pending_updates(batch_id: int | None) -> None:
        latest_commit = table.current()
        source_versions = [source.seen.version() for source in sources]
        applied_versions = (
            latest_commit["notes"]["seen_versions"]
            if latest_commit
            else [0] * len(sources)
        )
        if latest_commit is None or applied_versions != source_versions:
            rows, partitions = update_fn(
                table, *map(DeduplicatedStream.rows_since, sources, applied_versions)
            )
            commit_metadata = {"batch_id": batch_id, "seen_versions": source_versions}
            table.replace_partitions(rows, partitions, commit_metadata)

    def process_batch(
        dedup_table: VersionedTable, rows: DataFrame, batch_id: int
    ) -> None:
        dedup_table.append_unseen(rows, {"batch_id": batch_id})
        apply_pending_updates(batch_id)

    for source in sources:
        process_available_batches(
            source.stream, partial(process_batch, source.seen), source.progress_dir
        )
    with scratch_scope(table.spark):
        apply_pending_updates(None)
    return table.read()


def aggregate_distinct_rows(
    source: DeduplicatedStream, tally: IncrementalAggregate, table: VersionedTable
) -> DataFrame:
    """Incrementally aggregate a stream's distinct rows, rewriting only the affected partitions."""
    return update_from_streams([source], table, partial(_merge_aggregates, tally))


def _merge_aggregates(
    tally: IncrementalAggregate, table: VersionedTable, rows: DataFrame
) -> tuple[DataFrame, set[str]]:
    sums_df, affected_partitions = tally.sums(rows), set()
    if table.version():
        increments_df = materialize(sums_df)
        affected_partitions = table.partitions_of(increments_df)
        combined_df = increments_df.unionByName(
            table.read(partitions=affected_partitions).drop(*tally.ratios)
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in sums_df.columns
            if name not in tally.keys
        )
        sums_df = combined_df.groupBy(*tally.keys).agg(*sum_exprs)
    return (
        sums_df.withColumns({name: F.expr(sql) for name, sql in tally.ratios.items()}),
        affected_partitions,
    )
