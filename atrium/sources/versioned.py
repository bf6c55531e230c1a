"""Versioned Parquet tables with atomic commits and time travel."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from itertools import takewhile
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atrium.operators.relational import estimate_num_partitions, with_column_no_pushdown
from atrium.sources.files import CommitLog, list_names, escape_glob
from atrium.sources.workspace import short_lived_tables

log = logging.getLogger(__name__)

UNPARTITIONED = "'all'"

# Internal columns that determine a row's partition and sort order.
LAYOUT_COLUMNS = ["part", "_sort_key"]

# Maximum number of row hashes to broadcast when selecting candidate duplicates among existing
# rows. Above this limit, the hashes are packed into a Bloom filter of the same size.
MAX_BROADCAST_DIGESTS = 500_000


def hash_bucket_expr(column: str, n_buckets: int) -> str:
    """Return a SQL partition expression that hashes a column into ``n_buckets`` buckets."""
    return f"pmod(xxhash64({column}), {n_buckets})"


class VersionedTable:
    """A table whose versions are lists of Parquet folders tracked in a commit log.

    A commit writes new folders first and its log entry last, so an interrupted write leaves the
    previous version current. Data files are immutable, and versions share the folders of
    unchanged partitions. Only one writer is supported at a time; a concurrent writer fails.

    ``partition_by`` is a low-cardinality, non-null SQL expression, such as a week or a hash
    bucket. ``sort_by`` is a finer-grained one, such as the day, that orders rows within a file.
    Both are saved in the table metadata and apply to all later writes. Files also store each
    row's sort key and, if the table is ``hashed``, the row hash required by ``append_unseen``.

    ``append_unseen`` splits large partitions into files by ranges of the ``cluster_by`` columns
    (the sort key by default). This makes map-side aggregation on those columns effective.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str = UNPARTITIONED,
        sort_by: str = UNPARTITIONED,
        hashed: bool = True,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._journal = CommitLog(spark, f"{self.path}/journal")
        current = self.current()
        self.partition_by = current["partition_by"] if current else partition_by
        self.sort_by = current["sort_by"] if current else sort_by
        self.hashed = current.get("hashed", True) if current else hashed
        self.cluster_by = list(cluster_by) or ["_sort_key"]

    def current(self) -> dict[str, Any] | None:
        """Return the current version's commit log entry, or None before the first commit."""
        return self._journal.last()

    def version(self) -> int:
        """Return the current version number, or 0 before the first commit."""
        return (self.current() or {}).get("version", 0)

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions in the current version."""
        return set((self.current() or {}).get("folders", ()))

    def history(self) -> list[dict[str, Any]]:
        """Return all commit log entries, oldest first, each with its resulting ``version``."""
        return self._journal.entries()

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally limited to ``partitions``."""
        entry = self._entry(version)
        return self._scan(entry, _get_partition_folders(entry, partitions))

    def folders(self) -> list[str]:
        """Return the paths of the current version's data folders."""
        return [
            f"{self.path}/{folder}"
            for folder in sorted(_get_partition_folders(self._entry(None)))
        ]

    def added_since(self, version: int) -> DataFrame:
        """Return the rows added after ``version``, assuming only appends have occurred since."""
        newer_entries = takewhile(
            lambda entry: entry["version"] != version, self._journal.newest_first()
        )
        return self._scan(
            self._entry(None),
            [name for entry in newer_entries for name in entry["added"]],
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        if self.partition_by == UNPARTITIONED:
            return {"all"}
        partitions_df = df.select(F.expr(self.partition_by).cast("string")).distinct()
        return {name for (name,) in partitions_df.collect()}

    def arrange(self, df: DataFrame, n_rows: int, *keys: str | Column) -> DataFrame:
        """Range-partition ``df``, of roughly ``n_rows`` rows, by table partition and ``keys``.

        Adds ``LAYOUT_COLUMNS``. A DataFrame that retains them is written without repartitioning,
        so one shuffle serves both the write and any grouping that includes ``part`` and the keys.
        """
        n_tasks = estimate_num_partitions(self.spark, n_rows)
        return self._placed(df).repartitionByRange(n_tasks, "part", *keys)

    def publish(self, df: DataFrame, notes: dict[str, Any] | None = None) -> int:
        """Overwrite the table with ``df`` and return the new version number."""
        return self._commit("publish", self.current(), df, {}, notes)

    def append(self, df: DataFrame, notes: dict[str, Any] | None = None) -> int:
        """Append ``df`` to the table and return the new version number."""
        current = self.current()
        return self._commit(
            "append", current, df, current["folders"] if current else {}, notes
        )

    def append_unseen(self, df: DataFrame, notes: dict[str, Any] | None = None) -> int:
        """Append the distinct rows of ``df`` that are not already in the table.

        Existing rows are first probed by hash alone, pruned by partition and sort key. Full rows
        are read only for the folders and sort keys with a match, then deduplicated against the
        new rows in the same shuffle that lays out the files. ``df`` is evaluated several times.
        """
        if not self.hashed:
            raise ValueError(f"{self.path} holds no row hashes")
        layout_counts = self._placed(df).groupBy(LAYOUT_COLUMNS).count().collect()
        digest = F.xxhash64(*df.columns)
        with short_lived_tables(self.spark) as materialize_fn:
            candidates_df, n_candidates = self._alike(df, layout_counts, materialize_fn)
            combined_df = df.withColumn("_is_stored", F.lit(False)).unionByName(
                candidates_df.withColumn("_is_stored", F.lit(True))
            )
            n_rows = n_candidates + sum(n for _, _, n in layout_counts)
            repartitioned_df = self.arrange(
                combined_df, n_rows, *self.cluster_by, digest
            )
            hashed_df = repartitioned_df.withColumn("_digest", digest)
            deduplicated_df = hashed_df.groupBy(
                *df.columns, "_digest", *LAYOUT_COLUMNS
            ).agg(F.max("_is_stored").alias("_is_stored"))
            new_df = deduplicated_df.where("NOT _is_stored").drop(
                "_is_stored", "_digest"
            )
            return (
                self.append(new_df, notes)
                if self.version()
                else self.publish(new_df, notes)
            )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        notes: dict[str, Any] | None = None,
        adds_rows: bool = True,
    ) -> int:
        """Overwrite the given partitions with ``df`` and return the new version number.

        Set ``adds_rows`` to False when rewriting the same rows, so ``added_since`` omits them.
        """
        current = self.current()
        folders = current["folders"] if current else {}
        retained_folders = {
            name: paths for name, paths in folders.items() if name not in partitions
        }
        return self._commit(
            "replace" if adds_rows else "rewrite", current, df, retained_folders, notes
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], notes: dict[str, Any] | None = None
    ) -> int:
        """Replace existing rows that match ``df`` on ``keys``, and insert the remaining rows.

        Keys are SQL expressions compared with null-safe equality. The partitioning must depend
        only on the keys. ``df`` is evaluated several times, so it should be materialized.
        """
        if self.current() is None:
            return self.publish(df, notes)
        affected_partitions = self.partitions_of(df)
        key_columns = {f"_key_{i}": F.expr(sql) for i, sql in enumerate(keys)}
        existing_df = self.read(partitions=affected_partitions).withColumn(
            "_is_new", F.lit(False)
        )
        combined_df = existing_df.unionByName(df.withColumn("_is_new", F.lit(True)))

        # Salt null keys to avoid skew. This is only safe when no incoming row has a null key.
        has_null_key = F.expr(" OR ".join(f"({sql}) IS NULL" for sql in keys))
        if df.where(has_null_key).isEmpty():
            key_columns["_spread"] = F.when(has_null_key, F.xxhash64(*df.columns))
        is_replaced = F.max("_is_new").over(Window.partitionBy("part", *key_columns))
        merged_df = (
            self.arrange(
                combined_df.withColumns(key_columns), combined_df.count(), *key_columns
            )
            .withColumn("_is_replaced", is_replaced)
            .where("_is_new OR NOT _is_replaced")
            .drop(*key_columns, "_is_new", "_is_replaced")
        )
        return self.replace_partitions(merged_df, affected_partitions, notes)

    def revert(self, version: int) -> None:
        """Roll back to an earlier version. Later versions remain readable."""
        current = self._entry(None)
        log.info("Reverting %s to version %d", self.path, version)
        entry = {
            **self._entry(version),
            "action": "revert",
            "n_versions": current["n_versions"],
        }
        self._journal.append(entry, after=current["entry_no"])

    def _entry(self, version: int | None) -> dict[str, Any]:
        current = self.current()
        if current is None:
            raise LookupError(f"Nothing has been published at {self.path}")
        if version in (None, current["version"]):
            return current
        for entry in self._journal.newest_first():
            if entry["version"] == version:
                return entry
        raise LookupError(f"{self.path} has no version {version}")

    def _scan(
        self, entry: dict[str, Any], folders: Collection[str], extra_ddl: str = ""
    ) -> DataFrame:
        paths = (escape_glob(f"{self.path}/{folder}") for folder in sorted(folders))
        fields = [
            *StructType.fromJson(entry["schema"]),
            *(StructType.fromDDL(extra_ddl) if extra_ddl else ()),
        ]
        return self.spark.read.schema(StructType(fields)).parquet(*paths)

    def _alike(
        self,
        df: DataFrame,
        layout_counts: Sequence[Row],
        materialize_fn: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, int]:
        """Return a superset of the existing rows that duplicate ``df``, and its estimated count."""
        current = self.current()
        shared_partitions = self.partitions() & {row.part for row in layout_counts}
        if not shared_partitions:
            return df.limit(0), 0

        def scan_by_sort_keys(
            folders: Collection[str], key_counts: Sequence[Row]
        ) -> DataFrame:
            existing_df = self._scan(
                current, folders, "_digest bigint, _sort_key string"
            )
            return existing_df.where(
                F.col("_sort_key").isin([key for _, key, _ in key_counts])
            )

        digests_df = self._placed(df).where(F.col("part").isin(*shared_partitions))
        digests_df = digests_df.select(F.xxhash64(*df.columns).alias("_digest"))
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -4), "/", 3
        )
        pruned_df = scan_by_sort_keys(
            _get_partition_folders(current, shared_partitions), layout_counts
        )
        n_digests = sum(n for part, _, n in layout_counts if part in shared_partitions)
        n_tasks = estimate_num_partitions(self.spark, pruned_df.count() + n_digests)
        hits_df = materialize_fn(
            with_column_no_pushdown(pruned_df, "_folder", folder)
            .select("_digest", "_folder", "_sort_key")
            .repartition(n_tasks, "_digest")
            .join(
                digests_df.repartition(n_tasks, "_digest").hint("merge"),
                "_digest",
                "left_semi",
            )
        )
        hit_counts = hits_df.groupBy("_folder", "_sort_key").count().collect()
        candidates_df = scan_by_sort_keys(
            {unquote(folder) for folder, _, _ in hit_counts}, hit_counts
        )
        if (n_hits := sum(n for _, _, n in hit_counts)) > MAX_BROADCAST_DIGESTS:
            prefiltered_df = _prefilter_by_digest(
                candidates_df, hits_df, materialize_fn
            )
            return prefiltered_df.select(df.columns), prefiltered_df.count()
        matched_df = candidates_df.join(
            F.broadcast(hits_df.select("_digest")), "_digest", "left_semi"
        )
        return matched_df.select(df.columns), n_hits

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            F.expr(self.sort_by).cast("string").alias("_sort_key"),
            F.expr(self.partition_by).cast("string").alias("part"),
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write uncommitted data files and return the new folder for each partition."""
        batch_dir = f"data/{uuid.uuid4().hex}"
        columns = df.drop(*LAYOUT_COLUMNS).columns
        if set(LAYOUT_COLUMNS) <= set(df.columns):
            # Sorting groups similar rows, improving compression on disk and in downstream shuffles.
            prepared_df = df.sortWithinPartitions(*LAYOUT_COLUMNS, *columns)
        elif self.partition_by == UNPARTITIONED:
            prepared_df = self._placed(df)
        else:
            # Rebalance to split large partitions across tasks and write small ones as single files.
            prepared_df = (
                self._placed(df)
                .hint("rebalance", "part")
                .sortWithinPartitions(LAYOUT_COLUMNS)
            )
        digest_columns = [F.xxhash64(*columns).alias("_digest")] if self.hashed else []
        output_df = prepared_df.select(*columns, *digest_columns, *LAYOUT_COLUMNS)
        output_df.write.partitionBy("part").parquet(f"{self.path}/{batch_dir}")
        names = list_names(self.spark, f"{self.path}/{batch_dir}")
        return {
            n.removeprefix("part="): f"{batch_dir}/{n}"
            for n in names
            if n.startswith("part=")
        }

    def _commit(
        self,
        action: str,
        base_entry: dict[str, Any] | None,
        df: DataFrame,
        retained_folders: dict[str, list[str]],
        notes: dict[str, Any] | None,
    ) -> int:
        version = base_entry["n_versions"] + 1 if base_entry else 1
        log.info("Writing version %d of %s", version, self.path)
        added_folders = self._write(df)
        updated_folders = {
            part: [*retained_folders.get(part, []), path]
            for part, path in added_folders.items()
        }
        entry = {
            "action": action,
            "version": version,
            "n_versions": version,
            "partition_by": self.partition_by,
            "sort_by": self.sort_by,
            "hashed": self.hashed,
            "schema": df.drop(*LAYOUT_COLUMNS).schema.jsonValue(),
            "folders": {**retained_folders, **updated_folders},
            "added": [] if action == "rewrite" else list(added_folders.values()),
            "notes": notes or {},
        }
        self._journal.append(entry, after=base_entry["entry_no"] if base_entry else 0)
        return version


def _prefilter_by_digest(
    df: DataFrame, hits_df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep rows whose ``_digest`` may be in ``hits_df``, using a broadcast Bloom filter.

    This avoids shuffling ``df``, but the result can include false positives.
    """
    word_index = F.pmod(F.shiftright("_digest", 18), max(MAX_BROADCAST_DIGESTS, 1))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int((_digest >> {n}) & 63))" for n in (0, 6, 12))
    )
    bloom_df = materialize_fn(
        hits_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _get_partition_folders(
    entry: dict[str, Any], partitions: Collection[str] | None = None
) -> set[str]:
    return {
        folder
        for partition, folders in entry["folders"].items()
        if partitions is None or partition in partitions
        for folder in folders
    }
