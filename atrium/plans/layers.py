"""Build the intermediate layer from raw files, and the processed summary from that layer."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.dictionary import SOURCE_TABLES, column_names, table_schema
from atrium.malls.profiles import mall_summary
from atrium.operators.relational import rename_positional
from atrium.plans.stages import Stage, StageResult, run_stage
from atrium.quality.profiles import column_cardinality
from atrium.session import run_concurrently
from atrium.sources.files import (
    CommitLog,
    describe_output,
    list_files,
    listing_summary_aggs,
    escape_glob,
)
from atrium.sources.landing import land_records, extract_table_name
from atrium.sources.raw import parse_raw_files
from atrium.sources.records import Scan, scan_lines
from atrium.sources.tables import (
    load_tables,
    make_current,
    read_table,
    create_local_df,
    write_table,
)
from atrium.sources.workspace import JobOutputs, materialize, scratch_scope

log = logging.getLogger(__name__)

FORMATS = ("csv", "parquet")


def clean_table(df: DataFrame, table: str) -> DataFrame:
    """Rename a typed table's columns by position to match the data dictionary, and deduplicate.

    Values are not trimmed, parsed or validated, so cleaning is idempotent.
    """
    return rename_positional(df, column_names(table)).distinct()


class Layers:
    """Builds the data layers for one data directory under a single output root.

    The data directory holds raw CSV files, or the ``raw_csv_records`` table, whose files are first
    landed under ``raw/``. The root also contains ``intermediate/``, ``quarantine/``, ``processed/``
    and ``stages/``, which logs the inputs and outputs of each stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        fmt: str = "csv",
    ):
        if fmt not in FORMATS:
            raise ValueError(
                f"Intermediate tables are written as one of {FORMATS}, not {fmt}"
            )
        self.spark = spark
        self.data_dir = data_dir
        self.outputs = JobOutputs(spark, data_dir, out_dir)
        self.fmt = fmt

    def land(self, tables: Iterable[str] = SOURCE_TABLES) -> str:
        """Return the raw directory, first landing ``raw_csv_records`` if that table is the source.

        Each snapshot of the records lands in its own directory, so landed files are immutable. A
        directory is committed only once complete, so output of an interrupted run is never read.
        """
        catalog = load_tables(self.spark, self.data_dir)
        records_path = catalog.stored_at("raw_csv_records")
        if records_path is None:
            return self.data_dir
        table_names = sorted(tables)
        file_stats = (
            list_files(self.spark, [records_path]).agg(*listing_summary_aggs()).first()
        )
        source = {"tables": table_names, "digest": file_stats.digest}
        commit_log = CommitLog(self.spark, self.outputs.path("stages", "landing"))
        for entry in commit_log.newest_first():
            if entry["source"] == source:
                return self.outputs.path("raw", entry["folder"])
        dir_name = f"landing-{uuid.uuid4().hex}"
        records = catalog["raw_csv_records"]
        land_records(
            records.where(F.col("table_name").isin(table_names)),
            self.outputs.path("raw", dir_name),
        )
        commit_log.append({"source": source, "folder": dir_name})
        return self.outputs.path("raw", dir_name)

    def clean(
        self, tables: Iterable[str] = SOURCE_TABLES, strict: bool = False
    ) -> dict[str, StageResult]:
        """Refresh the intermediate tables, running one stage per table.

        Rejected records are quarantined. With ``strict``, a wrong column count, an oversized record
        or an unclosed quote raises ``LayoutError`` before that table is modified.
        """
        table_names = list(tables)
        raw_dir = self.land(table_names)
        listing = list_files(self.spark, [raw_dir]).withColumn(
            "table", extract_table_name(F.col("path"))
        )
        stats_df = (
            listing.where(F.col("table").isin(table_names))
            .groupBy("table")
            .agg(*listing_summary_aggs())
        )
        file_stats = {row.table: row.asDict() for row in stats_df.collect()}
        if raw_dir == self.data_dir and (
            missing := [name for name in table_names if name not in file_stats]
        ):
            raise FileNotFoundError(
                f"{raw_dir} holds no <table>_v<number>.csv for {missing}"
            )
        line_scan = scan_lines(self.spark, [raw_dir])

        def run_cleaning_stage(name: str) -> StageResult:
            with scratch_scope(self.spark):
                result = self._run(
                    self._cleaning_stage(
                        name, line_scan, file_stats.get(name, {}), strict
                    )
                )
            make_current(self.spark, self._path_of(name))
            return result

        return dict(
            zip(
                table_names,
                run_concurrently(self.spark, run_cleaning_stage, table_names),
            )
        )

    def summarize(self) -> StageResult:
        """Refresh the processed mall summary from the intermediate tables."""
        source_tables = ("dim_blocks", "fact_malls")
        inputs = {
            path: describe_output(self.spark, path)
            for path in map(self._path_of, source_tables)
        }

        def write_summary() -> dict:
            summary = mall_summary(*map(self.intermediate, source_tables))
            return {"rows_written": write_table(summary, self._summary_path()).count()}

        return self._run(
            Stage("mall_summary", inputs, [self._summary_path()], write_summary)
        )

    def intermediate(self, table: str) -> DataFrame:
        """Read a cleaned table from the intermediate layer."""
        return read_table(self.spark, self._path_of(table), table_schema(table))

    def summary(self) -> DataFrame:
        """Read the mall summary from the processed layer."""
        return self.spark.read.parquet(escape_glob(self._summary_path()))

    def cleaning_report(self, results: dict[str, StageResult]) -> DataFrame:
        """Report rows read, rejected and written, with filled and distinct counts per column."""
        get_row_counts = itemgetter("rows_read", "rows_rejected", "rows_written")
        rows = [
            (
                table,
                column,
                *get_row_counts(result.figures),
                *result.figures["columns"].get(column, (0, 0)),
            )
            for table, result in results.items()
            for column in column_names(table)
        ]
        schema = (
            "table_name string, column_name string, rows_read bigint, rows_rejected bigint, "
            "rows_written bigint, n_filled bigint, n_distinct bigint"
        )
        return create_local_df(self.spark, rows, schema)

    def _cleaning_stage(
        self, table: str, line_scan: Scan, file_stats: dict, strict: bool
    ) -> Stage:
        target_path = self._path_of(table)
        quarantine_path = self.outputs.path("quarantine", f"{table}.parquet")

        def clean_and_write() -> dict:
            log.info(
                "Reading %d raw file(s) of %s", file_stats.get("n_files", 0), table
            )
            parsed = parse_raw_files(line_scan, table)
            if strict:
                parsed.require_layout()
            cleaned = materialize(clean_table(parsed.accepted(), table))
            actions = (
                lambda: write_table(cleaned, target_path),
                lambda: write_table(parsed.rejected(), quarantine_path),
                lambda: column_cardinality(cleaned).collect(),
                parsed.counts,
            )
            *_, column_stats, row_counts = run_concurrently(
                self.spark, lambda action: action(), actions
            )
            columns = column_names(table)
            return {
                **row_counts,
                "rows_written": column_stats[0].n_rows if column_stats else 0,
                "columns": {
                    columns[c.column_no - 1]: [c.n_filled, c.n_distinct]
                    for c in column_stats
                },
            }

        settings = {"strict": strict, "schema": table_schema(table)}
        inputs = {f"raw files of {table}": file_stats}
        return Stage(
            f"clean_{table}",
            inputs,
            [target_path, quarantine_path],
            clean_and_write,
            settings,
        )

    def _run(self, stage: Stage) -> StageResult:
        return run_stage(self.spark, stage, self.outputs.path("stages"))

    def _path_of(self, table: str) -> str:
        return self.outputs.path("intermediate", f"{table}.{self.fmt}")

    def _summary_path(self) -> str:
        return self.outputs.path("processed", "mall_summary.parquet")
