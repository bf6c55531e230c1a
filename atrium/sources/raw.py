"""Parse raw CSV records, cast fields by position and validate them against the data dictionary.

Input is either Latin-1 files in a raw folder or the ``raw_csv_records`` table, which stores such
files with one record per row. Both are parsed into ``ParsedRecords``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.dictionary import SOURCE_TABLES, column_names
from atrium.functions.fields import count_fields, is_missing, cast_fields
from atrium.operators.relational import lookup_join
from atrium.sources.csv import QUOTE_OPTIONS, VERBATIM_OPTIONS
from atrium.sources.landing import extract_source_file_name, extract_table_name
from atrium.sources.records import RAW_ENCODING, Scan, split_records, filter_scan
from atrium.sources.workspace import materialize

WRONG_COLUMN_COUNT = "wrong_column_count"
TOO_MANY_FIELDS = "too_many_fields"
MISTYPED_FIELD = "mistyped_field"
UNCLOSED_QUOTE = "unclosed_quote"

# Spark's CSV parser puts the text of a record with too few or too many fields in this column.
_CORRUPT_RECORD_COL = "_uneven_record"
_PARSER_OPTIONS = {
    **QUOTE_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}


class LayoutError(ValueError):
    """A source file has the wrong column count, a record with extra fields or an unclosed quote."""


@dataclass(frozen=True)
class ParsedRecords:
    """Parsed data records and per-file validation counts for one table.

    ``records`` has the table's typed columns and ``file_name``, plus the rejection ``reason`` and
    ``record`` text, which are null for accepted records. ``files`` has each file's header column
    count (``n_columns``), its record count (``n_records``), and the counts of records with too
    many fields, an unclosed quote, or any error.
    """

    table: str
    records: DataFrame
    files: DataFrame

    def accepted(self) -> DataFrame:
        """Return the typed rows that conform to the data dictionary, including duplicates."""
        return self.records.where("reason IS NULL").select(column_names(self.table))

    def rejected(self) -> DataFrame:
        """Return the invalid records with their file name and rejection reason, for quarantine.

        A header-only file with the wrong column count is reported with a null record.
        """
        is_invalid_header_only = f"n_columns <> {len(column_names(self.table))} AND coalesce(n_records, 0) = 0"
        header_only_df = self.files.where(is_invalid_header_only).select(
            "file_name", F.lit(WRONG_COLUMN_COUNT), F.lit(None)
        )
        invalid_df = self.records.where("reason IS NOT NULL")
        return invalid_df.select("file_name", "reason", "record").union(header_only_df)

    def counts(self) -> dict[str, int]:
        """Return the data record counts ``rows_read`` and ``rows_rejected``."""
        rejected_expr = (
            f"IF(n_columns <=> {len(column_names(self.table))}, n_faulty, n_records)"
        )
        agg_exprs = (
            "sum(n_records) AS rows_read",
            f"sum({rejected_expr}) AS rows_rejected",
        )
        return self.files.selectExpr(*agg_exprs).fillna(0).first().asDict()

    def require_layout(self) -> None:
        """Raise ``LayoutError`` for any validation error other than a type mismatch."""
        layout_error = _layout_error_reason(
            self.table, unclosed="n_unclosed > 0", too_long="n_long > 0"
        )
        if (
            invalid_file := self.files.select("file_name", layout_error)
            .dropna()
            .first()
        ):
            raise LayoutError(
                f"{invalid_file[0]} does not fit {self.table}: {invalid_file[1]}"
            )


def decode_records(raw_csv_records: DataFrame) -> DataFrame:
    """Decode the Latin-1 bytes of stored records into a ``record`` column."""
    record = F.decode("record_bytes", RAW_ENCODING).alias("record")
    return raw_csv_records.select("table_name", "file_name", "record_no", record)


def get_header_records(raw_csv_records: DataFrame) -> DataFrame:
    """Return the decoded header of each stored file that has one."""
    return decode_records(raw_csv_records.where("record_no = 0")).drop("record_no")


def get_data_records(raw_csv_records: DataFrame) -> DataFrame:
    """Return the decoded stored records, excluding headers and blank lines."""
    records_df = raw_csv_records.where("record_no <> 0 AND length(record_bytes) > 0")
    # Records compress well, so a table with few input splits can still take minutes to parse.
    n_cores = records_df.sparkSession.sparkContext.defaultParallelism
    if records_df.rdd.getNumPartitions() < n_cores:
        records_df = records_df.repartition(n_cores, "file_name", "record_no")
    return decode_records(records_df)


def count_header_columns(raw_csv_records: DataFrame) -> DataFrame:
    """Return ``n_columns`` per stored file, materialized to give the join planner its size."""
    n_columns = count_fields("record").alias("n_columns")
    return materialize(
        get_header_records(raw_csv_records).select("file_name", n_columns)
    )


def parse_stored_records(raw_csv_records: DataFrame, table: str) -> ParsedRecords:
    """Parse and validate the stored records of one source table."""
    stored_df = raw_csv_records.where(F.col("table_name") == table)
    data_df = get_data_records(stored_df).selectExpr(
        "file_name", "record", "false AS unclosed"
    )
    typed_df = materialize(_parse_and_cast(data_df, table))
    headers_df = count_header_columns(stored_df)
    file_stats_df = typed_df.groupBy("file_name").agg(*_record_count_aggs(table))
    records_df = lookup_join(typed_df, headers_df, ["file_name"])
    return ParsedRecords(
        table,
        _add_rejection_reason(records_df, table),
        file_stats_df.join(headers_df, "file_name", "full"),
    )


def parse_raw_files(scan: Scan, table: str) -> ParsedRecords:
    """Parse and validate one table's files from ``scan_lines``. Each file starts with a header."""
    table_scan = filter_scan(
        scan,
        lambda df: df.where(extract_table_name(F.col("_metadata.file_path")) == table),
    )
    typed_df = materialize(_parse_and_cast(split_records(table_scan), table))
    file_stats_df = typed_df.groupBy("path").agg(
        extract_source_file_name(F.col("path")).alias("file_name"),
        F.min("position").alias("header"),
        F.min_by("n_fields", "position").alias("n_columns"),
        *_record_count_aggs(table, header_by="position"),
    )
    file_stats_df = materialize(file_stats_df)
    records_df = lookup_join(typed_df, file_stats_df, ["path"]).where(
        "position IS DISTINCT FROM header"
    )
    return ParsedRecords(table, _add_rejection_reason(records_df, table), file_stats_df)


def _build_string_schema(table: str) -> str:
    return ", ".join(
        f"{name} string" for name in [*column_names(table), _CORRUPT_RECORD_COL]
    )


def _to_csv_record(table: str) -> Column:
    return F.to_csv(
        F.struct(*column_names(table)), {**QUOTE_OPTIONS, **VERBATIM_OPTIONS}
    )


def _parse_and_cast(records_df: DataFrame, table: str) -> DataFrame:
    """Parse each ``record`` into typed columns and add ``n_fields`` and ``mistyped``.

    Other columns pass through unchanged.
    """
    col_types = SOURCE_TABLES[table]
    passthrough_cols = records_df.drop("record").columns
    fields = F.from_csv("record", _build_string_schema(table), _PARSER_OPTIONS)
    fragment = F.expr("IF(unclosed, record, NULL) AS _fragment")
    parsed_df = records_df.select(
        *passthrough_cols, fragment, F.inline(F.array(fields))
    )
    cols_by_type = {
        dtype: [name for name in col_types if col_types[name] == dtype]
        for dtype in col_types.values()
    }
    cast_df = parsed_df.withColumns(
        {
            f"_{dtype}s": cast_fields(cols_by_type[dtype], dtype)
            for dtype in cols_by_type
        }
    )
    value_exprs = {
        name: f"_{dtype}s[{cols_by_type[dtype].index(name)}]"
        for name, dtype in col_types.items()
    }
    cast_failures = (
        F.expr(f"{value_exprs[name]} IS NULL") & ~is_missing(name) for name in col_types
    )
    serialized_record = F.when(F.col("mistyped"), _to_csv_record(table))
    return cast_df.withColumn("mistyped", F.greatest(*cast_failures)).select(
        *passthrough_cols,
        *(F.expr(f"{value_exprs[name]} AS {name}") for name in col_types),
        "mistyped",
        F.coalesce(count_fields(_CORRUPT_RECORD_COL), F.lit(len(col_types))).alias(
            "n_fields"
        ),
        F.coalesce("_fragment", _CORRUPT_RECORD_COL, serialized_record).alias("record"),
    )


def _record_count_aggs(table: str, header_by: str | None = None) -> list[Column]:
    """Return aggregate expressions for a file's record and error counts.

    If ``header_by`` is given, the first record ordered by that column is excluded as the header.
    """
    too_long = f"n_fields > {len(column_names(table))}"
    is_invalid = f"{too_long} OR unclosed OR mistyped"
    conditions = {
        "n_records": "true",
        "n_long": too_long,
        "n_unclosed": "unclosed",
        "n_faulty": is_invalid,
    }
    aggs = []
    for name, condition in conditions.items():
        header_count = f"min_by(int({condition}), {header_by})" if header_by else "0"
        aggs.append(F.expr(f"count_if({condition}) - {header_count} AS {name}"))
    return aggs


def _layout_error_reason(table: str, unclosed: str, too_long: str) -> Column:
    return (
        F.when(
            ~F.col("n_columns").eqNullSafe(len(column_names(table))), WRONG_COLUMN_COUNT
        )
        .when(F.expr(unclosed), UNCLOSED_QUOTE)
        .when(F.expr(too_long), TOO_MANY_FIELDS)
    )


def _add_rejection_reason(records_df: DataFrame, table: str) -> DataFrame:
    """Add a rejection ``reason`` (null if valid) to typed records with their file's ``n_columns``."""
    columns = column_names(table)
    layout_error = _layout_error_reason(
        table, unclosed="unclosed", too_long=f"n_fields > {len(columns)}"
    )
    reason = layout_error.when(F.col("mistyped"), MISTYPED_FIELD)
    record = F.when(reason.isNotNull(), F.coalesce("record", _to_csv_record(table)))
    return records_df.select(
        *columns, "file_name", reason.alias("reason"), record.alias("record")
    )
