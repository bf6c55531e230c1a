"""Validation of source CSV files before ingestion.

All checks read ``raw_csv_records``. Records are parsed within their input partitions and only
counts are shuffled, so a single large file does not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.dictionary import SOURCE_TABLES, SRI_RANGE
from atrium.functions import fields
from atrium.operators.relational import lookup_join, with_column_no_pushdown
from atrium.sources.raw import (
    get_data_records,
    get_header_records,
    count_header_columns,
)
from atrium.sources.tables import build_data_dictionary
from atrium.sources.workspace import materialize


@dataclass(frozen=True)
class ValueValidationResult:
    """Counts per column in ``summary``, and each mistyped or out-of-range field in ``findings``."""

    summary: DataFrame
    findings: DataFrame


def infer_column_types(raw_csv_records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Records with more fields than the header are excluded. Empty columns default to double.
    """
    records_df = _with_header_column_count(raw_csv_records).where(
        "n_fields <= n_columns"
    )
    # Count by type first so that the aggregation over all fields uses only fixed-width values.
    grouped_by_type = _fields(records_df).groupBy(
        "file_name", "column_no", fields.infer_field_type("field").alias("type")
    )
    inferred_types_df = (
        grouped_by_type.count()
        .groupBy("file_name", "column_no")
        .agg(
            F.max("type").alias("type"),
            F.expr("sum(IF(type IS NULL, 0, count)) AS n_filled"),
        )
    )
    header_fields_df = _fields(_split_records(get_header_records(raw_csv_records)))
    return header_fields_df.join(
        inferred_types_df, ["file_name", "column_no"], "left"
    ).selectExpr(
        "file_name",
        "column_no",
        "field AS header_name",
        "coalesce(type, 'double') AS inferred_type",
        "coalesce(n_filled, 0) AS n_filled",
    )


def validate_file_layout(raw_csv_records: DataFrame) -> DataFrame:
    """Check each source file's header against the data dictionary and count short and long records."""
    source_df = _filter_source_tables(raw_csv_records)
    header_names = F.transform(fields.split_record("record"), fields.unquote)
    headers_df = get_header_records(source_df).withColumns(
        {"names": header_names, "expected": _expected_column_names()}
    )
    record_counts_df = (
        _with_header_column_count(source_df)
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(n_fields < n_columns) AS n_short"),
            F.expr("count_if(n_fields > n_columns) AS n_long"),
        )
    )
    header_checks_df = headers_df.selectExpr(
        "file_name",
        "table_name",
        "size(names) AS n_columns",
        "size(names) = size(expected) AS count_ok",
        "array_join(array_except(expected, names), '|') AS missing_names",
        "array_join(filter(names, name -> NOT array_contains(expected, name)), '|') AS extra_names",
    )
    return header_checks_df.join(record_counts_df, "file_name", "left").fillna(0)


def validate_values(raw_csv_records: DataFrame) -> ValueValidationResult:
    """Validate each field against its column's type, and SRI scores against their valid range.

    Fields are mapped to columns by position, so a record is only checked if its file's header has
    the expected column count and the record has no extra fields.
    """
    records_df = _with_header_column_count(
        _filter_source_tables(raw_csv_records)
    ).where(
        (F.col("n_columns") == F.size(_expected_column_names()))
        & F.expr("n_fields <= n_columns")
    )
    dictionary_df = build_data_dictionary(raw_csv_records.sparkSession)
    column_keys = ["table_name", "column_name"]
    classified_df = (
        _fields(records_df)
        .join(F.broadcast(dictionary_df), ["table_name", "column_no"])
        .withColumn("verdict", _classify_field())
    )
    # A single aggregation keeps one row per invalid field and reduces the rest to counts.
    fault_sql = "IF(verdict IN ('ok', 'missing'), NULL, struct(file_name, record_no, field)) AS fault"
    counts_df = materialize(
        classified_df.groupBy(
            *column_keys, "column_no", "verdict", F.expr(fault_sql)
        ).count()
    )

    first_fields_by_table = counts_df.where("column_no = 1").groupBy("table_name")
    checked_counts_df = first_fields_by_table.agg(F.sum("count").alias("n_checked"))
    verdict_pivot = counts_df.groupBy(column_keys).pivot(
        "verdict", ["ok", "mistyped", "out_of_range"]
    )
    summary_df = (
        dictionary_df.join(checked_counts_df, "table_name", "left")
        .join(verdict_pivot.sum("count"), column_keys, "left")
        .fillna(0)
        .selectExpr(
            *column_keys,
            "n_checked",
            "n_checked - ok - mistyped - out_of_range AS n_missing",
            "mistyped AS n_mistyped",
            "out_of_range AS n_out_of_range",
        )
    )
    findings_df = counts_df.where("fault IS NOT NULL").select(
        *column_keys, "fault.*", "verdict"
    )
    return ValueValidationResult(summary_df, findings_df)


def _filter_source_tables(raw_csv_records: DataFrame) -> DataFrame:
    return raw_csv_records.where(F.col("table_name").isin(*SOURCE_TABLES))


def _expected_column_names() -> Column:
    """Return the column names that the data dictionary defines for each row's ``table_name``."""
    when_clauses = (
        f"WHEN '{table}' THEN array{tuple(names)}"
        for table, names in SOURCE_TABLES.items()
    )
    return F.expr(f"CASE table_name {' '.join(when_clauses)} END")


def _split_records(records_df: DataFrame) -> DataFrame:
    """Split each record into a ``texts`` array of length ``n_fields``, preserving quotes."""
    split_df = with_column_no_pushdown(
        records_df, "texts", fields.split_record("record")
    )
    return split_df.withColumn("n_fields", F.size("texts"))


def _with_header_column_count(raw_csv_records: DataFrame) -> DataFrame:
    """Split the data records and add their header's ``n_columns``, dropping headerless files."""
    records_df = _split_records(get_data_records(raw_csv_records))
    return lookup_join(
        records_df, count_header_columns(raw_csv_records), ["file_name"], "inner"
    )


def _fields(split_df: DataFrame) -> DataFrame:
    """Explode split records into one row per unquoted ``field``, with a 1-based ``column_no``."""
    return split_df.select(
        "*", F.posexplode("texts").alias("index", "text")
    ).withColumns(
        {"column_no": F.col("index") + 1, "field": fields.unquote(F.col("text"))}
    )


def _classify_field() -> Column:
    numeric_value = F.when(
        F.col("data_type") == "bigint", fields.cast_field("field", "bigint")
    ).otherwise(fields.cast_field("field", "double"))
    is_out_of_range = ~fields.cast_field("field", "double").between(*SRI_RANGE)
    return (
        F.when(fields.is_missing("field"), "missing")
        .when(F.col("data_type") == "string", "ok")
        .when(numeric_value.isNull(), "mistyped")
        .when((F.col("column_name") == "sri_score") & is_out_of_range, "out_of_range")
        .otherwise("ok")
    )
