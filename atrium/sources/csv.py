"""CSV readers and writers for the dialect used by raw deliveries and the intermediate layer."""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atrium.functions.fields import MISSING_TOKENS, infer_field_type, cast_field
from atrium.functions.names import quoted
from atrium.operators.relational import lookup_join
from atrium.sources.files import escape_glob
from atrium.sources.records import RAW_ENCODING, split_records, scan_lines
from atrium.sources.workspace import materialize

# Quotes are escaped by doubling. There is no other escaping, so backslashes and NUL are literal.
QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# By default, Spark's writer trims whitespace and writes empty strings as "".
VERBATIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

# Multiline CSV files are not splittable (one task per file), so cap the size of output files.
RECORDS_PER_FILE = 1_000_000

_JAVA_ENCODINGS = {"iso8859-1": RAW_ENCODING, "ascii": "US-ASCII"}


def read_csv(
    spark: SparkSession, path: str, sep: str = ",", encoding: str = "latin-1"
) -> DataFrame:
    """Read a CSV file with a header, or a directory of same-schema files, as string columns.

    Column names come from the first file's header. Records are split as for raw deliveries, so
    files are read in parallel even when fields contain line breaks. Short records are padded with
    nulls, extra fields are ignored, and an unclosed quote raises an error.
    """
    codec = codecs.lookup(encoding).name
    split_df = split_records(
        scan_lines(spark, [path]), sep, _JAVA_ENCODINGS.get(codec, codec)
    )
    records_df = materialize(split_df)
    first_row = records_df.orderBy(F.desc("unclosed"), "path", "position").first()
    if first_row is None or first_row.unclosed:
        raise ValueError(
            f"{first_row.path} has an unclosed quote"
            if first_row
            else f"{path} is empty"
        )
    column_names = next(
        csv.reader(io.StringIO(first_row.record, newline=""), delimiter=sep)
    )

    headers_df = records_df.groupBy("path").agg(F.min("position").alias("header"))
    schema = ", ".join(f"field_{i} string" for i in range(len(column_names)))
    fields = F.from_csv("record", schema, {**QUOTE_OPTIONS, "sep": sep})
    data_df = lookup_join(records_df, headers_df, ["path"]).where("position > header")
    return data_df.select(F.inline(F.array(fields))).toDF(*column_names)


def normalize_nulls(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: cast_field(name, "string", tokens) for name in string_cols}
    )


def infer_types(df: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Cast each string column to bigint, double or string, inferred from all of its values.

    Columns with no values become double. Columns listed in ``types`` skip inference, and values
    that cannot be cast become null.
    """
    types = dict(types or {})
    untyped_cols = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in types
    ]
    if untyped_cols:
        widest_types = df.agg(
            *(F.max(infer_field_type(name)) for name in untyped_cols)
        ).first()
        types.update(
            (name, inferred or "double")
            for name, inferred in zip(untyped_cols, widest_types)
        )
    return df.select(
        *(
            cast_field(name, types[name]).alias(name) if name in types else quoted(name)
            for name in df.columns
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files with headers, writing nulls as empty fields."""
    writer = df.write.options(header=True, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.options(**QUOTE_OPTIONS, **VERBATIM_OPTIONS).csv(path, mode="overwrite")


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_csv`` output. Only empty fields are null; strings such as NA are preserved."""
    reader = spark.read.schema(schema).options(
        header=True, multiLine=True, **QUOTE_OPTIONS
    )
    return reader.csv(escape_glob(path), mode="FAILFAST")
