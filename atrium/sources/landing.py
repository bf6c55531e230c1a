"""Land stored records as files in the raw folder and map raw paths to their table and source file."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.dictionary import SOURCE_TABLES
from atrium.operators.relational import lookup_join
from atrium.sources.csv import RECORDS_PER_FILE

log = logging.getLogger(__name__)

_MIN_RECORDS_PER_CHUNK = 20_000

# Placeholder for a missing or blank header: a single empty field, which matches no table schema.
_EMPTY_HEADER = b'""'


def land_records(
    raw_csv_records: DataFrame, folder: str, records_per_file: int | None = None
) -> None:
    """Write stored records, byte for byte, as Latin-1 CSV files into a new folder.

    Large files are split into chunks that each repeat the header, so no task writes or later
    reads more than ``records_per_file`` records of a file. The default chunk size keeps all
    cores busy. An interrupted write may leave partial output, so callers must record the folder
    as landed only after this returns, and read only folders they have recorded.
    """
    log.info("Landing delivered files in %s", folder)
    records_per_file = records_per_file or _get_chunk_size(raw_csv_records)
    partition_cols = ["table_name", "file_name", "piece"]
    records_df = raw_csv_records.where(
        F.col("table_name").isin(*SOURCE_TABLES)
    ).withColumn("piece", F.expr(f"record_no DIV {records_per_file}"))
    headers_df = records_df.where("record_no = 0 AND length(record_bytes) > 0")
    chunks_df = records_df.select(partition_cols).distinct()
    chunk_headers_df = lookup_join(
        chunks_df, headers_df.select("file_name", "record_bytes"), ["file_name"]
    )
    lines_df = records_df.where("record_no <> 0").unionByName(
        chunk_headers_df.withColumn(
            "record_bytes", F.coalesce("record_bytes", F.lit(_EMPTY_HEADER))
        ),
        allowMissingColumns=True,
    )
    (
        lines_df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("record_no"))
        .select(*partition_cols, F.col("record_bytes").cast("string"))
        .write.options(maxRecordsPerFile=0, compression="none")
        .partitionBy(*partition_cols)
        .text(folder)
    )


def extract_table_name(path: Column) -> Column:
    """Extract the table name from a landed partition path or a ``<table>_v<number>.csv`` name."""
    pattern = r"(?<=/table_name=)\w+(?=/file_name=)|(?<=/)\w+(?=_v\d+\.csv$)"
    return F.regexp_extract(path, pattern, 0)


def extract_source_file_name(uri: Column) -> Column:
    """Return the source file name of a landed chunk, or the decoded path of any other file."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    path = percent_decode(uri)
    encoded_name = F.regexp_extract(path, r"/file_name=([^/]+)/piece=", 1)
    return F.when(encoded_name == "", path).otherwise(percent_decode(encoded_name))


def _get_chunk_size(records_df: DataFrame) -> int:
    records_per_task = records_df.count() // (
        2 * records_df.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(records_per_task, _MIN_RECORDS_PER_CHUNK), RECORDS_PER_FILE)
