"""Store web pages in WARC files, with a capture index for fetching any record in one range read."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.llm.storage import (
    create_file,
    split_rows_by_size,
    prepare_dataset_path,
    open_file,
    unique_file_name,
)
from atrium.llm.tasks import BATCH_BYTES, map_batches, iter_rows, to_utf8_bytes
from atrium.llm.web.index import search_index, write_index
from atrium.llm.web.records import (
    Page,
    Record,
    build_capture_record,
    build_warcinfo_record,
    parse_record,
)
from atrium.llm.web.urls import get_surt_prefixes, to_surt_key
from atrium.operators.relational import lookup_join, hash_repartition
from atrium.sources.files import qualify_path
from atrium.sources.workspace import short_lived_tables

_LOCATION_SCHEMA = "file string, offset bigint, length bigint"
_CAPTURE_SCHEMA = (
    f"url string, page_id bigint, record_type string, digest string, {_LOCATION_SCHEMA}"
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
    block_lines: int = 3000,
    shard_lines: int = 3_000_000,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one WARC record per row to ``path/warc``, indexed by SURT key (reversed host, path).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response record and the rest as revisit records that refer to it. All other
    pages are written as responses.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Null ids
    rank lowest, ties are broken by URL, and rows that match in all three columns produce identical
    records. Empty input produces an archive with no files.
    """
    spark = pages.sparkSession
    dataset_path = prepare_dataset_path(spark, path)
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple]]:
        for page, digest, size, payload, original in iter_rows(batches):
            record = build_capture_record(
                Page(**page), warc_date, digest, size, payload, Page(**original)
            )
            member = record.compress(compression_level)
            fields = record.fields
            uri = fields["WARC-Target-URI"]
            record_type = fields["WARC-Type"]
            yield len(member), (
                member,
                to_surt_key(uri),
                uri,
                page["page_id"],
                record_type,
                digest,
            )

    def write_warc_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple]]:
        for file_rows in split_rows_by_size(build_gzip_members(batches), file_bytes):
            file_name = unique_file_name("warc.gz")
            with create_file(f"{dataset_path}/warc", file_name) as file:
                offset = file.write(
                    build_warcinfo_record(file_name, warc_date).compress(
                        compression_level
                    )
                )
                for member, key, *metadata in file_rows:
                    yield 2 * len(key) + 200, (
                        key,
                        *metadata,
                        file_name,
                        offset,
                        len(member),
                    )
                    offset += file.write(member)

    payloads = pages.select(
        F.struct(
            F.col(quoted(id_column)).cast("bigint").alias("page_id"),
            F.col(quoted(url)).alias("url"),
        ).alias("page"),
        F.sha1(to_utf8_bytes(html)).alias("digest"),
        F.length(to_utf8_bytes(html)).alias("size"),
        to_utf8_bytes(html).alias("payload"),
    )
    with short_lived_tables(spark) as materialize:
        duplicate_digests = (
            payloads.where(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page").alias("original"), F.count("*").alias("n"))
            .where("n > 1")
            .drop("n")
        )
        deduplicated = lookup_join(
            payloads, materialize(duplicate_digests), ["digest"]
        ).withColumns(
            {
                "payload": F.expr(
                    "IF(original IS NULL OR original = page, payload, NULL)"
                ),
                "original": F.coalesce("original", "page"),
            }
        )
        captures = map_batches(
            deduplicated,
            lambda batches: _to_column_batches(write_warc_files(batches)),
            f"key string, {_CAPTURE_SCHEMA}",
        )
        write_index(
            materialize(_build_cdxj_lines(materialize(captures), capture_time)),
            dataset_path,
            block_lines,
            shard_lines,
        )


def find_captures(
    urls: DataFrame, path: str, match: str = "exact", url: str = "url"
) -> DataFrame:
    """Return the archive index entries that match any of the URLs, each at most once.

    ``match`` is ``exact`` for the same SURT key, ``prefix`` for keys that start with it, or
    ``domain`` for the whole host and its subdomains. A null URL matches pages archived without one.
    Each entry has ``url``, ``page_id``, ``record_type``, ``digest`` and the record's location
    (``file``, ``offset``, ``length``). Revisits also have the location of their ``original``.
    """
    if match not in ("exact", "prefix", "domain"):
        raise ValueError(f"Unknown kind of match: {match}")
    dataset_path = qualify_path(urls.sparkSession, path)
    lines = search_index(
        urls.select(quoted(url)),
        dataset_path,
        lambda query_url: get_surt_prefixes(query_url, match),
    )
    entry = F.from_json(
        F.split("line", " ", 3)[2],
        f"{_CAPTURE_SCHEMA}, original struct<{_LOCATION_SCHEMA}>",
    )
    return lines.select(F.inline(F.array(entry)))


def read_captures(captures: DataFrame, path: str) -> DataFrame:
    """Fetch the WARC records for the given index entries, using sorted reads within each file.

    Returns values parsed from the records: ``page_id``, ``url``, ``date``, ``record_type``, the
    full ``payload`` and, for revisits, the original page's id in ``refers_to``.
    """
    warc_dir = f"{qualify_path(captures.sparkSession, path)}/warc"

    def fetch_record(file: str, offset: int, length: int) -> Record:
        with open_file(warc_dir, file) as handle:
            return parse_record(handle.read_at(length, offset))

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        cached_location, cached_original = None, None
        for file_name, entries in groupby(iter_rows(batches), itemgetter(0)):
            with open_file(warc_dir, file_name) as file:
                for _, offset, length, original_location in entries:
                    record = parse_record(file.read_at(length, offset))
                    if original_location and original_location != cached_location:
                        cached_location, cached_original = (
                            original_location,
                            fetch_record(**original_location),
                        )
                    yield _build_page_row(
                        record, cached_original if original_location else None
                    )

    locations = hash_repartition(
        captures.select("file", "offset", "length", "original"), "file"
    )
    return map_batches(
        locations.sortWithinPartitions("file", "original", "offset"),
        lambda batches: _to_column_batches(read_pages(batches)),
        "page_id bigint, url string, date string, record_type string, payload binary, "
        "refers_to bigint",
    )


def _build_cdxj_lines(captures: DataFrame, capture_time: datetime) -> DataFrame:
    """Build CDXJ lines (key, timestamp, JSON). Revisits include their original's location."""
    responses, revisits = (
        captures.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.join(
        revisits.select("digest").distinct(), "digest", "left_semi"
    )
    original_locations = originals.groupBy("digest").agg(
        F.expr("min(struct(file, offset, length)) AS original")
    )
    entries = lookup_join(revisits, original_locations, ["digest"]).unionByName(
        responses, True
    )
    entry_json = F.to_json(
        F.struct(*entries.drop("key").columns), {"ignoreNullFields": "true"}
    )
    line = F.concat_ws(
        " ", "key", F.lit(capture_time.strftime("%Y%m%d%H%M%S")), entry_json
    )
    return entries.select(line.alias("line"))


def _build_page_row(record: Record, original: Record | None) -> tuple[int, tuple]:
    fields = record.fields
    payload = (original or record).payload
    if fields.get("WARC-Refers-To") != (original and original.fields["WARC-Record-ID"]):
        raise ValueError(
            f"The index misplaces the original of {fields['WARC-Record-ID']}"
        )
    header_values = (
        fields[name] for name in ("WARC-Target-URI", "WARC-Date", "WARC-Type")
    )
    return len(payload) + 200, (
        record.page_id,
        *header_values,
        payload,
        original and original.page_id,
    )


def _to_column_batches(sized_rows: Iterator[tuple[int, tuple]]) -> Iterator[list[list]]:
    for batch_rows in split_rows_by_size(sized_rows, BATCH_BYTES):
        yield [list(column) for column in zip(*batch_rows)]
