"""Read and write a corpus as an ordered, sharded stream of bit-packed token ids."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atrium.functions.names import quoted
from atrium.llm.arrays import RaggedArray, batch_slices
from atrium.llm.storage import (
    create_file,
    split_rows_by_size,
    prepare_dataset_path,
    open_file,
    read_manifest,
    unique_file_name,
    write_manifest,
)
from atrium.llm.tasks import (
    map_batches,
    cache_per_worker,
    iter_rows,
    to_utf8_bytes,
    iter_text_batches,
)
from atrium.llm.tokens.encoding import Encoder
from atrium.llm.tokens.packing import ShardReader, required_bit_width, write_shard
from atrium.operators.ordering import with_running_totals
from atrium.operators.relational import hash_repartition
from atrium.sources.files import qualify_path
from atrium.sources.workspace import materialize

_MAX_BATCH_IDS = 1 << 20


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    shard_tokens: int = 1 << 26,
    block_size: int = 1 << 16,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write shards in ascending document id order.

    Returns the manifest, with one row per shard: ``file``, ``first_id``, ``last_id``,
    ``n_documents``, ``n_tokens`` and ``start`` (the token count of all preceding shards). Shards
    roll over at a document boundary shortly after reaching ``shard_tokens``.

    A null or empty text is encoded as just ``end_id``. Null ids sort first. Rows with duplicate ids
    are all kept, ordered by a hash of their text. Empty input produces a dataset with no shards.
    """
    spark = docs.sparkSession
    dataset_path = prepare_dataset_path(spark, path)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bits = required_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    get_encoder = cache_per_worker(spark, lambda: Encoder(tokenizer_json))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"]):
                ids, offsets = get_encoder().encode(texts)
                tokens = RaggedArray(
                    np.insert(ids, offsets[1:], end_id), offsets + range(len(offsets))
                )
                doc_ids = batch["id"].take(
                    np.arange(row_offset, row_offset + len(texts))
                )
                yield len(tokens.values), (doc_ids, tokens)
                row_offset += len(texts)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard_index, shard_batches in enumerate(
            split_rows_by_size(encode(batches), shard_tokens)
        ):
            file_name = unique_file_name("tok")
            with create_file(f"{dataset_path}/shards", file_name) as file:
                doc_ids, n_tokens = write_shard(file, shard_batches, bits, block_size)
            row = (
                shard_index,
                file_name,
                pc.min(doc_ids).as_py(),
                pc.max(doc_ids).as_py(),
                len(doc_ids),
                n_tokens,
            )
            yield [[value] for value in row]

    sort_keys = ("id", F.xxhash64("text"))
    sorted_docs = (
        docs.select(F.col(quoted(id_column)).cast("bigint"), to_utf8_bytes(text))
        .toDF("id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shard_schema = "file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
    shards = map_batches(sorted_docs, write_partition, f"number int, {shard_schema}")
    shards_with_offsets = with_running_totals(
        materialize(shards.withColumn("part", F.spark_partition_id())),
        [],
        ["part", "number"],
        ["n_tokens"],
    )
    manifest = shards_with_offsets.select(
        *shards.columns[1:], F.col("n_tokens_before").alias("start")
    )
    write_manifest(manifest, dataset_path)
    return read_manifest(spark, dataset_path)


def read_token_shards(
    spark: SparkSession,
    path: str,
    id_range: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset) and ``ids``.

    ``id_range`` is an inclusive range of document ids; only the blocks containing them are read.
    With ``as_bytes``, ``ids`` holds little-endian 32-bit integers, as mapped by a training loop.
    """
    dataset_path = qualify_path(spark, path)
    shards = read_manifest(spark, dataset_path)
    if id_range:
        shards = shards.where(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for file_name, shard_start in iter_rows(batches):
            with open_file(f"{dataset_path}/shards", file_name) as file:
                reader = ShardReader(file)
                start_row, stop_row = _find_row_range(reader.doc_ids, id_range)
                doc_ids, bounds = (
                    reader.doc_ids[start_row:stop_row],
                    reader.bounds[start_row : stop_row + 1],
                )
                for rows in batch_slices(np.diff(bounds), _MAX_BATCH_IDS):
                    offsets = bounds[rows.start : rows.stop + 1]
                    ids = RaggedArray(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    column = ids.as_bytes() if as_bytes else ids.as_lists()
                    yield doc_ids[rows], shard_start + offsets[:-1], column

    schema = (
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}"
    )
    return map_batches(
        hash_repartition(shards.select("file", "start"), "start"),
        read_partition,
        schema,
    )


def _find_row_range(
    doc_ids: pa.Array, id_range: tuple[int, int] | None
) -> tuple[int, int]:
    if not id_range:
        return 0, len(doc_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    search_args = zip(id_range, ("left", "right"))
    return tuple(
        doc_ids.null_count + int(np.searchsorted(non_null_ids, *args))
        for args in search_args
    )
