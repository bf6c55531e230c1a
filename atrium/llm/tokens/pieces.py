"""SentencePiece encoding and decoding, with very long documents encoded across multiple tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.llm.arrays import RaggedArray, lengths_to_offsets, batch_slices
from atrium.llm.tasks import (
    BATCH_BYTES,
    map_batches,
    map_column,
    map_groups,
    map_texts,
    cache_per_worker,
    iter_rows,
    to_utf8_bytes,
    unique_column_name,
)
from atrium.llm.tokens import maxplus
from atrium.llm.tokens.lattice import Decoder, Lattice
from atrium.operators.relational import hash_repartition
from atrium.sources.workspace import materialize


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_size: int = 1 << 15, text: str = "text"
) -> DataFrame:
    """Add a ``piece_ids`` column with each text's full BPE or unigram encoding, without BOS/EOS.

    Texts over ``chunk_size`` bytes are split into chunks of at most that many characters. Tasks
    compute a transfer matrix per chunk, a max-plus scan over each text's matrices selects the piece
    at every boundary, and the chunks are then encoded independently. Shorter texts fit in a single
    chunk and skip both the scan and the shuffle. The ids do not depend on ``chunk_size``, except
    for tie-breaking between unigram paths of equal score. Null and empty texts produce no ids.
    """
    lattice = Lattice(Path(model_path).read_bytes())
    get_lattice = cache_per_worker(docs.sparkSession, lambda: lattice)

    def encode(texts: list[bytes]) -> list[pa.Array]:
        return [
            get_lattice()
            .encode([get_lattice().normalize(raw) for raw in texts])
            .as_lists()
        ]

    docs = docs.drop("piece_ids")
    is_long = F.length(to_utf8_bytes(text)) > chunk_size
    short_docs = map_texts(docs.where(~is_long), text, encode, "piece_ids array<int>")

    row_id_column = unique_column_name(docs, "_row")
    long_docs = materialize(
        docs.where(is_long).withColumn(row_id_column, F.monotonically_increasing_id())
    )
    ids_df = _encode_in_chunks(
        long_docs.select(row_id_column, to_utf8_bytes(text)), get_lattice, chunk_size
    )
    return short_docs.unionByName(
        long_docs.join(ids_df.toDF(row_id_column, "piece_ids"), row_id_column).drop(
            row_id_column
        )
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, ids: str = "piece_ids"
) -> DataFrame:
    """Decode a column of piece id arrays into a new ``decoded`` text column.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    model_bytes = Path(model_path).read_bytes()
    get_decoder = cache_per_worker(encoded.sparkSession, lambda: Decoder(model_bytes))

    def decode(id_lists: pa.Array) -> Iterator[list]:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        for rows in batch_slices(lengths + 1, BATCH_BYTES // 4):
            batch_ids = RaggedArray(
                id_lists[rows].flatten().fill_null(-1).to_numpy(),
                lengths_to_offsets(lengths[rows]),
            )
            yield [
                get_decoder().decode(
                    batch_ids.where(get_decoder().knows(batch_ids.values))
                )
            ]

    return map_column(encoded, F.col(quoted(ids)), decode, "decoded string")


def _encode_in_chunks(
    texts: DataFrame, get_lattice: Callable[[], Lattice], chunk_size: int
) -> DataFrame:
    """Encode (unique row id, text) rows chunk by chunk and return (row id, piece ids) rows."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        context_size = get_lattice().longest
        for row_id, text in iter_rows(batches):
            chunks = maxplus.split_into_chunks(
                get_lattice().normalize(text),
                max(chunk_size, 2 * context_size),
                context_size,
            )
            yield [
                [row_id] * len(chunks),
                list(range(len(chunks))),
                *map(list, zip(*chunks)),
            ]

    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, chunks in _iter_chunk_batches(batches):
            matrices = maxplus.transfer_matrices(get_lattice(), chunks)
            yield [
                batch["row"],
                batch["number"],
                [matrix.tolist() for matrix in matrices],
            ]

    def resolve_boundaries(group: pa.RecordBatch) -> Iterator[list]:
        states = maxplus.find_best_states(
            [np.array(matrix.as_py()) for matrix in group["matrix"]]
        )
        yield [group["row"], group["number"], states[:-1], states[1:]]

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, chunks in _iter_chunk_batches(batches):
            chunk_states = zip(
                chunks, batch["entry"].to_pylist(), batch["exit"].to_pylist()
            )
            ids = get_lattice().encode(
                [
                    maxplus.resolve_chunk_text(get_lattice(), *args)
                    for args in chunk_states
                ]
            )
            yield [batch["row"], batch["number"], ids.as_lists()]

    key_schema = "row bigint, number int"
    chunks = map_batches(
        texts, split_texts, f"{key_schema}, before string, body string, after string"
    )
    chunks = hash_repartition(chunks, "row", "number")
    matrices = map_batches(
        chunks, compute_matrices, f"{key_schema}, matrix array<array<double>>"
    )
    boundaries = map_groups(
        matrices,
        ["row"],
        ["number"],
        resolve_boundaries,
        f"{key_schema}, entry int, exit int",
    )
    encoded = map_batches(
        chunks.join(boundaries, ["row", "number"]),
        encode_chunks,
        f"{key_schema}, ids array<int>",
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "ids")))
    return encoded.groupBy("row").agg(F.flatten(sorted_chunks["ids"]))


def _iter_chunk_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[maxplus.Chunk]]]:
    for batch in batches:
        for rows in batch_slices(
            pc.binary_length(batch["body"]).to_numpy() + 64, BATCH_BYTES
        ):
            chunk_rows = iter_rows([batch[rows].select(maxplus.Chunk._fields)])
            yield batch[rows], [maxplus.Chunk(*row) for row in chunk_rows]
