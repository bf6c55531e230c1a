"""Helpers for running vectorized code on size-bounded batches and joining the results back."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atrium.functions.names import quoted
from atrium.llm.arrays import batch_slices
from atrium.operators.relational import (
    lookup_join,
    hash_repartition,
    with_column_no_pushdown,
)

Built = TypeVar("Built")

# Target bytes of text per batch. The intermediate arrays are tens of times larger.
BATCH_BYTES = 1 << 20

# Maximum row count for broadcasting a lookup table (about 60 MB as a hash table).
MAX_BROADCAST_KEYS = 1_000_000


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(quoted(column)).cast("binary"), F.lit(b""))


def iter_text_batches(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield the values of a non-null binary array in lists of about ``limit`` bytes."""
    for batch_slice in batch_slices(pc.binary_length(texts).to_numpy() + 64, limit):
        yield texts[batch_slice].to_pylist()


def map_texts(
    df: DataFrame,
    column: str,
    func: Callable[[list[bytes]], Sequence],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of texts and add the columns declared in ``output_schema``."""

    def process_texts(texts: pa.Array) -> Iterator[Sequence]:
        return map(func, iter_text_batches(texts))

    return map_column(df, to_utf8_bytes(column), process_texts, output_schema)


def map_column(
    df: DataFrame,
    values: Column,
    func: Callable[[pa.Array], Iterable[Sequence]],
    output_schema: str,
) -> DataFrame:
    """Add the columns that ``func`` yields for consecutive slices of each batch of ``values``.

    Only ``values`` is sent to Python, and the UDF runs once per row however the result is used.
    """
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(
                    list(columns), schema=arrow_schema
                ).to_struct_array()

    temp_col = unique_column_name(df, "_computed")
    fields = {field: F.col(temp_col)[field] for field in schema.names}
    return (
        with_column_no_pushdown(df, temp_col, apply(values))
        .withColumns(fields)
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as lists, NumPy or Arrow arrays."""
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )
        return _merge_small(results)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    output_schema: str,
    n_groups: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each group's rows, sorted by ``order``. Groups must be bounded in size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch. Pass ``n_groups``
    when the only key is a consecutive group id: groups are then assigned to partitions round-robin,
    which avoids the skew of hash partitioning.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, group in groupby(iter_key_groups(batches, keys), itemgetter(0)):
            chunks = [chunk for _, chunk in group]
            yield from func(
                chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
            )

    if n_groups is None:
        partitioned_df = hash_repartition(df, *keys)
    else:
        n_partitions = min(
            n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned_df = df.repartitionById(
            n_partitions, (F.col(*keys) % n_partitions).cast("int")
        )
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order),
        process_groups,
        output_schema,
    )


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split each batch into runs of consecutive rows with equal ``keys``, which must be non-null."""
    for batch in filter(len, batches):
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        bounds = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        for start, end in zip(bounds, bounds[1:]):
            yield tuple(column[start] for column in columns), batch.slice(
                start, end - start
            )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that calls ``build()`` once per Python worker and caches it.

    Everything ``build`` captures is broadcast, so it must be bounded in size. A worker releases the
    cached result when it moves on to other work.
    """
    # Compress the payload because each executor stores several copies of a broadcast on disk.
    broadcast = spark.sparkContext.broadcast(
        {"recipe": zlib.compress(cloudpickle.dumps(build), 1)}
    )

    def get_or_build() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = pickle.loads(zlib.decompress(state["recipe"]))()
            del state["recipe"]
        return state["built"]

    return get_or_build


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    rows: DataFrame, key: Column, lookup_df: DataFrame, how: str, weight: str = "1"
) -> DataFrame:
    """Join wide rows to a narrow, materialized lookup table whose first column matches ``key``.

    A lookup table of up to ``MAX_BROADCAST_KEYS`` rows is broadcast to avoid shuffling the wide
    rows. Otherwise both sides are shuffled. ``weight`` is a SQL expression for how many rows each
    lookup row counts as, for use when rows contain arrays.
    """
    key_col = unique_column_name(rows, "_key")
    lookup_df = lookup_df.withColumnRenamed(lookup_df.columns[0], key_col)
    if (
        lookup_df.selectExpr(f"coalesce(sum({weight}), 0)").first()[0]
        <= MAX_BROADCAST_KEYS
    ):
        lookup_df = F.broadcast(lookup_df)
    return lookup_join(rows.withColumn(key_col, key), lookup_df, [key_col], how).drop(
        key_col
    )


def _merge_small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= BATCH_BYTES or len(buffer) >= 1000:
            yield batch if len(buffer) == 1 else pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
