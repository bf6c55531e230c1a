"""Find lines with a high document frequency, counting near-duplicate documents once.

The documents containing a line (its holders) are scanned in a fixed order, and each is counted only
if it is dissimilar to all those already counted. Counting stops as soon as the limit is exceeded,
so only a few signatures per line are needed in memory. The documents of a very common line are
first reduced in hash buckets of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.arrays import RaggedArray
from atrium.llm.dedup.sketches import (
    MAX_DEPTH,
    compute_forest_paths,
    compute_shingle_sets,
)
from atrium.llm.tasks import map_groups
from atrium.operators.relational import lookup_join, union_all

SHINGLE_WORDS = 5
N_MINHASHES = 8 * MAX_DEPTH

# Reduction factor per round: a bucket receives about this many times the signatures it can emit.
THINNING = 256

_LINE_KEY_COLUMNS = ["host", "line"]


def signatures(texts: Sequence[bytes]) -> pa.BinaryArray:
    """Compute a MinHash signature for each text, with one byte per hash.

    The fraction of matching bytes in two signatures approximates the texts' Jaccard similarity.
    """
    paths = compute_forest_paths(
        compute_shingle_sets(texts, SHINGLE_WORDS), N_MINHASHES // MAX_DEPTH
    )
    labels = (paths[:, :, None] >> 8 * np.arange(MAX_DEPTH)).astype(np.uint8)
    return RaggedArray(
        labels.ravel(), np.arange(len(texts) + 1) * N_MINHASHES
    ).as_bytes()


def find_frequent_lines(
    holders: DataFrame,
    limit: int,
    similarity: float,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each ``host`` and ``line`` found in more than ``limit`` mutually dissimilar documents.

    Documents are dissimilar if their estimated Jaccard similarity is below ``similarity``.
    ``holders`` has one row per line and document, with the document's ``signature`` and the line's
    document ``count``.
    """
    reduce_bucket = partial(
        _count_dissimilar_documents, limit=limit, similarity=similarity
    )
    frequent_dfs = []
    schema = "host bigint, line bigint, n_buckets bigint, signatures array<binary>"
    n_buckets = F.ceil(F.col("count") / (THINNING * (limit + 1)))
    while True:
        bucketed = holders.select(
            *_LINE_KEY_COLUMNS, "signature", n_buckets.alias("n_buckets")
        ).withColumn("bucket", F.expr("pmod(xxhash64(signature), n_buckets)"))
        buckets = map_groups(
            bucketed.distinct(),
            [*_LINE_KEY_COLUMNS, "bucket"],
            ["signature"],
            reduce_bucket,
            schema,
        )
        reduced = materialize_temp(buckets)
        frequent_dfs.append(
            reduced.where(F.size("signatures") > limit)
            .select(_LINE_KEY_COLUMNS)
            .distinct()
        )
        unresolved = lookup_join(
            reduced.where("n_buckets > 1"),
            frequent_dfs[-1],
            _LINE_KEY_COLUMNS,
            "left_anti",
        )
        if unresolved.isEmpty():
            return union_all(frequent_dfs)
        holders = unresolved.withColumn("signature", F.explode("signatures"))
        n_buckets = F.ceil(F.col("n_buckets") / THINNING)


def _count_dissimilar_documents(
    holders: pa.RecordBatch, limit: int, similarity: float
) -> Iterator[list]:
    remaining = np.frombuffer(b"".join(holders["signature"].to_pylist()), np.uint8)
    remaining = remaining.reshape(-1, N_MINHASHES)
    representatives = []
    while len(remaining) and len(representatives) <= limit:
        representatives.append(remaining[0].tobytes())
        remaining = remaining[1:][
            (remaining[1:] == remaining[0]).mean(axis=1) < similarity
        ]
    yield [
        *(holders[name][:1] for name in (*_LINE_KEY_COLUMNS, "n_buckets")),
        [representatives],
    ]
