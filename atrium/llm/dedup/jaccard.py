"""Jaccard similarity self-join over word shingles, using an LSH forest (Bawa et al., 2005).

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated
as a single shingle, so null, empty and blank texts are duplicates of each other and of nothing
else. Shingles are compared by 64-bit hash. IDs may be null or non-unique: every row is a document.

1. Documents with identical shingles are deduplicated into one set before candidate generation.
2. Each set gets a path in every tree. A single sort orders all tries, and leaves that share no
   sufficiently long prefix with a neighbour are dropped.
3. Within a dense cluster of near-duplicates, sets close to the pivot are linked and sets with too
   many unique shingles are pruned, both without pairwise comparison.
4. Sets that share a full path are compared. The prefix is then shortened until the recall,
   estimated from the similarities of the links found, reaches the target.
5. Candidates are filtered by signature and verified on their shingles. Large buckets are split
   into tiles across tasks, which return per-set aggregates instead of pairs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.llm.arrays import RaggedArray
from atrium.llm.dedup.crowds import (
    get_dense_cluster_links,
    empty_dense_clusters,
    resolve_dense_clusters,
)
from atrium.llm.dedup.sketches import (
    MAX_DEPTH,
    LSHForestSettings,
    compute_forest_paths,
    shared_prefix_lengths,
    compute_shingle_sets,
)
from atrium.llm.dedup.tiles import Tile
from atrium.llm.tasks import (
    join_lookup,
    map_batches,
    map_groups,
    map_texts,
    to_utf8_bytes,
    unique_column_name,
)
from atrium.operators.graph.components import connected_components_with_joins
from atrium.operators.relational import lookup_join, union_all
from atrium.sources.workspace import materialize, short_lived_tables

log = logging.getLogger(__name__)

# Buckets are split into blocks of about this many sets or shingles, whichever is reached first.
BLOCK_SETS = 768
BLOCK_SHINGLES = 1 << 19


class _SearchResult(NamedTuple):
    """Materialized ``row`` to ``fingerprint`` mapping, distinct sets and per-tile link summaries."""

    rows: DataFrame
    sets: DataFrame
    links: DataFrame


def assign_duplicate_clusters(
    docs: DataFrame,
    settings: LSHForestSettings = LSHForestSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its ID, ``class_id``, ``n_links`` and ``n_copies``.

    ``n_links`` counts the other documents that meet the similarity threshold, and ``n_copies``
    counts those with identical shingles. A cluster is a connected component of the similarity
    graph, and ``class_id`` is its smallest non-null ID.
    """
    result = _run_similarity_search(docs, settings, id_column, text, "counts")
    return lookup_join(
        result.rows, _build_duplicate_clusters(result), ["fingerprint"]
    ).selectExpr(
        f"row.id AS {quoted(id_column)}",
        "leader.id AS class_id",
        "n_similar + n_copies - 1 AS n_links",
        "n_copies - 1 AS n_copies",
    )


def find_similar_pairs(
    docs: DataFrame,
    settings: LSHForestSettings = LSHForestSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``similarity`` once per similar pair of distinct sets.

    Documents with identical shingles are represented by their smallest ID. A group of n
    near-duplicates yields about n^2/2 pairs, so prefer ``assign_duplicate_clusters`` unless the
    pairs themselves are needed.
    """
    result = _run_similarity_search(docs, settings, id_column, text, "pairs")
    pairs = result.links.select(
        "node", F.inline(F.arrays_zip("partners", "similarities"))
    )
    for join_key, side in (("node", "left"), ("partners", "right")):
        pairs = lookup_join(
            pairs, result.sets.select("node", "first").toDF(join_key, side), [join_key]
        )
    return pairs.where(F.col("left") < F.col("right")).selectExpr(
        "left.id AS left_id", "right.id AS right_id", "similarities AS similarity"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: LSHForestSettings = LSHForestSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest ID, preserving all columns.

    Links are not counted, so sets already connected through a dense cluster's hub are never
    compared. Rows to drop are identified by key; full rows are only grouped when a cluster
    representative's key occurs more than once.
    """
    result = _run_similarity_search(docs, settings, id_column, text, "classes")
    representatives = (
        _build_duplicate_clusters(result)
        .where("first = leader")
        .selectExpr("leader AS row", "true AS leads")
    )
    key_counts = result.rows.groupBy("row").count().join(representatives, "row", "left")
    duplicate_keys = materialize(
        key_counts.where("leads IS NULL OR count > 1").select("row", "leads")
    )

    row_key = _row_key(id_column, text)
    key_column = unique_column_name(docs, "_row")
    unique_docs = join_lookup(docs, row_key, duplicate_keys.select("row"), "left_anti")
    repeated_keys = duplicate_keys.where("leads").select("row")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = join_lookup(docs, row_key, repeated_keys, "left_semi")
    return unique_docs.union(
        repeated_docs.withColumn(key_column, row_key)
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def _run_similarity_search(
    docs: DataFrame,
    settings: LSHForestSettings,
    id_column: str,
    text: str,
    mode: Literal["classes", "counts", "pairs"],
) -> _SearchResult:
    """Search the LSH forest for links between similar shingle sets.

    Mode ``"classes"`` finds only enough links to form the clusters, ``"counts"`` also counts all
    links, and ``"pairs"`` lists them all.
    """

    def compute_sketches(batch: list[bytes]) -> list:
        sets = compute_shingle_sets(batch, settings.shingle_words)
        paths = compute_forest_paths(sets, settings.n_trees)
        return [
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets.rows()],
            sets.lengths.astype(np.int32),
            RaggedArray(
                paths.ravel(), np.arange(len(paths) + 1) * settings.n_trees
            ).as_lists(),
        ]

    def compute_shingles(batch: list[bytes]) -> list:
        values, offsets = compute_shingle_sets(batch, settings.shingle_words)
        return [RaggedArray(values.view(np.int64), offsets).as_lists()]

    texts = docs.select(
        _row_key(id_column, text).alias("row"), F.col(quoted(text)).alias("text")
    )
    schema = "fingerprint binary, n_shingles int, paths array<bigint>"
    rows = materialize(map_texts(texts, "text", compute_sketches, schema).drop("text"))
    deduplicated = rows.groupBy("fingerprint").agg(
        F.min("row").alias("first"),
        F.count("*").alias("n_copies"),
        *(F.first(name).alias(name) for name in ("n_shingles", "paths")),
    )
    sets = materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))

    with short_lived_tables(docs.sparkSession) as materialize_temp:
        min_depth = settings.depth_needed({}, MAX_DEPTH)
        leaves = materialize_temp(_find_colliding_leaves(sets, min_depth))
        candidates = materialize_temp(
            sets.join(leaves.select("node").distinct(), "node", "left_semi")
        )
        candidate_texts = join_lookup(
            texts, F.col("row"), candidates.select("first", "node"), "inner"
        )
        distinct_texts = candidate_texts.select("node", "text").dropDuplicates(["node"])
        shingles = materialize_temp(
            map_texts(
                distinct_texts, "text", compute_shingles, "shingles array<bigint>"
            ).drop("text")
        )

        dense_clusters, include_pairs = empty_dense_clusters(sets), mode == "pairs"
        if not include_pairs:
            coarsest_buckets = _bucket_by_prefix(leaves, min_depth).select(
                "prefix", "node"
            )
            dense_clusters = resolve_dense_clusters(
                coarsest_buckets, shingles, settings.exact_threshold(), mode == "counts"
            )
        leaves = leaves.join(dense_clusters, "node", "left")
        candidates = candidates.join(dense_clusters, "node", "left").withColumn(
            "crowd", F.coalesce("crowd", "node")
        )

        link_dfs: list[DataFrame] = []
        depth, searched_depth = MAX_DEPTH, None
        while depth != searched_depth:
            tiles = lookup_join(_tiles(leaves, depth), candidates, ["node"], "inner")
            link_dfs.append(
                _compare_tiles(
                    tiles, shingles, settings, depth, searched_depth, include_pairs
                )
            )
            depth, searched_depth = (
                settings.depth_needed(_min_similarity_histogram(link_dfs), depth),
                depth,
            )
            log.info(
                "Searched prefixes of %d labels; the target recall needs %d",
                searched_depth,
                depth,
            )
    links = union_all(link_dfs).unionByName(
        get_dense_cluster_links(dense_clusters, sets), allowMissingColumns=True
    )
    return _SearchResult(rows.select("row", "fingerprint"), sets, links)


def _row_key(id_column: str, text: str) -> Column:
    """Build a composite key of ID and text hash that sorts by ID, nulls last."""
    doc_id = F.col(quoted(id_column))
    content_hash = F.xxhash64(to_utf8_bytes(text))
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        content_hash.alias("content"),
    )


def _find_colliding_leaves(sets: DataFrame, min_depth: int) -> DataFrame:
    """Return leaves sharing a prefix of at least ``min_depth`` labels, with the shared ``depth``."""

    def filter_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in filter(len, batches):
            depths = shared_prefix_lengths(batch["path"].to_numpy())
            yield [
                *batch.filter(depths >= min_depth).columns,
                depths[depths >= min_depth],
            ]

    leaves = sets.select(F.explode("paths").alias("path"), "node", "n_shingles")
    sorted_leaves = leaves.repartitionByRange("path", "node").sortWithinPartitions(
        "path"
    )
    return map_batches(
        sorted_leaves,
        filter_collisions,
        "path bigint, node bigint, n_shingles int, depth tinyint",
    )


def _bucket_by_prefix(leaves: DataFrame, depth: int) -> DataFrame:
    """Keep the leaves that share a trie node at ``depth`` and add its ``prefix`` as the bucket key."""
    prefix = F.shiftright("path", 8 * (MAX_DEPTH - depth))
    return leaves.where(F.col("depth") >= depth).withColumn("prefix", prefix)


def _tiles(leaves: DataFrame, depth: int) -> DataFrame:
    """Assign each set a ``side`` in its tiles at ``depth``, keyed by ``prefix`` and ``cell``.

    A bucket's core is its largest resolved dense cluster. When it reduces the number of sets
    shuffled, the core gets separate blocks, which are only compared with non-core blocks.
    """
    bucketed = _bucket_by_prefix(leaves, depth).select(
        "prefix", "node", "n_shingles", "crowd"
    )
    n_blocks_sql = (
        f"ceil(greatest(({{}}) / {BLOCK_SETS}, ({{}}) / {BLOCK_SHINGLES}))".format
    )
    core_sql = (
        "max(IF(crowd IS NULL, (0L AS n, 0L AS size, crowd), (n, size, crowd))) AS core"
    )
    block_counts = (
        bucketed.groupBy("prefix", "crowd")
        .agg(F.expr("count(*) AS n"), F.expr("sum(n_shingles) AS size"))
        .groupBy("prefix")
        .agg(F.expr("sum(n) AS n"), F.expr("sum(size) AS size"), F.expr(core_sql))
        .where("n > greatest(core.n, 1)")
        .selectExpr(
            "prefix",
            f"{n_blocks_sql('n', 'size')} AS of_all",
            f"{n_blocks_sql('core.n', 'core.size')} AS of_core",
            f"{n_blocks_sql('n - core.n', 'size - core.size')} AS of_rest",
            "n * of_rest + (n - core.n) * of_core < n * of_all AS pays",
            "IF(pays, core.crowd, NULL) AS core_crowd",
            "IF(pays, of_rest, of_all) AS n_outer",
            "IF(pays, of_rest + of_core, of_all) AS n_blocks",
        )
    )
    in_core = "crowd = core_crowd"
    hash_mod_sql = "pmod(xxhash64(node), {})".format
    block_assignments = lookup_join(
        bucketed, block_counts, ["prefix"], "inner"
    ).selectExpr(
        "*",
        f"IF({in_core}, n_outer + {hash_mod_sql('n_blocks - n_outer')}, {hash_mod_sql('n_outer')}) AS own",
        f"explode(sequence(0, IF({in_core}, n_outer, n_blocks) - 1)) AS other",
    )
    tiles = block_assignments.groupBy(
        "prefix", F.expr("least(own, other) * n_blocks + greatest(own, other) AS cell")
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(int(sign(own - other)) AS side, node))) AS sets"
        )
    )
    # Deduplicate tiles: one with the same sets as a tile in an earlier tree adds no new pairs.
    distinct_tiles = tiles.groupBy("sets").agg(
        F.expr("min(struct(prefix, cell)) AS tile")
    )
    return distinct_tiles.select("tile.*", F.inline("sets"))


def _compare_tiles(
    tiles: DataFrame,
    shingles: DataFrame,
    settings: LSHForestSettings,
    depth: int,
    searched_depth: int | None,
    include_pairs: bool,
) -> DataFrame:
    """Return materialized summaries of the new links found with a prefix of ``depth`` labels."""
    threshold = settings.exact_threshold()
    min_matching_labels = settings.least_agreement()

    def map_tiles(
        members: DataFrame, func: Callable[[Tile], Iterator], schema: str
    ) -> DataFrame:
        def process_tile(rows: pa.RecordBatch) -> Iterator:
            return func(Tile(rows, threshold, depth, searched_depth))

        return map_groups(
            members, ["prefix", "cell"], ["side", "node"], process_tile, schema
        )

    set_columns = ("node", "crowd", "n_copies", "n_shingles", "paths")
    members = tiles.select("prefix", "cell", "side", *set_columns)
    candidates = map_tiles(
        members,
        lambda tile: [tile.promising_rows(min_matching_labels).columns],
        ", ".join(map(" ".join, members.dtypes)),
    )
    links = map_tiles(
        lookup_join(candidates, shingles, ["node"], "inner"),
        lambda tile: tile.links(include_pairs),
        "node bigint, reached bigint, n_similar bigint, weakest double, "
        "partners array<bigint>, similarities array<double>",
    )
    return materialize(links)


def _min_similarity_histogram(link_dfs: list[DataFrame]) -> dict[float, int]:
    """Count linked sets by their minimum similarity, rounded down to a whole percent."""
    min_similarities = (
        union_all(link_dfs)
        .groupBy("node")
        .agg(F.expr("floor(100 * min(weakest)) AS percent"))
    )
    return {
        row.percent / 100: row["count"]
        for row in min_similarities.groupBy("percent").count().collect()
    }


def _build_duplicate_clusters(result: _SearchResult) -> DataFrame:
    """Return each ``fingerprint`` with its ``first`` row, cluster ``leader`` and document counts."""
    edges = result.links.where("node <> reached").selectExpr(
        "node AS src", "reached AS dst"
    )
    similar_counts = result.links.groupBy("node").agg(
        F.sum("n_similar").alias("n_similar")
    )
    sets = result.sets.select("node", "fingerprint", "first", "n_copies")
    components = connected_components_with_joins(edges.distinct(), [])
    representatives = (
        components.join(sets, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    clustered = lookup_join(components, representatives, ["component"]).join(
        similar_counts, "node"
    )
    return sets.join(clustered, "node", "left").selectExpr(
        "fingerprint",
        "first",
        "n_copies",
        "coalesce(leader, first) AS leader",
        "coalesce(n_similar, 0) AS n_similar",
    )
