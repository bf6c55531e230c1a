"""Each pair of vector blocks is processed exactly once, without replicating block data."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from atrium.llm.search.blocks import VectorBlocks, partition_into_blocks, map_tiles

N_TASKS = 4


def make_blocks(spark, n_vectors: int) -> VectorBlocks:
    return partition_into_blocks(
        spark.range(n_vectors).selectExpr("id", "array(id) AS codes"), 100
    )


@pytest.fixture(scope="module")
def sides(spark) -> tuple[VectorBlocks, VectorBlocks]:
    return make_blocks(spark, 300), make_blocks(spark, 1000)


def test_each_block_pair_is_processed_once_with_few_query_blocks_per_task(
    as_if_large, sides
):
    def describe_tile(query_block, row_block):
        yield query_block["id"][:1], row_block["id"][:1], [
            len(query_block) * len(row_block)
        ]

    queries, rows = sides
    tiles_df = map_tiles(
        queries, rows, describe_tile, "query bigint, row bigint, n_pairs bigint"
    )
    tiles = tiles_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert (
        len({(tile.query, tile.row) for tile in tiles})
        == len(tiles)
        == queries.count * rows.count
    )
    assert sum(tile.n_pairs for tile in tiles) == 300 * 1000
    assert len({tile.task for tile in tiles}) == N_TASKS
    assert len({(tile.task, tile.query) for tile in tiles}) < N_TASKS + queries.count


def test_blocks_are_stored_once_and_referenced_by_file_name(sides):
    for blocks in sides:
        files = {file.name for file in Path(urlparse(blocks.folder).path).iterdir()}
        assert blocks.table.columns == ["block", "file"]
        assert (
            files == {row.file for row in blocks.table.collect()}
            and len(files) == blocks.count
        )
