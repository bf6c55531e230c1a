"""Main text extraction from web pages, using boosted trees to classify DOM nodes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.arrays import RaggedArray
from atrium.llm.boosting.trees import BoostedTrees, fit_boosted_trees
from atrium.llm.tasks import map_batches, map_texts, to_utf8_bytes, iter_text_batches
from atrium.llm.web.dom import Node, parse_page
from atrium.llm.web.features import DomForest, extract_node_features
from atrium.llm.web.layouts import training_page


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees, html: str = "html"
) -> DataFrame:
    """Add a ``blocks`` column of the article's paragraphs, headings and other blocks, in order.

    Character references are decoded and consecutive whitespace is collapsed to one space. The
    model scores the nodes of the whole page, and ``select_content_nodes`` reconciles predictions
    between ancestors and descendants. Null pages, empty pages and pages without an article produce
    no blocks. Runs in a single pass without a shuffle.
    """

    def extract_batch(html_batch: list[bytes]) -> list[list[list[str]]]:
        forest = _parse_pages(html_batch)
        nonempty_indices, features = extract_node_features(forest)
        logits = np.full(len(forest.nodes), np.nan)
        logits[nonempty_indices] = model.logits(features)
        offsets = forest.offsets.tolist()
        spans = (slice(start, end) for start, end in zip(offsets, offsets[1:]))
        return [[_blocks(forest.nodes[span], logits[span]) for span in spans]]

    return map_texts(pages_df, html, extract_batch, "blocks array<string>")


def fit_extractor(
    labelled_df: DataFrame, max_nodes: int = 200_000, html: str = "html"
) -> BoostedTrees:
    """Train on pages whose main text is labelled ``data-main="1"``, with exclusions labelled "0".

    A node is a positive example if it contains any main text. Training samples up to ``max_nodes``
    nodes, taking those with the lowest feature hashes. A model trained on no nodes extracts
    nothing.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for html_batch in (
            chunk for batch in batches for chunk in iter_text_batches(batch.column(0))
        ):
            forest = _parse_pages(html_batch)
            nonempty_indices, features = extract_node_features(forest)
            is_main = [
                node.label and bool("".join(node.parts).strip())
                for node in forest.nodes
            ]
            feature_rows = RaggedArray(
                features.ravel(),
                np.arange(len(nonempty_indices) + 1) * features.shape[1],
            )
            yield [
                feature_rows.as_bytes(),
                forest.subtree_sum(is_main)[nonempty_indices] > 0,
            ]

    examples_df = map_batches(
        labelled_df.select(to_utf8_bytes(html)),
        build_examples,
        "features binary, label boolean",
    )
    sample = (
        examples_df.orderBy(F.xxhash64("features"), "label").limit(max_nodes).toArrow()
    )
    n_features = extract_node_features(_parse_pages([b""]))[1].shape[1]
    feature_matrix = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, n_features)
    return fit_boosted_trees(feature_matrix, sample["label"].to_numpy().astype(float))


def generate_layout_examples(spark: SparkSession, n_pages: int = 2000) -> DataFrame:
    """Generate labelled ``html`` in common layouts, as a substitute for hand-labelled pages."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [list(map(training_page, batch["id"].to_pylist()))] for batch in batches
        )

    return map_batches(
        spark.range(n_pages, numPartitions=-(-n_pages // 500)),
        generate_pages,
        "html string",
    )


def select_content_nodes(parents: Sequence[int], logits: Sequence[float]) -> list[bool]:
    """Return a mask of the most likely node selection that is consistent with the tree structure.

    Maximizes the sum of the selected ``logits`` under two constraints: descendants of an unselected
    node are unselected, and a selected non-leaf node has at least one selected child. Node 0 must
    be the root, and every other node must come after its parent.
    """
    scores = list(logits)
    best_child = [0] * len(scores)
    for node in reversed(range(len(scores))):
        if best_child[node]:
            scores[node] += min(scores[best_child[node]], 0)
        if node:
            parent = parents[node]
            scores[parent] += max(scores[node], 0)
            if not best_child[parent] or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node

    is_selected = [scores[0] > 0]
    for node, parent in enumerate(parents[1:], start=1):
        is_selected.append(
            is_selected[parent] and (scores[node] > 0 or best_child[parent] == node)
        )
    return is_selected


def _parse_pages(pages: list[bytes]) -> DomForest:
    return DomForest([parse_page(page.decode(errors="replace")) for page in pages])


def _blocks(nodes: list[Node], logits: np.ndarray) -> list[str]:
    """Return the selected text, grouped by block.

    Nodes with a NaN logit are empty or whitespace-only and do not affect the selection.
    """
    is_blank = np.isnan(logits)
    is_selected = select_content_nodes(
        [node.parent for node in nodes], np.where(is_blank, -np.inf, logits).tolist()
    )
    text_runs = (
        node for node in compress(nodes, is_blank | is_selected) if not node.tag
    )
    lines = groupby(text_runs, attrgetter("line"))
    words_by_line = (
        "".join(part for run in line for part in run.parts).split() for _, line in lines
    )
    return [" ".join(words) for words in words_by_line if words]
