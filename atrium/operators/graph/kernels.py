"""The NumPy steps that a task runs on one graph of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive these functions with their closure, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arc visits held in memory at once while searching from several sources.
_ARC_VISITS_PER_BATCH = 500_000


def index_arcs(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted node ids, and each edge in both directions as positions among them."""
    ends = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    nodes, tails = np.unique(ends, return_inverse=True)
    return nodes, tails, np.roll(tails, edges.num_rows)


def build_node_table(
    edges: pa.Table, keys: Sequence[str], columns: dict[str, np.ndarray]
) -> pa.Table:
    """Per-node results, preceded by the keys of the graph they belong to."""
    graph = {key: pa.repeat(edges[key][0], len(columns["node"])) for key in keys}
    return pa.table({**graph, **columns})


def components(edges: pa.Table) -> dict[str, np.ndarray]:
    """The smallest node reachable from each node, by hooking roots and flattening the trees."""
    nodes, tails, heads = index_arcs(edges)
    root = np.arange(len(nodes))
    while (root[tails] != root[heads]).any():
        np.minimum.at(root, root[tails], root[heads])
        while (root != root[root]).any():
            root = root[root]
    return {"node": nodes, "component": nodes[root]}


def pagerank(
    edges: pa.Table, damping: float, steps: Sequence[float]
) -> dict[str, np.ndarray]:
    """Weighted PageRank by power steps, each extrapolated with its factor from ``steps``."""
    nodes, tails, heads = index_arcs(edges)
    weights = np.tile(edges["weight"].to_numpy().astype(float), 2)
    shares = weights / np.bincount(tails, weights)[tails]
    rank = former = np.full(len(nodes), 1 / len(nodes))
    for factor in steps:
        stepped = (1 - damping) / len(nodes) + damping * np.bincount(
            heads, rank[tails] * shares
        )
        rank, former = former + factor * (stepped - former), rank
    return {"node": nodes, "pagerank": rank}


def labels(edges: pa.Table, sweeps: int) -> dict[str, np.ndarray]:
    """Labels after some sweeps of voting, in which a node backs its own with its heaviest edge."""
    nodes, tails, heads = index_arcs(edges)
    n_nodes = len(nodes)
    weights = np.tile(edges["weight"].to_numpy(), 2)
    label = everyone = np.arange(n_nodes)
    heaviest = np.zeros(n_nodes, weights.dtype)
    np.maximum.at(heaviest, heads, weights)
    voters = np.append(tails, everyone)
    seats = np.append(heads, everyone)
    weights = np.append(weights, heaviest)
    for _ in range(sweeps):
        options, choice = np.unique(
            seats * n_nodes + label[voters], return_inverse=True
        )
        votes = np.zeros(len(options), weights.dtype)
        np.add.at(votes, choice, weights)
        ranked = options[np.lexsort((-votes, options // n_nodes))]
        label = ranked[np.searchsorted(ranked // n_nodes, everyone)] % n_nodes
    return {"node": nodes, "label": nodes[label]}


def compute_path_dependencies(
    edges: pa.Table, sources: pa.Table
) -> dict[str, np.ndarray]:
    """Each node's credit for the shortest paths that start at the given sources."""
    nodes, tails, heads = index_arcs(edges)
    hops = (heads - tails)[np.argsort(tails, kind="stable")]
    degrees = np.bincount(tails)
    starts = np.searchsorted(nodes, sources["node"].to_numpy())
    batch = max(1, _ARC_VISITS_PER_BATCH // len(hops))
    credit = np.zeros(len(nodes))
    for first in range(0, len(starts), batch):
        credit += _run_brandes_batch(degrees, hops, starts[first : first + batch]).sum(
            axis=0
        )
    return {"node": nodes, "betweenness": credit}


def _run_brandes_batch(
    degrees: np.ndarray, hops: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Breadth-first search and back-propagation from several starts, on a starts x nodes grid.

    ``hops`` lists every node's arcs in turn, as the difference between the two node positions.
    """
    n_nodes = len(degrees)
    arcs_end = np.cumsum(degrees)
    paths, credit, depth = np.zeros((3, len(starts) * n_nodes))
    finder = np.zeros(len(paths), dtype=np.int64)
    frontier = np.arange(len(starts)) * n_nodes + starts
    paths[frontier] = 1
    levels = []
    while len(frontier):
        depth[frontier] = len(levels)
        node = frontier % n_nodes
        fan = degrees[node]
        near = np.repeat(frontier, fan)
        far = (
            near
            + hops[
                np.arange(len(near)) + np.repeat(arcs_end[node] - np.cumsum(fan), fan)
            ]
        )
        unseen = np.flatnonzero(paths[far] == 0)
        near, far = near[unseen], far[unseen]
        np.add.at(paths, far, paths[near])
        levels.append((near, far))
        finder[far] = unseen
        frontier = far[finder[far] == unseen]
    for distance in range(len(levels), 1, -1):
        near, far = levels[distance - 1]
        np.add.at(credit, near, paths[near] / paths[far] * (1 / distance + credit[far]))
    return (credit * depth).reshape(len(starts), n_nodes)
