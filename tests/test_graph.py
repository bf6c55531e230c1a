"""Test the in-task and join-based graph algorithms against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from atrium.definitions import sql_definition
from atrium.network import jobs
from atrium.operators.graph.betweenness import (
    betweenness,
    accumulate_dependencies,
    estimate_betweenness,
)
from atrium.operators.graph.communities import label_propagation
from atrium.operators.graph.components import connected_components
from atrium.operators.graph.pagerank import pagerank
from atrium.operators.graph.triangles import triangles
from atrium.sources.tables import create_local_df
from atrium.stores.jobs import store_table
from tests.support import assert_same_rows, collect_by_key, run_sql

# At this threshold, the random graph below uses the join-based path and the others run in-task.
FEW_EDGES = 12


def random_edges(n_nodes: int, n_edges: int, seed: int, first: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    pairs = {
        tuple(sorted(rng.sample(range(first, first + n_nodes), 2)))
        for _ in range(n_edges)
    }
    return [(a, b, rng.randint(1, 9)) for a, b in sorted(pairs)]


GRAPHS = {
    1: [(1, 2, 5), (2, 3, 1), (3, 4, 1), (4, 5, 2)],
    2: [(10, leaf, 3) for leaf in range(11, 17)],
    3: [(20, 21, 1), (20, 22, 1), (21, 23, 1), (22, 23, 1), (-7, 2**60, 4)],
    4: [*random_edges(18, 45, seed=2, first=100), (130, 131, 1), (131, 132, 2)],
}


def make_edge_df(spark, graphs: dict):
    rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
    return create_local_df(
        spark, rows, "graph bigint, src bigint, dst bigint, weight bigint"
    )


def neighbours(edges) -> dict[int, dict[int, int]]:
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    return dict(adjacency)


def shortest_paths(edges) -> dict[int, dict[int, tuple[int, int]]]:
    """Return the distance and shortest-path count from each source to each reachable node."""
    adjacency, paths = neighbours(edges), {}
    for source in adjacency:
        visited, frontier = {}, Counter({source: 1})
        for distance in range(len(adjacency)):
            visited.update(
                {node: (distance, count) for node, count in frontier.items()}
            )
            steps = [
                (dst, n)
                for src, n in frontier.items()
                for dst in adjacency[src].keys() - visited
            ]
            frontier = Counter()
            for dst, count in steps:
                frontier[dst] += count
        paths[source] = visited
    return paths


def true_betweenness(edges) -> dict[int, float]:
    paths = shortest_paths(edges)
    scores = dict.fromkeys(paths, 0.0)
    for s, t in combinations(paths, 2):
        for v in paths[s].keys() - {s, t} if t in paths[s] else ():
            if paths[s][v][0] + paths[v][t][0] == paths[s][t][0]:
                scores[v] += paths[s][v][1] * paths[v][t][1] / paths[s][t][1]
    return scores


def true_pagerank(edges, damping: float = 0.85) -> dict[int, float]:
    adjacency = neighbours(edges)
    weights = np.array([[adjacency[a].get(b, 0) for b in adjacency] for a in adjacency])
    transition = weights / weights.sum(axis=0)
    teleport = np.full(len(adjacency), (1 - damping) / len(adjacency))
    return dict(
        zip(
            adjacency,
            np.linalg.solve(
                np.eye(len(adjacency)) - damping * transition, teleport
            ).tolist(),
        )
    )


def true_components(edges) -> dict[int, int]:
    return {node: min(reachable) for node, reachable in shortest_paths(edges).items()}


def solve_per_node(solver, graphs: dict = GRAPHS) -> list[tuple]:
    return [
        (graph, *item)
        for graph, edges in graphs.items()
        for item in solver(edges).items()
    ]


@pytest.mark.parametrize("max_edges", [1000, FEW_EDGES])
def test_betweenness(spark, max_edges):
    actual = betweenness(make_edge_df(spark, GRAPHS), ["graph"], max_edges)
    assert_same_rows(actual, solve_per_node(true_betweenness))


def test_join_based_betweenness_accumulates_across_source_batches(spark):
    graphs = {3: GRAPHS[3]}
    source_rows = [(3, node) for node in neighbours(GRAPHS[3])]
    sources = create_local_df(spark, source_rows, "graph bigint, node bigint")
    edges = make_edge_df(spark, graphs)
    actual = accumulate_dependencies(
        edges, ["graph"], sources, max_edges=0, visits_per_wave=15
    )
    assert_same_rows(actual, solve_per_node(true_betweenness, graphs))


def test_sampled_betweenness_is_within_error_bounds_and_deterministic(spark):
    communities = [
        edge for c in range(8) for edge in random_edges(150, 500, c, first=150 * c)
    ]
    bridges = [(150 * c, 150 * c + 200, 1) for c in range(7)]
    edges = make_edge_df(spark, {1: communities + bridges})
    exact = collect_by_key(betweenness(edges, ["graph"]), "node", "betweenness")
    estimates = estimate_betweenness(edges, ["graph"], error=0.15).collect()

    errors = [abs(row.betweenness - exact[row.node]) for row in estimates]
    assert 0 < sum(errors) <= 0.5 * sum(exact.values())
    for row, error in zip(estimates, errors):
        assert error <= 0.15 * row.group_size * (row.group_size - 1) / 2
        assert exact[row.node] > 0 or row.betweenness == 0
    rerun = estimate_betweenness(edges.repartition(5), ["graph"], error=0.15)
    assert sorted(rerun.collect()) == sorted(estimates)


def test_in_task_pagerank(spark):
    assert_same_rows(
        pagerank(make_edge_df(spark, GRAPHS), ["graph"]), solve_per_node(true_pagerank)
    )


def test_join_based_pagerank(spark):
    actual = pagerank(
        make_edge_df(spark, GRAPHS), ["graph"], damping=0.3, max_edges=FEW_EDGES
    )
    assert_same_rows(actual, solve_per_node(lambda edges: true_pagerank(edges, 0.3)))


@pytest.mark.parametrize("max_edges", [1000, FEW_EDGES])
def test_connected_components_with_long_chain(spark, max_edges):
    chain = random.Random(1).sample(range(1000, 1120), 120)
    graphs = {**GRAPHS, 5: [(a, b, 1) for a, b in zip(chain, chain[1:])]}
    actual = connected_components(make_edge_df(spark, graphs), ["graph"], max_edges)
    assert_same_rows(actual, solve_per_node(true_components, graphs))


def test_triangles_are_listed_once_with_their_weights(spark):
    expected = []
    for graph, edges in GRAPHS.items():
        adjacency = neighbours(edges)
        for triple in combinations(sorted(adjacency), 3):
            weights = [adjacency[a].get(b) for a, b in combinations(triple, 2)]
            if all(weights):
                expected.append((graph, list(triple), sorted(weights)))
    actual = triangles(make_edge_df(spark, GRAPHS), ["graph"])
    assert_same_rows(
        actual.selectExpr("graph", "nodes", "sort_array(weights)"), expected
    )


def test_label_propagation_separates_two_cliques_joined_by_a_weak_edge(spark):
    cliques = [
        (a, b, 5)
        for group in (range(4), range(4, 8))
        for a, b in combinations(group, 2)
    ]
    labels = label_propagation(
        make_edge_df(spark, {1: [*cliques, (3, 4, 1)]}), ["graph"], sweeps=6
    )
    assert collect_by_key(labels, "node", "label") == {
        node: node // 4 * 4 for node in range(8)
    }


def test_join_based_label_propagation_matches_in_task_result(spark):
    edges = make_edge_df(spark, {**GRAPHS, 5: random_edges(80, 120, seed=7)})
    assert_same_rows(
        *(label_propagation(edges, ["graph"], 6, max_edges) for max_edges in (0, 1000))
    )


@pytest.fixture(params=["messy_dir", "sample_dir"])
def portfolio(request):
    """Return a data folder, its edges by mall, and each store's anchor flag by mall."""
    data_dir = request.getfixturevalue(request.param)
    graphs = defaultdict(list)
    anchor_flags = defaultdict(dict)
    for mall, a, b, weight in run_sql(data_dir, sql_definition(jobs.covisit_edges))[1]:
        graphs[mall] += [(a, b, weight)] if a < b else []
    stores_sql = (
        f"SELECT mall_id, store_code, is_anchor FROM ({sql_definition(store_table)})"
    )
    for mall, store, is_anchor in run_sql(
        data_dir, f"{stores_sql} WHERE mall_id IS NOT NULL"
    )[1]:
        anchor_flags[mall][store] = is_anchor
    return data_dir, graphs, anchor_flags
