"""Test k-truss decomposition against brute force, and hierarchical community invariants."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, count, pairwise

import pytest

from atrium.network import groups, jobs
from atrium.operators.graph import truss
from atrium.operators.graph.modularity import detect_hierarchical_communities
from atrium.sources.tables import create_local_df
from atrium.sources.workspace import materialize
from tests.support import assert_same_rows, collect_by_key, collect_rows

Graph = dict[tuple[int, int], int]
MALL_KEYS = ["mall_id"]


def make_edge_df(spark, graphs: dict[int, Graph]):
    rows = [
        (mall, *edge, weight)
        for mall, graph in graphs.items()
        for edge, weight in graph.items()
    ]
    return create_local_df(
        spark, rows, "mall_id bigint, src bigint, dst bigint, weight bigint"
    )


def random_graph_with_cliques(seed: int, n_nodes: int) -> Graph:
    """Generate a sparse random graph with a hub and possibly overlapping cliques."""
    rng = random.Random(seed)
    nodes = range(1000 * seed - 5, 1000 * seed - 5 + n_nodes)
    pairs = combinations(nodes, 2)
    edges = [(a, b) for a, b in pairs if rng.random() < (0.7 if a == nodes[0] else 0.1)]
    for size in (4, 4, 5, 8):
        edges += combinations(sorted(rng.sample(nodes, size)), 2)
    return {edge: rng.choice([1, 1, 2, 9]) for edge in edges}


def expected_trusses(mall: int, graph: Graph) -> list[tuple]:
    def build_adjacency(edges) -> dict[int, set]:
        neighbours = defaultdict(set)
        for a, b in edges:
            neighbours[a].add(b), neighbours[b].add(a)
        return neighbours

    rows, remaining, full_adjacency = {}, set(graph), build_adjacency(graph)
    for k in count(2):
        adjacency = build_adjacency(remaining)
        while low_support := {
            (a, b) for a, b in remaining if len(adjacency[a] & adjacency[b]) < k - 2
        }:
            remaining -= low_support
            adjacency = build_adjacency(remaining)
        if not remaining:
            return list(rows.values())
        for a, b in remaining:
            component = {a}
            while (
                expanded := component.union(*(adjacency[node] for node in component))
            ) != component:
                component = expanded
            group = (
                min(component),
                len(component),
                sum(graph[edge] for edge in remaining if edge[0] in component),
            )
            rows[a, b] = (
                mall,
                a,
                b,
                len(full_adjacency[a] & full_adjacency[b]),
                k,
                *group,
            )


def modularity(graph: Graph, community: dict[int, int]) -> float:
    total, strengths = sum(graph.values()), Counter()
    for (a, b), weight in graph.items():
        strengths[community[a]] += weight
        strengths[community[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in graph.items() if community[a] == community[b]
    )
    return internal_weight / total - sum(
        (s / (2 * total)) ** 2 for s in strengths.values()
    )


def get_community_levels(
    rows: list[tuple], mall: int
) -> list[tuple[dict[int, int], set[float]]]:
    mall_rows = [row[1:] for row in rows if row[0] == mall]
    levels = range(1, max(level for _, level, _, _ in mall_rows) + 1)
    return [
        (
            {n: c for n, lvl, c, _ in mall_rows if lvl == level},
            {q for _, lvl, _, q in mall_rows if lvl == level},
        )
        for level in levels
    ]


def test_truss_numbers_and_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(truss, "_WEDGES_PER_STEP", 64)
    bridged_cliques = [
        *combinations(range(4), 2),
        (3, 10),
        *combinations(range(10, 14), 2),
        (20, 21),
    ]
    graphs = {
        seed: random_graph_with_cliques(seed, 12 + 4 * seed) for seed in range(1, 12)
    }
    graphs[0] = dict.fromkeys(bridged_cliques, 2)
    expected = [
        row for mall, graph in graphs.items() for row in expected_trusses(mall, graph)
    ]
    assert (0, 10, 11, 2, 4, 10, 4, 12) in expected and (
        0,
        3,
        10,
        0,
        2,
        0,
        8,
        26,
    ) in expected
    assert_same_rows(groups.dense_synergy_groups(make_edge_df(spark, graphs)), expected)


def test_join_based_truss_numbers_match_brute_force(spark, as_if_large):
    star = {(0, leaf): 1 for leaf in range(1, 9)}
    graphs = {
        1: random_graph_with_cliques(1, 30),
        2: random_graph_with_cliques(2, 45),
        3: {(1, 2): 1},
        4: star,
    }
    actual = truss.compute_truss_numbers(
        materialize(make_edge_df(spark, graphs)), MALL_KEYS, max_edges=5
    )
    expected = [
        row[:5]
        for mall, graph in graphs.items()
        for row in expected_trusses(mall, graph)
    ]
    assert_same_rows(actual.drop("weight"), expected)


def test_truss_numbers_scale_to_high_degree_hub(spark):
    rim = spark.range(1, 90_001)
    wheel = rim.selectExpr("0L AS src", "id AS dst").union(
        rim.selectExpr("id", "id % 90000 + 1")
    )
    actual = truss.compute_truss_numbers(
        wheel.selectExpr("1L AS mall_id", "*", "1L AS weight"), MALL_KEYS
    )
    counts = actual.groupBy("n_triangles", "truss_no").count()
    assert_same_rows(counts, [(1, 3, 90_000), (2, 3, 90_000)])


def test_levels_are_nested_and_locally_optimal_with_correct_modularity(spark):
    graphs = {
        seed: random_graph_with_cliques(seed, 10 + 3 * seed) for seed in range(1, 15)
    }
    graphs[20] = {(i, i + 1): 1 + i for i in range(300)}
    graphs[21] = {(0, leaf): 1 for leaf in range(1, 50)}
    graphs[22] = {(-(2**63), 2**63 - 1): 2**60}
    edges = make_edge_df(spark, graphs)
    rows = collect_rows(detect_hierarchical_communities(edges, MALL_KEYS))
    reordered = edges.selectExpr(
        "mall_id", "dst AS src", "src AS dst", "weight"
    ).repartition(5)
    assert sorted(rows) == sorted(
        collect_rows(detect_hierarchical_communities(reordered, MALL_KEYS))
    )

    for mall, graph in graphs.items():
        levels = get_community_levels(rows, mall)
        for community, (reported,) in levels:
            assert reported == pytest.approx(modularity(graph, community))
            assert all(
                community[label] == label <= node for node, label in community.items()
            )
        for (fine, (fine_modularity,)), (coarse, (coarse_modularity,)) in pairwise(
            levels
        ):
            assert fine_modularity < coarse_modularity and all(
                coarse[node] == coarse[fine[node]] for node in fine
            )

        (first, (first_modularity,)), (last, (last_modularity,)) = levels[0], levels[-1]
        for a, b in [*graph, *(edge[::-1] for edge in graph)]:
            assert modularity(graph, {**first, a: first[b]}) < first_modularity + 1e-8
            merged = {
                node: last[b] if label == last[a] else label
                for node, label in last.items()
            }
            assert modularity(graph, merged) < last_modularity + 1e-8


def test_recovers_known_nested_communities(spark):
    def edge_weight(a: int, b: int) -> int:
        is_bridge = b - a == 15 and a % 15 == 0
        return 20 if a // 5 == b // 5 else 2 if a // 15 == b // 15 else int(is_bridge)

    graph = {
        edge: edge_weight(*edge)
        for edge in combinations(range(150), 2)
        if edge_weight(*edge)
    }
    levels = get_community_levels(
        collect_rows(
            detect_hierarchical_communities(make_edge_df(spark, {1: graph}), MALL_KEYS)
        ),
        1,
    )
    expected = [{node: node - node % size for node in range(150)} for size in (5, 15)]
    assert [community for community, _ in levels] == expected


def test_join_based_communities_match_in_task_result(spark):
    path_graph = {(i, i + 1): (9, 6, 9, 1)[i % 4] for i in range(11)}
    edges = materialize(
        make_edge_df(
            spark, {1: path_graph, 2: random_graph_with_cliques(2, 9), 3: {(1, 2): 1}}
        )
    )
    in_task_rows = collect_rows(detect_hierarchical_communities(edges, MALL_KEYS))
    assert len(get_community_levels(in_task_rows, 1)) == 2
    assert_same_rows(
        detect_hierarchical_communities(edges, MALL_KEYS, max_edges=1), in_task_rows
    )


def test_isolated_stores_form_singleton_communities(spark):
    stores = [(1, 7), (2, 7), (3, 7), (4, 8), (5, None)]
    actual = groups.community_hierarchy(
        make_edge_df(spark, {7: {(1, 2): 5}}),
        create_local_df(spark, stores, "store_code bigint, mall_id bigint"),
    )
    expected = [
        (1, 1, 7, 1, 0.0),
        (2, 1, 7, 1, 0.0),
        (3, 1, 7, 3, 0.0),
        (4, 1, 8, 4, None),
    ]
    assert_same_rows(actual, expected)


def test_coarsest_level_has_higher_modularity_than_label_propagation(spark, sample_dir):
    graphs = defaultdict(dict)
    for mall, a, b, weight in collect_rows(
        jobs.covisit_edges(spark, sample_dir).where("src < dst")
    ):
        graphs[mall][a, b] = weight
    labels = collect_by_key(
        jobs.store_communities(spark, sample_dir), "store_code", "community"
    )
    max_modularity = (
        jobs.community_hierarchy(spark, sample_dir)
        .groupBy("mall_id")
        .max("modularity")
        .dropna()
    )
    assert sum(q for _, q in collect_rows(max_modularity)) > sum(
        modularity(g, labels) for g in graphs.values()
    )
