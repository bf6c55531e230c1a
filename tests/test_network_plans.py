"""Test that network jobs limit data movement and match the join-based path used for large graphs."""

from __future__ import annotations

from atrium.network import jobs
from atrium.operators.graph import betweenness, communities, components, edges, pagerank
from atrium.session import run_concurrently
from tests.support import assert_same_rows, get_final_plan, written_plans


def test_triangles_are_enumerated_once(spark, messy_dir):
    with written_plans() as plans:
        plans.append(get_final_plan(jobs.top_synergy_groups(spark, messy_dir)))
    assert "".join(plans).count("array_intersect") == 1


def test_betweenness_replicates_whole_graphs_at_most_once_per_core(spark, messy_dir):
    plan = get_final_plan(jobs.betweenness_centrality(spark, messy_dir))
    search_plan = plan[plan.index("MapInArrow") :]
    assert search_plan.index("explode(sequence(0, (n_tasks") < search_plan.index(
        "collect_list"
    )
    assert f", {spark.sparkContext.defaultParallelism}) AS n_tasks" in search_plan


def test_join_based_solvers_match_in_task_solvers(spark, messy_dir, monkeypatch):
    def run_jobs() -> list[list]:
        graph_jobs = (
            jobs.betweenness_centrality,
            jobs.store_communities,
            jobs.anchor_removal_impact,
            jobs.hub_pagerank,
        )
        return run_concurrently(
            spark, lambda job: job(spark, messy_dir).collect(), graph_jobs
        )

    def force_join_solver(graphs, keys, in_tasks, by_joins, max_edges):
        return edges.solve_by_size(graphs, keys, in_tasks, by_joins, 0)

    expected = run_jobs()
    for module in (betweenness, communities, components, pagerank):
        monkeypatch.setattr(module, "solve_by_size", force_join_solver)
    for actual_rows, expected_rows in zip(run_jobs(), expected):
        assert_same_rows(actual_rows, expected_rows)
