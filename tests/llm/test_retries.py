"""Test that jobs return the same rows when tasks are retried after simulated failures."""

from __future__ import annotations

from unittest import mock

from pyspark import TaskContext

from atrium.llm import jobs, tasks
from atrium.llm.storage import read_manifest
from atrium.session import run_concurrently
from tests.support import assert_same_rows, collect_rows


def fail_first_task_attempts():
    """Return a patch that fails each batch-mapping task once, after it has done all its work."""
    original_merge = tasks._merge_small

    def merge_then_fail(batches):
        yield from original_merge(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This attempt is lost")

    return mock.patch.object(tasks, "_merge_small", merge_then_fail)


def test_task_retries_preserve_results_and_orphan_files_are_ignored(
    spark, awkward_corpus, tmp_path
):
    def run_jobs(out_dir: str) -> list[list[tuple]]:
        job_fns = [
            lambda: jobs.packed_tokens(spark, awkward_corpus, out_dir),
            lambda: jobs.archived_pages(spark, awkward_corpus, out_dir),
            lambda: jobs.sentence_pieces(spark, awkward_corpus),
            lambda: jobs.near_duplicates(spark, awkward_corpus),
            lambda: jobs.language_model_scores(spark, awkward_corpus),
            lambda: jobs.nearest_vectors(spark, awkward_corpus),
            lambda: jobs.token_alignment(spark, awkward_corpus),
        ]
        return run_concurrently(spark, lambda job_fn: collect_rows(job_fn()), job_fns)

    baseline_results = run_jobs(f"{tmp_path}/undisturbed")
    with fail_first_task_attempts():
        retried_results = run_jobs(f"{tmp_path}/repeated")
    for actual, expected in zip(retried_results, baseline_results):
        assert expected
        assert_same_rows(actual, expected)

    tokens_dir = tmp_path / "repeated" / "processed" / "tokens"
    n_manifest_entries = read_manifest(spark, str(tokens_dir)).count()
    assert len(list(tokens_dir.glob("shards/*.tok"))) == 2 * n_manifest_entries
