"""Every job with a SQL definition returns what that definition states."""

from __future__ import annotations

import pytest

from atrium.cli import JOB_PACKAGES, discover_jobs
from atrium.definitions import sql_definition
from atrium.session import run_concurrently
from tests.support import assert_same_rows, get_final_plan, run_sql, written_plans

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_package_jobs(subject: str) -> list:
    return [
        job
        for job in discover_jobs().values()
        if job.__module__.split(".")[1] == subject
    ]


def defined_jobs_of(subject: str) -> list:
    return list(filter(sql_definition, get_package_jobs(subject)))


def collect_job_failures(spark, jobs: list, data_dir: str) -> list[str]:
    """Run the jobs side by side, and describe each that fails or differs from its definition."""

    def failure_of(job) -> str | None:
        try:
            result = job(spark, data_dir)
            plan = get_final_plan(result)
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ]
            if sql := sql_definition(job):
                columns, expected = run_sql(data_dir, sql)
                assert result.columns == columns
                assert_same_rows(result, expected)
        except Exception as error:
            return f"{job.__name__}: {error!s:.500}"
        return None

    return list(filter(None, run_concurrently(spark, failure_of, jobs)))


@pytest.mark.parametrize("subject", list(filter(defined_jobs_of, JOB_PACKAGES)))
def test_on_a_realistic_portfolio(spark, sample_dir, subject):
    with written_plans() as plans:
        assert collect_job_failures(spark, defined_jobs_of(subject), sample_dir) == []
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)
    ]


@pytest.mark.parametrize("subject", list(filter(defined_jobs_of, JOB_PACKAGES)))
def test_on_messy_tables_planned_as_large_ones(spark, as_if_large, messy_dir, subject):
    assert collect_job_failures(spark, defined_jobs_of(subject), messy_dir) == []
