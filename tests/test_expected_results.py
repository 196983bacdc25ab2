"""Tests comparing each job that has a reference SQL query with that query's result in DuckDB.

Small tables leave most cores idle, so the selected jobs run concurrently before any comparison.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, connect
from tests.large_tables import treated_as_large
from tests.plan_guard import assert_plan_scales, guarded_writes
from tests.unruly_shop import write_edge_case_shop
from tillwork.plans.catalog import jobs
from tillwork.plans.expected_sql import build_expected_sql

JOBS_WITH_SQL = [name for name, job in jobs().items() if build_expected_sql(job)]


def run_selected_jobs(request, spark, source: str) -> dict[str, Future]:
    """Run the jobs whose tests were selected, checking the plan of every table they produce."""

    def run_job(name: str):
        result = jobs()[name](spark, source)
        assert_plan_scales(result)
        return result.toArrow()

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with guarded_writes(), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_selected_jobs(request, spark, sample), connect(sample)


@pytest.fixture(scope="module")
def on_unruly(request, spark, tmp_path_factory):
    source = write_edge_case_shop(tmp_path_factory.mktemp("unruly"), seed=1)
    with treated_as_large(spark):
        return run_selected_jobs(request, spark, source), connect(source)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(on_sample, name):
    futures, connection = on_sample
    assert (
        assert_matches_sql(
            futures[name].result(), connection, build_expected_sql(jobs()[name])
        )
        > 0
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_data_without_broadcasts(on_unruly, name):
    futures, connection = on_unruly
    assert (
        assert_matches_sql(
            futures[name].result(), connection, build_expected_sql(jobs()[name])
        )
        > 0
    )
