"""Test every entry point against its reference SQL on generated, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from almoner.queries import discover_jobs
from almoner.queries.cross_check import has_sql
from tests.comparing import assert_tables_equal, expected

QUERIES = discover_jobs()

# Jobs without reference SQL have dedicated tests on the generated tables, so they are only smoke-tested here.
CASES = [
    (folder_fixture, job_name)
    for job_name in QUERIES
    for folder_fixture in ("sample_folder", "odd_folder", "empty_folder")
    if has_sql(job_name) or folder_fixture != "sample_folder"
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently because query planning dominates on small tables."""

    def run_job(folder, job_name):
        return QUERIES[job_name](spark.newSession(), folder).toArrow()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (folder_fixture, job_name): pool.submit(
            run_job, request.getfixturevalue(folder_fixture), job_name
        )
        for folder_fixture, job_name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_entry_point(request, results, case):
    folder_fixture, job_name = case
    actual = results.pop(case).result()
    if has_sql(job_name):
        assert_tables_equal(
            actual, expected(request.getfixturevalue(folder_fixture), job_name)
        )


def test_every_entry_point_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
