"""Validate each job against its reference SQL on sample, edge-case and empty tables."""

import pytest

from starmart.plans.catalog import discover_jobs
from tests.support import check_jobs_concurrently, get_file_mtimes

JOBS = discover_jobs()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, compiled, large, spark):
    source_dir = request.getfixturevalue(request.param)
    selected_job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_returns_what_its_sql_states
    }
    mtimes_before = get_file_mtimes(source_dir)
    session = {"sample": compiled, "awkward": large, "empty": spark}[request.param]
    results = check_jobs_concurrently(
        session, (JOBS[name] for name in sorted(selected_job_names)), source_dir
    )
    assert get_file_mtimes(source_dir) == mtimes_before, "a job changed its source"
    return results


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_what_its_sql_states(outcomes, name):
    outcomes[name].result()


def test_all_jobs_have_docstrings():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
