"""Compare each job with its SQL definition on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shopmill.cli import find_jobs
from shopmill.definitions import has_sql_definition, read_sql_definition
from tests.support import assert_matches_sql

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not has_sql_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Small jobs mostly wait, so they run concurrently."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["shop"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, shop): pool.submit(run_job, name, request.getfixturevalue(shop))
        for name, shop in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(request, results, name, shop):
    data_dir = request.getfixturevalue(shop)
    assert_matches_sql(
        results[name, shop].result(), read_sql_definition(name), data_dir
    )


@pytest.mark.parametrize("shop", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_empty_input(results, name, shop):
    summary_row_counts = {
        "populate_by_profile": 3,
        "restore_from_export": 6,
        "write_clustered": 5,
    }
    assert results[name, shop].result().num_rows == summary_row_counts.get(name, 0)
