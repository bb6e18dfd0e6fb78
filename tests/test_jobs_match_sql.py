"""Test every job with exact results against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import SQL_FILES, assert_matches_sql
from tillbook.catalog import discover_jobs

SESSION_FOR_DATA = {
    "sample_data": "spark",
    "awkward_data": "shuffling_spark",
    "sparse_data": "spark",
    "empty_data": "spark",
}


@pytest.fixture(scope="module", params=SESSION_FOR_DATA)
def comparisons(request):
    """Yield futures for the selected comparisons on one dataset, keyed by job name.

    The jobs are small, so they run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    spark = request.getfixturevalue(SESSION_FOR_DATA[request.param])
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def assert_job_matches_sql(name):
        assert_matches_sql(
            discover_jobs()[name](spark, data_dir), SQL_FILES[name], data_dir
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(assert_job_matches_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
