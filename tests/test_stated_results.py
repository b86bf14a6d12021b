"""Test that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from counterweight.plans import sql
from counterweight.plans.catalog import jobs
from tests.comparison import assert_same_rows, run_sql

SQL_JOBS = [name for name in jobs() if sql.has_sql(name)]


def assert_as_stated(spark, job, data_dir):
    result_df = jobs()[job](spark, data_dir)
    assert_same_rows(result_df.toArrow(), run_sql(sql.render_sql(job), data_dir))


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected jobs' comparisons on one dataset concurrently, since each uses one core."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = " ".join(item.name for item in request.session.items)
    job_names = [
        job for job in SQL_JOBS if f"[{request.param}-{job}]" in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        job: pool.submit(assert_as_stated, spark, job, data_dir) for job in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
