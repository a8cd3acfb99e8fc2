"""Compare every job that can be expressed in SQL against its reference query, row by row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmill.jobs import JOBS
from tests.support import assert_results_equal, run_sql, get_job_sql

EXACT_JOBS = [name for name in JOBS if get_job_sql(name)]


def compare(spark, job, base):
    assert_results_equal(JOBS[job](spark, base), run_sql(base, get_job_sql(job)))


@pytest.fixture(scope="module", params=EXACT_JOBS)
def comparisons(request, spark, small, odd, empty):
    """Return a job's comparison futures by dataset, run concurrently as small jobs mostly wait."""
    bases = {"small": small, "odd": odd, "empty": empty}
    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(compare, spark, request.param, bases[name])
            for name in bases
        }


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_job_matches_reference_sql(comparisons, tables):
    comparisons[tables].result()
