"""Tests that every catalog job with a reference SQL query returns exactly the same result as that query."""

import pytest

from jamline.catalog import discover_jobs
from jamline.statements import get_job_sql
from tests.compare import assert_same_table, run_sql

JOBS = discover_jobs()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        JOBS[name](spark, data_dir), run_sql(get_job_sql(JOBS[name]), data_dir)
    )
