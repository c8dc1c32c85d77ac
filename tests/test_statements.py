"""Verify that each job with a reference SQL statement returns exactly the same rows as that statement."""

import pytest

from newsflow.statements import load_sql_statements
from tests.support import assert_same_rows, run_job_sql


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("job", load_sql_statements())
def test_job_matches_reference_sql(result_of, request, job, folder):
    expected = run_job_sql(request.getfixturevalue(folder), job)
    assert expected.num_rows > 0
    assert_same_rows(result_of(job, folder), expected)
