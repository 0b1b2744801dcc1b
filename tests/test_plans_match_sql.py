"""Tests that each predefined job with a reference SQL query returns the same result as that query."""

import pytest

from studylake.plans.sql import NONDETERMINISTIC_COLUMNS, list_sql_jobs, get_job_sql
from tests.comparison import assert_matches_sql, find_job


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = str(data_dir / "sf0.01")
    result_df = find_job(name)(spark, folder).drop(
        *NONDETERMINISTIC_COLUMNS.get(name, ())
    )
    assert_matches_sql(result_df, get_job_sql(name), folder)
