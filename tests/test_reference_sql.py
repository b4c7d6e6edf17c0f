"""Each job with reference SQL returns exactly the rows that SQL states, on clean and odd extracts."""

from __future__ import annotations

import pytest

from roadtoll.cli import JOBS
from roadtoll.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_result

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = duckdb_result(data_dir, SQL[name])
    actual = JOBS[name](spark, data_dir).toPandas()
    assert_same_rows(actual, expected)
