"""Every job with a SQL statement of its result matches DuckDB on the delivered tables."""

from __future__ import annotations

import pytest

from opskpi import jobs
from opskpi.plans.result_sql import STATEMENTS

from .compare import assert_same_rows, duckdb_rows

JOBS = {name: getattr(jobs, f"{name}_job") for name in STATEMENTS}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, sf0001, name):
    cols, rows = duckdb_rows(sf0001, STATEMENTS[name])
    assert_same_rows(JOBS[name](spark, sf0001), cols, rows)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    cols, rows = duckdb_rows(odd, STATEMENTS[name])
    assert_same_rows(JOBS[name](spark, odd), cols, rows)
