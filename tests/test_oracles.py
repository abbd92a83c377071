"""Every job with a SQL statement of its result equals that statement run in DuckDB."""

from __future__ import annotations

import pytest

from compare import compare, duckdb_for
from contrail.plans import jobs
from contrail.plans.oracle import load_oracle_sql

SQL = load_oracle_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, tables)
    problems = compare(result, duckdb_for(tables), SQL[name])
    assert not problems, "\n".join(problems)


def test_every_statement_names_a_job():
    assert all(hasattr(jobs, name) for name in SQL)
