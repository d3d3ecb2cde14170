"""Every job with reference SQL must return exactly what the SQL returns, on a regular scale factor
and on the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from oracle import diff, duckdb_rows
from starmart import jobs
from starmart.plans.reference_sql import ORACLE_SQL

# Queries whose SQL checks a library job directly.
JOB_QUERIES = sorted(name for name in ORACLE_SQL if name in jobs.JOBS)


@pytest.mark.parametrize("name", JOB_QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    sf_dir = request.getfixturevalue(folder)
    df = jobs.JOBS[name](spark, sf_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(sf_dir, ORACLE_SQL[name])
    assert df.columns == cols
    problem = diff(rows, expected)
    assert not problem, problem


def test_reports_come_out_sorted(spark, sf001):
    q1 = [(r.year, r.month) for r in jobs.monthly_revenue_yoy(spark, sf001).collect()]
    assert q1 == sorted(q1)
    q2 = [(r.seller_state, r.rank_in_state) for r in jobs.top_sellers_per_state(spark, sf001).collect()]
    assert q2 == sorted(q2)
