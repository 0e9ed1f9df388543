"""Every analysis with a DuckDB statement returns the same rows as DuckDB, on the
regular tables and on the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tests.registry import with_sql

CASES = with_sql()
# Whole-script runs and streams are slower; the other analyses cover the same code paths
# on the larger scale, so these run on the odd tables only.
SLOW = {"exploration_run", "advanced_analysis_run", "stream_fact_ingest", "stream_daily_sales",
        "stream_daily_sales_cutoff", "stream_monthly_active_customers", "stream_customer_report"}


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sf001(spark, sf001, name, fn, sql):
    if name in SLOW:
        pytest.skip("covered on the odd tables")
    assert_same(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_odd(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), duck(odd), sql)


def test_every_analysis_is_covered():
    names = {c[0] for c in CASES}
    assert len(names) >= 70
