"""Physical plans: filters and column pruning reach the Parquet scan, no Python runs in
the data path, and top-k reports never sort their whole input."""

from __future__ import annotations

import pytest

from starlens.plans import advanced, exploration, extended
from tests.registry import with_sql


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [c for c in with_sql() if not c[0].startswith("stream_") and not c[0].endswith("_run")
         and c[0] not in {"fact_sales_dedup", "product_catalog_load", "product_catalog_upsert",
                          "report_customers_snapshot"}]


@pytest.mark.parametrize("name,fn,sql", BATCH, ids=[c[0] for c in BATCH])
def test_no_python_in_data_path(spark, sf0001, name, fn, sql):
    text = plan(fn(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_date_filter_and_columns_reach_the_scan(spark, sf0001):
    text = plan(advanced.daily_sales(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_date)]" in text
    assert "ReadSchema: struct<order_date:date,sales_amount:decimal(18,2)>" in text


def test_single_measure_reads_one_column(spark, sf0001):
    assert "ReadSchema: struct<sales_amount:decimal(18,2)>" in plan(exploration.total_sales(spark, sf0001))


def test_key_metrics_scans_the_fact_once(spark, sf0001):
    text = plan(exploration.key_metrics(spark, sf0001))
    assert text.count("fact_sales.parquet") == 1


def test_top_k_keeps_only_k_rows_per_partition(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(exploration.top_customers(spark, sf0001))
    assert "TakeOrderedAndProject" in plan(exploration.top_products(spark, sf0001))
    assert "WindowGroupLimit" in plan(exploration.product_rank(spark, sf0001))
    assert "WindowGroupLimit" in plan(extended.country_top_products(spark, sf0001))


def test_breakdowns_aggregate_before_the_join(spark, sf0001):
    df = exploration.revenue_by_customer(spark, sf0001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join LeftOuter")
    assert "Aggregate [customer_key" in text[join_at:]
