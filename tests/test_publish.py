"""Published names: reports show the current order lines, histories hold one copy of a day."""

from __future__ import annotations

import os

import pytest

from starlens.plans import advanced, runs
from starlens.sources import read_table

STAR = ("fact_sales", "dim_customers", "dim_products")


@pytest.fixture()
def growing_star(spark, sf0001, tmp_path):
    """A copy of the small star whose order lines can grow."""
    for name in STAR:
        read_table(spark, sf0001, name).write.parquet(os.path.join(str(tmp_path), f"{name}.parquet"))
    return str(tmp_path)


def _revenue(df):
    return df.agg({"total_sales": "sum"}).first()[0]


def test_report_names_show_lines_that_arrive_later(spark, growing_star):
    advanced.report_products_view(spark, growing_star)
    runs.advanced_analysis_run(spark, growing_star).collect()
    before = {name: _revenue(spark.table(name)) for name in advanced.LIVE_REPORTS}
    path = os.path.join(growing_star, "fact_sales.parquet")
    spark.read.parquet(path).write.mode("append").parquet(path)
    for name, revenue in before.items():
        assert _revenue(spark.table(name)) == 2 * revenue


def test_rerun_snapshot_replaces_only_itself(spark, growing_star):
    first = runs.report_customers_snapshot(spark, growing_star, "2025-01-01").count()
    for _ in range(2):
        again = runs.report_customers_snapshot(spark, growing_star, "2026-01-01").count()
    history = spark.table("report_customers_history")
    assert {str(r.as_of): r["count"] for r in history.groupBy("as_of").count().collect()} == {
        "2025-01-01": first, "2026-01-01": again}
