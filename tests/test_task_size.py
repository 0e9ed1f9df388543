"""Groupings with nearly a row for each order line: the number of tasks grows with the lines."""

from __future__ import annotations

import pytest

from starlens.operators import partitions
from starlens.operators.reports import customer_report
from starlens.plans import advanced, customers, extended, runs
from starlens.plans.common import REPORT_DATE, star


def snapshot_source(spark, folder):
    s = star(spark, folder)
    return customer_report(s.sales, s.customers, REPORT_DATE)


GROUPED = {
    "report_products": advanced.report_products,
    "report_products_view": advanced.ADVANCED["report_products"],
    "country_order_value_test": customers.country_order_value_test,
    "customer_product_breadth": advanced.customer_product_breadth,
    "report_customers": advanced.ADVANCED["report_customers"],
    "report_customers_snapshot": snapshot_source,
    "customer_report_by_country": extended.customer_report_by_country,
    "category_country_rollup": extended.category_country_rollup,
    "signup_cohort_activity": customers.signup_cohort_activity,
}


@pytest.mark.parametrize("name", GROUPED)
def test_tasks_grow_with_the_lines(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    lines = star(spark, sf0001).sales
    counts = {partitions.task_count(lines), partitions.task_count(lines.where("order_date IS NOT NULL"))}
    assert min(counts) > 40
    plan = GROUPED[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert any(f", {n}), REPARTITION_BY_NUM" in plan for n in counts)


def sorted_for_joins(plan):
    """Columns of all rows that `plan` sorts in order to join them."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    own = [c.output().apply(i).name() for c in children for i in range(c.output().size())]
    return set(own if plan.nodeName() == "SortMergeJoin" else []).union(*map(sorted_for_joins, children))


@pytest.mark.parametrize("name, counted", [
    ("customer_report_by_country", {"order_number"}), ("customer_product_breadth", {"order_number", "product_key"}),
    ("report_customers", {"order_number"}), ("report_products", {"order_number", "customer_key"})])
def test_large_dimension_needs_no_sorted_orders(spark, sf0001, name, counted):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the dimension were too large to send to every task
    try:
        columns = sorted_for_joins(GROUPED[name](spark, sf0001)._jdf.queryExecution().sparkPlan())
    finally:
        spark.conf.set(limit, before)
    assert columns and not columns & counted


def test_script_run_publishes_reports_whose_tasks_grow(spark, sf0001, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    runs.advanced_analysis_run(spark, sf0001)
    tasks = partitions.task_count(star(spark, sf0001).sales)
    for name in advanced.LIVE_REPORTS:
        assert f", {tasks}), REPARTITION_BY_NUM" in spark.table(name)._jdf.queryExecution().executedPlan().toString()


def test_script_run_publishes_reports_that_sort_no_orders(spark, sf0001):
    runs.advanced_analysis_run(spark, sf0001)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        columns = [sorted_for_joins(spark.table(name)._jdf.queryExecution().sparkPlan()) for name in advanced.LIVE_REPORTS]
    finally:
        spark.conf.set(limit, before)
    assert all(columns) and "order_number" not in set().union(*columns)
