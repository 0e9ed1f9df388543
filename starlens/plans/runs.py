"""Whole-script runs and report snapshots.

A script run executes every statement of one analysis script on the same star, writes
each result as a table named after the statement (all in one run folder) and returns one
row per statement with the number of rows it produced, counted from the written table. The
two reports keep their published names, which always show the current order lines.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.reports import customer_report
from starlens.plans import advanced, exploration
from starlens.plans.common import REPORT_DATE, star
from starlens.publish import append_snapshot, publish, run_folder
from starlens.session import source_dir


def run_script(spark: SparkSession, folder: str, statements: dict, job: str,
               parallel: int = 8) -> DataFrame:
    """Run `statements` (name -> function of (spark, folder)), write each result under its
    own name and return (query_name, row_count) per statement, in statement order.

    The statements are independent, so up to `parallel` of them are submitted at once:
    one small statement leaves most executor slots idle, and Spark's scheduler fills
    them with the tasks of the other running jobs.
    """
    out = run_folder(spark, job)

    def write(item):
        name, fn = item
        result = fn(spark, folder)
        if name not in advanced.LIVE_REPORTS:
            return publish(spark, result, name, out)
        path = os.path.join(out, name)
        result.write.parquet(path)
        return spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(write, statements.items()))
    counts = [table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("query_name"), "row_count")
              for name, table in zip(statements, written)]
    return reduce(DataFrame.unionByName, counts)


def exploration_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every exploration statement end to end and record each one's row count."""
    return run_script(spark, folder, exploration.EXPLORATION, "exploration_run")


def advanced_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every advanced-analysis statement end to end (trends, cumulative, performance,
    share, segments and both reports)."""
    return run_script(spark, folder, advanced.ADVANCED, "advanced_analysis_run")


def _count_sql(statements: dict, module) -> str:
    parts = [f"SELECT '{name}' AS query_name, CAST(count(*) AS BIGINT) AS row_count "
             f"FROM ({getattr(module, name.upper() + '_SQL')})" for name in statements]
    return "\nUNION ALL ".join(parts)


EXPLORATION_RUN_SQL = _count_sql(exploration.EXPLORATION, exploration)
ADVANCED_ANALYSIS_RUN_SQL = _count_sql(advanced.ADVANCED, advanced)

SNAPSHOT_COLUMNS = ["as_of", "customer_key", "customer_number", "customer_name", "age", "age_group",
                    "customer_segment", "recency", "total_orders", "total_sales", "total_quantity",
                    "last_order_date", "lifespan", "avg_order_value", "avg_monthly_spend"]


def customer_report_history(spark: SparkSession, folder: str) -> str:
    """Location of the customer-report history for the star in `folder`."""
    return source_dir(spark, "report_customers_history", folder)


def report_customers_snapshot(spark: SparkSession, folder: str, as_of: str = REPORT_DATE,
                              history: str | None = None) -> DataFrame:
    """Add the customer report at `as_of` to a dated history partitioned by `as_of` and
    return that snapshot. The history is published as `report_customers_history`. Re-running
    an `as_of` replaces only that snapshot for its readers; other snapshots stay as they were."""
    s = star(spark, folder)
    history = history or customer_report_history(spark, folder)
    report = customer_report(s.sales, s.customers, as_of).withColumn("as_of", F.lit(as_of).cast("date"))
    snapshots = append_snapshot(spark, report, history, "as_of", "report_customers_history")
    return snapshots.where(F.col("as_of") == F.lit(as_of).cast("date")).select(*SNAPSHOT_COLUMNS)


REPORT_CUSTOMERS_SNAPSHOT_SQL = f"SELECT DATE '{REPORT_DATE}' AS as_of, * FROM ({advanced.REPORT_CUSTOMERS_SQL})"
