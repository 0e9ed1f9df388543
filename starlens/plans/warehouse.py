"""A lasting warehouse: stored tables, and reports as views over them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.partitions import task_count
from starlens.operators.reports import customer_report_query, product_report_query
from starlens.plans.advanced import REPORT_CUSTOMERS_SQL, REPORT_PRODUCTS_SQL
from starlens.plans.catalog import PRODUCT_CATALOG_UPSERT_SQL, current_products
from starlens.plans.common import REPORT_DATE, star
from starlens.plans.extended import deduplicate_lines
from starlens.publish import SCHEMA, publish_table, publish_view

# The objects of the warehouse and the column whose total is reported for each.
MEASURED = {"fact_sales": "sales_amount", "dim_customers": None, "dim_products": None,
            "report_customers": "total_sales", "report_products": "total_sales"}


def warehouse_refresh(spark: SparkSession, folder: str, as_of: str = REPORT_DATE, schema: str = SCHEMA) -> DataFrame:
    """Load the tables of `folder` into the warehouse `schema`: order lines without repeats,
    customers, and products with all catalogue deliveries merged. Both lifetime reports are views
    over these tables, so order lines added to the stored sales show in them.

    In a session with a persistent catalog the names outlive the session. A rerun replaces the
    tables. Returns object_name, row_count and total_sales as read back through each name."""
    s = star(spark, folder)
    publish_table(spark, deduplicate_lines(s.sales), "fact_sales", schema)
    publish_table(spark, s.customers, "dim_customers", schema)
    publish_table(spark, current_products(spark, folder), "dim_products", schema)
    sales = f"{schema}.fact_sales"
    tasks = task_count(spark.table(sales))
    publish_view(spark, f"{schema}.report_customers", customer_report_query(sales, f"{schema}.dim_customers", as_of, tasks=tasks))
    publish_view(spark, f"{schema}.report_products", product_report_query(sales, f"{schema}.dim_products", as_of, tasks=tasks))
    measured = []
    for name, column in MEASURED.items():
        total = F.sum(column) if column else F.lit(None)
        measured.append(spark.table(f"{schema}.{name}").agg(F.count("*").alias("row_count"), total.cast("decimal(38,2)").alias("total_sales"))
                        .select(F.lit(name).alias("object_name"), "row_count", "total_sales"))
    return reduce(DataFrame.unionByName, measured)


WAREHOUSE_REFRESH_SQL = f"""
WITH stored_sales AS (SELECT DISTINCT * FROM fact_sales), stored_products AS ({PRODUCT_CATALOG_UPSERT_SQL})
SELECT 'fact_sales' AS object_name, count(*) AS row_count, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales FROM stored_sales
UNION ALL SELECT 'dim_customers', count(*), NULL FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), NULL FROM stored_products
UNION ALL SELECT 'report_customers', count(*), CAST(sum(total_sales) AS DECIMAL(38,2))
  FROM ({REPORT_CUSTOMERS_SQL.replace("fact_sales", "stored_sales")})
UNION ALL SELECT 'report_products', count(*), CAST(sum(total_sales) AS DECIMAL(38,2))
  FROM ({REPORT_PRODUCTS_SQL.replace("fact_sales", "stored_sales").replace("dim_products", "stored_products")})
"""
