"""What is left of sales after refunds and costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.dimension import attach
from starlens.plans.common import star
from starlens.sources import read_table

NAMES = ["product_name", "category", "subcategory"]


def _total(column, kind: str = "decimal(28,2)") -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def _ratio(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def net_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, refunds and what remains per calendar month. A refund counts in the month in which the
    goods came back. Lines and returns without a date are left out."""
    none = F.lit(0).cast("decimal(18,2)")
    sold = star(spark, folder).dated_sales().select(F.trunc("order_date", "month").alias("sales_month"), F.col("sales_amount").alias("sold"), none.alias("back"))
    back = read_table(spark, folder, "fact_returns").where("return_date IS NOT NULL").select(
        F.trunc("return_date", "month").alias("sales_month"), none.alias("sold"), F.col("refund_amount").alias("back"))
    months = sold.unionByName(back).groupBy("sales_month").agg(_total("sold").alias("gross_sales"), _total("back").alias("refunds"))
    return months.select("*", (F.col("gross_sales") - F.col("refunds")).alias("net_sales"),
                         _ratio("refunds", "gross_sales").alias("refund_rate")).orderBy("sales_month")


NET_REVENUE_BY_MONTH_SQL = """
WITH r AS (SELECT order_date AS d, sales_amount AS s, 0 AS b FROM fact_sales UNION ALL SELECT return_date, 0, refund_amount FROM fact_returns),
     m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS sales_month, coalesce(sum(s), 0) AS g, coalesce(sum(b), 0) AS f FROM r WHERE d IS NOT NULL GROUP BY 1)
SELECT sales_month, CAST(g AS DECIMAL(28,2)) AS gross_sales, CAST(f AS DECIMAL(28,2)) AS refunds, CAST(g - f AS DECIMAL(29,2)) AS net_sales,
       CAST(f AS DOUBLE) / nullif(CAST(g AS DOUBLE), 0) AS refund_rate FROM m ORDER BY 1
"""


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Units and money sold and returned per product. Both tables are summed per key before they meet;
    products without a dimension row are one group."""
    s = star(spark, folder)
    sold = s.sales.groupBy("product_key").agg(F.sum("quantity").alias("sold"), F.sum("sales_amount").alias("sales"))
    back = read_table(spark, folder, "fact_returns").groupBy("product_key").agg(F.sum("quantity").alias("returned"), F.sum("refund_amount").alias("refund"))
    rows = attach(sold.unionByName(back, allowMissingColumns=True), s.products, "product_key", NAMES)
    sums = rows.groupBy("product_key", *NAMES).agg(
        _total("sold", "long").alias("sold_quantity"), _total("returned", "long").alias("returned_quantity"),
        _total("sales").alias("total_sales"), _total("refund").alias("refunds"))
    return sums.select("product_key", *NAMES, "sold_quantity", "returned_quantity", _ratio("returned_quantity", "sold_quantity").alias("return_rate"),
                       "total_sales", "refunds", (F.col("total_sales") - F.col("refunds")).alias("net_sales"))


PRODUCT_RETURN_RATES_SQL = """
WITH r AS (SELECT product_key AS k, quantity AS q, 0 AS rq, sales_amount AS s, 0 AS b FROM fact_sales
           UNION ALL SELECT product_key, 0, quantity, 0, refund_amount FROM fact_returns),
     g AS (SELECT p.product_key, product_name, category, subcategory, coalesce(sum(q), 0) AS q, coalesce(sum(rq), 0) AS rq,
                  coalesce(sum(s), 0) AS s, coalesce(sum(b), 0) AS b FROM r LEFT JOIN dim_products p ON p.product_key = k GROUP BY ALL)
SELECT product_key, product_name, category, subcategory, CAST(q AS BIGINT) AS sold_quantity, CAST(rq AS BIGINT) AS returned_quantity,
       CAST(rq AS DOUBLE) / nullif(CAST(q AS DOUBLE), 0) AS return_rate, CAST(s AS DECIMAL(28,2)) AS total_sales,
       CAST(b AS DECIMAL(28,2)) AS refunds, CAST(s - b AS DECIMAL(29,2)) AS net_sales FROM g
"""


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost and margin per product, and its lines sold below cost. Equal lines of a product are
    counted before the costs are attached, so a product with very many lines is few rows by then."""
    s = star(spark, folder)
    lines = s.sales.groupBy("product_key", "quantity", "sales_amount").agg(F.count("*").alias("n"))
    below = F.col("sales_amount") < F.col("quantity") * F.col("cost")
    sums = attach(lines, s.products, "product_key", ["product_name", "category", "cost"]).groupBy("product_key", "product_name", "category", "cost").agg(
        _total(F.col("sales_amount") * F.col("n")).alias("total_sales"), _total(F.col("quantity") * F.col("n"), "long").alias("total_quantity"),
        F.sum(F.when(below, F.col("n")).otherwise(0)).alias("below"))
    sums = sums.withColumn("total_cost", (F.col("total_quantity") * F.col("cost")).cast("decimal(38,2)"))
    sums = sums.withColumn("gross_margin", (F.col("total_sales") - F.col("total_cost")).cast("decimal(38,2)"))
    return sums.select("product_key", "product_name", "category", "cost", "total_sales", "total_quantity", "total_cost", "gross_margin",
                       _ratio("gross_margin", "total_sales").alias("margin_rate"), F.when(F.col("cost").isNotNull(), F.col("below")).alias("below_cost_lines"))


PRODUCT_PROFITABILITY_SQL = """
WITH g AS (SELECT p.product_key, product_name, category, cost, coalesce(sum(sales_amount), 0) AS s, coalesce(sum(quantity), 0) AS q,
                  count(*) FILTER (sales_amount < quantity * cost) AS b
           FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY ALL)
SELECT product_key, product_name, category, cost, CAST(s AS DECIMAL(28,2)) AS total_sales, CAST(q AS BIGINT) AS total_quantity,
       CAST(q * cost AS DECIMAL(38,2)) AS total_cost, CAST(s - q * cost AS DECIMAL(38,2)) AS gross_margin,
       CAST(s - q * cost AS DOUBLE) / nullif(CAST(s AS DOUBLE), 0) AS margin_rate, CASE WHEN cost IS NOT NULL THEN b END AS below_cost_lines FROM g
"""
