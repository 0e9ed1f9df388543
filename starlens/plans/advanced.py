"""Advanced analysis of the star: trends, running totals, period-over-period comparison,
part-to-whole shares, segments and the customer and product lifetime reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions import exact_mean, month_label, month_start, round_half_up
from starlens.functions import completed_months
from starlens.operators.dimension import attach
from starlens.operators.partitions import task_count
from starlens.operators.reports import (customer_breadth, customer_report_query, product_report,
                                       product_report_query)
from starlens.operators.segments import cost_band, customer_segment, segment
from starlens.operators.trends import compare_periods, cumulative, share, trend
from starlens.plans.common import (REPORT_DATE, months_sql, percent_text_sql, round_ratio_sql, star,
                                   years_sql)
from starlens.publish import files, publish_view
from starlens.sources.star import table_path

MONEY_TOTAL = "decimal(28,2)"


def _dated(spark: SparkSession, folder: str):
    s = star(spark, folder)
    return s, s.dated_sales()


# ---- trends ----------------------------------------------------------------------------

def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order day, in date order. Days without sales are absent."""
    _, dated = _dated(spark, folder)
    return trend(dated, "order_date", "day", total_sales=F.sum("sales_amount"))


DAILY_SALES_SQL = """
SELECT order_date, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY order_date
"""


def yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct buyers and units per calendar year, in year order."""
    _, dated = _dated(spark, folder)
    return trend(dated, "order_date", "year", total_sales=F.sum("sales_amount"),
                 total_customers=F.count_distinct("customer_key"), total_quantity=F.sum("quantity"))


YEARLY_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct buyers and units per (year, month), in calendar order."""
    _, dated = _dated(spark, folder)
    return (dated.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.sum("quantity").alias("total_quantity"))
            .orderBy("order_year", "order_month"))


MONTHLY_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per month label such as `21-January`, sorted as text."""
    _, dated = _dated(spark, folder)
    return (dated.groupBy(month_label("order_date").alias("create_year"))
            .agg(F.count_distinct("customer_key").alias("total_customers"))
            .orderBy("create_year"))


ACTIVE_CUSTOMERS_BY_MONTH_SQL = """
SELECT strftime(order_date, '%y-%B') AS create_year, CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


# ---- running totals and moving averages ------------------------------------------------

def _period_totals(dated: DataFrame, grain: str) -> DataFrame:
    """Per period: total sales and the mean line price rounded to whole units."""
    key = "order_month" if grain == "month" else "order_year"
    per = month_start("order_date") if grain == "month" else F.year("order_date")
    return dated.groupBy(per.alias(key)).agg(
        F.sum("sales_amount").alias("total_sales"),
        round_half_up(exact_mean("price"), 0).alias("avg_price"),
        F.min("order_date").alias("first_date"))


def monthly_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and rounded mean price with windows that restart every month, so the
    running total equals the month's sales and the moving average its rounded price."""
    _, dated = _dated(spark, folder)
    per = cumulative(_period_totals(dated, "month"), "order_month",
                     sums={"running_total_sales": "total_sales"},
                     avgs={"moving_average_price": "avg_price"}, reset_by=["order_month"])
    return per.select(F.date_format("order_month", "yyyy-MM-01").alias("order_date"), "total_sales",
                      "running_total_sales", F.col("moving_average_price").cast("double"))


def _rounded_mean_price_sql() -> str:
    return f"{round_ratio_sql('sum(price)', 'count(price)', 2, 0)}"


MONTHLY_CUMULATIVE_SQL = f"""
SELECT strftime(date_trunc('month', order_date), '%Y-%m-01') AS order_date,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS running_total_sales,
       CAST({_rounded_mean_price_sql()} AS DOUBLE) AS moving_average_price
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""


def yearly_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales and rounded mean price with windows that restart every year; the
    year's earliest order date is shown with it. In year order."""
    _, dated = _dated(spark, folder)
    per = cumulative(_period_totals(dated, "year"), "order_year",
                     sums={"running_total_sales": "total_sales"},
                     avgs={"moving_average_price": "avg_price"}, reset_by=["order_year"])
    return per.select(F.col("first_date").alias("order_date"), "order_year", "total_sales",
                      "running_total_sales", F.col("moving_average_price").cast("double")
                      ).orderBy("order_year")


YEARLY_CUMULATIVE_SQL = f"""
SELECT min(order_date) AS order_date, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS running_total_sales,
       CAST({_rounded_mean_price_sql()} AS DOUBLE) AS moving_average_price
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 2 ORDER BY 2
"""


def _running(dated: DataFrame, grain: str) -> DataFrame:
    key = "order_month" if grain == "month" else "order_year"
    per = _period_totals(dated, grain).withColumn("avg_price", F.col("avg_price").cast("double"))
    out = cumulative(per, key, sums={"running_total_sales": "total_sales"},
                     avgs={"moving_average_price": "avg_price"})
    return out.select(key, "total_sales", "avg_price", "running_total_sales",
                      "moving_average_price").orderBy(key)


def monthly_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales with a running total and a running mean of the monthly rounded mean
    price, accumulating across all months and years."""
    _, dated = _dated(spark, folder)
    return _running(dated, "month")


def _running_sql(period_expr: str, name: str, cast: str) -> str:
    return f"""
SELECT {name}, total_sales, avg_price,
       CAST(sum(total_sales) OVER (ORDER BY {name} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total_sales,
       avg(avg_price) OVER (ORDER BY {name} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moving_average_price
FROM (SELECT CAST({period_expr} AS {cast}) AS {name}, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales,
             CAST({_rounded_mean_price_sql()} AS DOUBLE) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY {name}
"""


MONTHLY_RUNNING_TOTAL_SQL = _running_sql("date_trunc('month', order_date)", "order_month", "DATE")


def yearly_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales with a running total and a running mean of the yearly rounded mean price."""
    _, dated = _dated(spark, folder)
    return _running(dated, "year")


YEARLY_RUNNING_TOTAL_SQL = _running_sql("year(order_date)", "order_year", "INTEGER")


def monthly_moving_average(spark: SparkSession, folder: str, months: int = 3) -> DataFrame:
    """Mean monthly line price and its moving average over the trailing `months` calendar
    months (months without sales are absent, not zero)."""
    _, dated = _dated(spark, folder)
    per = dated.groupBy(month_start("order_date").alias("order_month")).agg(
        exact_mean("price").cast("double").alias("avg_price"))
    per = per.withColumn("month_index", F.year("order_month") * 12 + F.month("order_month"))
    out = cumulative(per, "month_index", avgs={"moving_average_price": "avg_price"}, trailing=months - 1)
    return out.select("order_month", "avg_price", "moving_average_price").orderBy("order_month")


MONTHLY_MOVING_AVERAGE_SQL = """
SELECT order_month, avg_price,
       avg(avg_price) OVER (ORDER BY idx RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_average_price
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             year(order_date) * 12 + month(order_date) AS idx, CAST(avg(price) AS DOUBLE) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
"""


def new_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Customers acquired per year, by the year of their first dated order."""
    _, dated = _dated(spark, folder)
    first = dated.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order"))
    return (first.groupBy(F.year("first_order").alias("create_year"))
            .agg(F.count(F.lit(1)).alias("total_customers")).orderBy("create_year"))


NEW_CUSTOMERS_BY_YEAR_SQL = """
SELECT CAST(year(first_order) AS INTEGER) AS create_year, CAST(count(*) AS BIGINT) AS total_customers
FROM (SELECT customer_key, min(order_date) AS first_order FROM fact_sales
      WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY customer_key)
GROUP BY 1 ORDER BY 1
"""


# ---- period over period ----------------------------------------------------------------

def _per_period(dated, dim, key, attribute, grain):
    """Sales per (period, dimension attribute); unknown keys form one NULL attribute.
    Lines are summed per (key, period) before the dimension is attached."""
    per_name = "order_year" if grain == "year" else "order_month"
    per = F.year("order_date") if grain == "year" else month_start("order_date")
    per_key = dated.groupBy(key, per.alias(per_name)).agg(F.sum("sales_amount").alias("v"))
    cols = [attribute] if attribute != key else []
    return (attach(per_key, dim, key, cols).groupBy(per_name, attribute)
            .agg(F.sum("v").cast(MONEY_TOTAL).alias("current_sales")))


def product_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per product name against its own mean and its previous year with sales."""
    s, dated = _dated(spark, folder)
    return compare_periods(_per_period(dated, s.products, "product_key", "product_name", "year"),
                           ["product_name"], "order_year", "current_sales", "py")


def _compare_sql(inner: str, entity: str, order: str, prev: str) -> str:
    d = f"(current_sales - {prev}_sales)"
    return f"""
SELECT {order}, {entity}, current_sales, avg_sales, CAST(current_sales AS DOUBLE) - avg_sales AS diff_avg,
       CASE WHEN gap > 0 THEN 'Above avg' WHEN gap < 0 THEN 'Below avg' ELSE 'Avg' END AS avg_change,
       {prev}_sales, CAST({d} AS DECIMAL(29,2)) AS diff_{prev},
       CASE WHEN {d} > 0 THEN 'Increase' WHEN {d} < 0 THEN 'Decrease' ELSE 'No change' END AS {prev}_change
FROM (SELECT *, CAST(avg(current_sales) OVER w AS DOUBLE) AS avg_sales,
             current_sales * count(*) OVER w - sum(current_sales) OVER w AS gap,
             lag(current_sales) OVER (PARTITION BY {entity} ORDER BY {order}) AS {prev}_sales
      FROM ({inner}) WINDOW w AS (PARTITION BY {entity}))
"""


def _per_period_sql(dim_join: str, attribute: str, period: str, name: str) -> str:
    return f"""
SELECT {period} AS {name}, {attribute}, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS current_sales
FROM fact_sales f {dim_join} WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""


_PRODUCT_JOIN = "LEFT JOIN dim_products p ON f.product_key = p.product_key"
_CUSTOMER_JOIN = "LEFT JOIN dim_customers c ON f.customer_key = c.customer_key"
_YEAR = "CAST(year(f.order_date) AS INTEGER)"
_MONTH = "CAST(date_trunc('month', f.order_date) AS DATE)"

PRODUCT_YOY_SQL = _compare_sql(_per_period_sql(_PRODUCT_JOIN, "p.product_name", _YEAR, "order_year"),
                               "product_name", "order_year", "py")


def product_mom(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per product name against its own mean and its previous month with sales."""
    s, dated = _dated(spark, folder)
    return compare_periods(_per_period(dated, s.products, "product_key", "product_name", "month"),
                           ["product_name"], "order_month", "current_sales", "pm")


PRODUCT_MOM_SQL = _compare_sql(_per_period_sql(_PRODUCT_JOIN, "p.product_name", _MONTH, "order_month"),
                               "product_name", "order_month", "pm")


def customer_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per customer against their own mean and their previous year with sales."""
    s, dated = _dated(spark, folder)
    return compare_periods(_per_period(dated, s.customers, "customer_key", "customer_key", "year"),
                           ["customer_key"], "order_year", "current_sales", "py")


CUSTOMER_YOY_SQL = _compare_sql(_per_period_sql(_CUSTOMER_JOIN, "c.customer_key", _YEAR, "order_year"),
                                "customer_key", "order_year", "py")


def country_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per customer country against its own mean and its previous year with sales."""
    s, dated = _dated(spark, folder)
    return compare_periods(_per_period(dated, s.customers, "customer_key", "country", "year"),
                           ["country"], "order_year", "current_sales", "py")


COUNTRY_YOY_SQL = _compare_sql(_per_period_sql(_CUSTOMER_JOIN, "c.country", _YEAR, "order_year"),
                               "country", "order_year", "py")


# ---- shares ----------------------------------------------------------------------------

def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's revenue and its share of all revenue as text such as `5.50%`,
    largest first."""
    s = star(spark, folder)
    per_key = s.sales.groupBy("product_key").agg(F.sum("sales_amount").alias("v"))
    per_cat = (attach(per_key, s.products, "product_key", ["category"]).groupBy("category")
               .agg(F.sum("v").cast(MONEY_TOTAL).alias("total_sales")))
    return share(per_cat, "total_sales").orderBy(F.col("total_sales").desc())


CATEGORY_SHARE_SQL = f"""
SELECT category, total_sales, overall_sales, {percent_text_sql('total_sales', 'overall_sales')} AS percentage_of_total
FROM (SELECT category, total_sales, CAST(sum(total_sales) OVER () AS DECIMAL(38,2)) AS overall_sales
      FROM (SELECT p.category, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales
            FROM fact_sales f {_PRODUCT_JOIN} GROUP BY 1))
ORDER BY total_sales DESC
"""


def country_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer country's share of the year's revenue."""
    s, dated = _dated(spark, folder)
    per = _per_period(dated, s.customers, "customer_key", "country", "year").withColumnRenamed(
        "current_sales", "total_sales")
    return share(per, "total_sales", within=["order_year"]).orderBy("order_year", F.col("total_sales").desc())


COUNTRY_SHARE_BY_YEAR_SQL = f"""
SELECT order_year, country, total_sales, overall_sales,
       {percent_text_sql('total_sales', 'overall_sales')} AS percentage_of_total
FROM (SELECT *, CAST(sum(total_sales) OVER (PARTITION BY order_year) AS DECIMAL(38,2)) AS overall_sales
      FROM (SELECT {_YEAR} AS order_year, c.country, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales
            FROM fact_sales f {_CUSTOMER_JOIN} WHERE f.order_date IS NOT NULL GROUP BY 1, 2))
"""


# ---- segments --------------------------------------------------------------------------

def product_cost_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Products per cost band, largest first (NULL cost counts as `Above 1000`)."""
    return segment(star(spark, folder).products, cost_band("cost"), "cost_range",
                   "product_key").withColumnRenamed("__n", "total_products")


PRODUCT_COST_SEGMENTS_SQL = """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       CAST(count(product_key) AS BIGINT) AS total_products
FROM dim_products GROUP BY 1 ORDER BY 2 DESC
"""


def customer_segments(spark: SparkSession, folder: str, min_months: int = 12, vip_sales=5000) -> DataFrame:
    """Buying customers per spending segment over all order lines, undated ones included
    (their sales count, their missing dates do not). Unknown customers form one group
    that receives a segment but adds 0 to its count."""
    s = star(spark, folder)
    per_key = s.sales.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("v"), F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    per_customer = (attach(per_key, s.customers, "customer_key").groupBy("customer_key")
                    .agg(F.sum("v").alias("spending"), F.min("d0").alias("d0"), F.max("d1").alias("d1")))
    label = customer_segment(completed_months("d0", "d1"), "spending", min_months, vip_sales)
    return segment(per_customer, label, "customer_segment", "customer_key").withColumnRenamed(
        "__n", "total_customers")


CUSTOMER_SEGMENTS_SQL = f"""
SELECT CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       CAST(count(customer_key) AS BIGINT) AS total_customers
FROM (SELECT c.customer_key, sum(f.sales_amount) AS spending,
             {months_sql('min(f.order_date)', 'max(f.order_date)')} AS lifespan
      FROM fact_sales f {_CUSTOMER_JOIN} GROUP BY c.customer_key)
GROUP BY 1 ORDER BY 2 DESC
"""


# ---- reports ---------------------------------------------------------------------------

def report_customers(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Lifetime report per buyer, published as `report_customers`; reading the name always
    evaluates the report over the current order lines and customers."""
    return publish_view(spark, "report_customers", customer_report_query(
        files(table_path(folder, "fact_sales")), files(table_path(folder, "dim_customers")), as_of,
        tasks=task_count(star(spark, folder).sales)))


def _report_customers_sql(as_of: str) -> str:
    a = f"DATE '{as_of}'"
    return f"""
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       {months_sql('last_order_date', a)} AS recency,
       total_orders, total_sales, total_quantity, last_order_date, lifespan,
       CASE WHEN total_sales = 0 THEN 0.0 ELSE CAST(total_sales AS DOUBLE) / total_orders END AS avg_order_value,
       CASE WHEN total_sales = 0 THEN 0.0 ELSE {round_ratio_sql('total_sales', 'lifespan', 2, 2)} END AS avg_monthly_spend
FROM (SELECT c.customer_key, c.customer_number, c.first_name || ' ' || c.last_name AS customer_name,
             {years_sql('c.birthdate', a)} AS age,
             CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
             CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales,
             CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
             max(f.order_date) AS last_order_date,
             {months_sql('min(f.order_date)', 'max(f.order_date)')} AS lifespan
      FROM fact_sales f {_CUSTOMER_JOIN} WHERE f.order_date IS NOT NULL
      GROUP BY c.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate)
"""


REPORT_CUSTOMERS_SQL = _report_customers_sql(REPORT_DATE)


def report_products(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Lifetime report per sold product version."""
    s = star(spark, folder)
    return product_report(s.sales, s.products, as_of)


def _report_products_sql(as_of: str) -> str:
    a = f"DATE '{as_of}'"
    # Per-line unit price kept to 12 places, as in the report.
    unit = ("CASE WHEN f.quantity <> 0 THEN sign(f.sales_amount) * ((2 * abs(CAST(round(f.sales_amount * 100) AS HUGEINT)) "
            "* 10000000000 + abs(f.quantity)) // (2 * abs(f.quantity))) * sign(f.quantity) END")
    return f"""
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       {months_sql('last_sale_date', a)} AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       lifespan, total_orders, total_sales, total_quantity, total_customers,
       CASE WHEN n_units = 0 THEN NULL ELSE
         sign(unit_sum) * ((2 * abs(unit_sum) + n_units * 100000000000) // (2 * n_units * 100000000000)) / 10.0 END
         AS avg_selling_price,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE CAST(total_sales AS DOUBLE) / total_orders END AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN 0.0 ELSE CAST(total_sales AS DOUBLE) / lifespan END AS avg_monthly_revenue
FROM (SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
             max(f.order_date) AS last_sale_date,
             {months_sql('min(f.order_date)', 'max(f.order_date)')} AS lifespan,
             CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
             CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales,
             CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
             CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customers,
             CAST(sum({unit}) AS HUGEINT) AS unit_sum,
             count(CASE WHEN f.quantity <> 0 THEN 1 END) AS n_units
      FROM fact_sales f {_PRODUCT_JOIN} WHERE f.order_date IS NOT NULL
      GROUP BY p.product_key, p.product_name, p.category, p.subcategory, p.cost)
"""


REPORT_PRODUCTS_SQL = _report_products_sql(REPORT_DATE)


def report_products_view(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """The product report published as `report_products`; reading the name always
    evaluates the report over the current order lines and products."""
    return publish_view(spark, "report_products", product_report_query(
        files(table_path(folder, "fact_sales")), files(table_path(folder, "dim_products")), as_of,
        tasks=task_count(star(spark, folder).sales)))


REPORT_PRODUCTS_VIEW_SQL = REPORT_PRODUCTS_SQL


def customer_product_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report's lifetime measures plus the distinct products each buyer bought."""
    s = star(spark, folder)
    return customer_breadth(s.sales, s.customers)


CUSTOMER_PRODUCT_BREADTH_SQL = f"""
SELECT c.customer_key, c.customer_number, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
       CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT f.product_key) AS BIGINT) AS total_products,
       max(f.order_date) AS last_order_date,
       {months_sql('min(f.order_date)', 'max(f.order_date)')} AS lifespan
FROM fact_sales f {_CUSTOMER_JOIN} WHERE f.order_date IS NOT NULL
GROUP BY c.customer_key, c.customer_number, c.first_name, c.last_name
"""

# The advanced-analysis statements, in script order.
ADVANCED = {
    "daily_sales": daily_sales,
    "yearly_sales": yearly_sales,
    "monthly_sales": monthly_sales,
    "active_customers_by_month": active_customers_by_month,
    "monthly_cumulative": monthly_cumulative,
    "yearly_cumulative": yearly_cumulative,
    "product_yoy": product_yoy,
    "category_share": category_share,
    "product_cost_segments": product_cost_segments,
    "customer_segments": customer_segments,
    "report_customers": report_customers,
    "report_products": report_products_view,
}
# Statements whose name is a view over the current tables.
LIVE_REPORTS = ("report_customers", "report_products")

# Analyses the advanced script describes in its comments, built on the same operators.
DESCRIBED = {
    "monthly_running_total": monthly_running_total,
    "yearly_running_total": yearly_running_total,
    "monthly_moving_average": monthly_moving_average,
    "new_customers_by_year": new_customers_by_year,
    "product_mom": product_mom,
    "customer_yoy": customer_yoy,
    "country_yoy": country_yoy,
    "country_share_by_year": country_share_by_year,
    "customer_product_breadth": customer_product_breadth,
    "report_products_view": report_products_view,
}
