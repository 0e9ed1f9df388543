"""Customers: a clean dimension, activity since sign-up, and order values by country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions import completed_months, month_start
from starlens.operators.dimension import attach
from starlens.operators.partitions import task_count
from starlens.plans.common import REPORT_DATE, months_sql, star
from starlens.publish import publish_table
from starlens.sources import read_table

MONEY_TOTAL = "decimal(28,2)"
UNKNOWN = "n/a"


def _trimmed(name: str) -> Column:
    text = F.btrim(name, F.lit(" \t\r\n"))
    return F.when(text != "", text)


def common_spelling(rows: DataFrame, column: str) -> DataFrame:
    """`rows` with one spelling for values of `column` that differ only in case: the one on most
    rows, or the first in binary order among equals. Other columns stay as they are."""
    counted = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    chosen = counted.groupBy(F.lower(column).alias("__folded")).agg(
        F.min_by(column, F.struct(-F.col("n"), column)).alias("__chosen"))
    return (rows.join(chosen, F.lower(column) == F.col("__folded"), "left")
            .select(*[F.col("__chosen").alias(c) if c == column else F.col(c) for c in rows.columns]))


def clean_customers(customers: DataFrame, as_of: str) -> DataFrame:
    """Customers with trimmed names (empty ones NULL), one spelling for each country and gender
    (unknown ones `n/a`) and no birthdate after `as_of`. Cleaning them again changes nothing."""
    rows = customers.withColumns({c: _trimmed(c) for c in ("first_name", "last_name", "country", "gender")})
    rows = rows.withColumn("birthdate", F.when(F.col("birthdate") <= F.lit(as_of).cast("date"), F.col("birthdate")))
    for column in ("country", "gender"):
        known = F.when(F.lower(column) != UNKNOWN, F.col(column)).otherwise(UNKNOWN)
        rows = common_spelling(rows.withColumn(column, F.coalesce(known, F.lit(UNKNOWN))), column)
    return rows


def customer_dimension_clean(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """The cleaned customer dimension, stored as table `starlens.dim_customers_clean`."""
    return publish_table(spark, clean_customers(star(spark, folder).customers, as_of), "dim_customers_clean")


def _spelling_sql(column: str) -> str:
    return f"""(SELECT lower({column}) AS folded, {column} AS chosen FROM (SELECT {column}, row_number() OVER (
               PARTITION BY lower({column}) ORDER BY count(*) DESC, {column}) AS place FROM t GROUP BY {column}) WHERE place = 1)"""


def _known_sql(column: str) -> str:
    text = f"nullif(trim({column}, ' ' || chr(9) || chr(10) || chr(13)), '')"
    return f"CASE WHEN lower({text}) = 'n/a' OR {text} IS NULL THEN 'n/a' ELSE {text} END"


CUSTOMER_DIMENSION_CLEAN_SQL = f"""
WITH t AS (SELECT customer_key, customer_number, nullif(trim(first_name, ' ' || chr(9) || chr(10) || chr(13)), '') AS first_name,
                  nullif(trim(last_name, ' ' || chr(9) || chr(10) || chr(13)), '') AS last_name, {_known_sql("country")} AS country,
                  {_known_sql("gender")} AS gender, CASE WHEN birthdate <= DATE '{REPORT_DATE}' THEN birthdate END AS birthdate
           FROM dim_customers)
SELECT customer_key, customer_number, first_name, last_name, c.chosen AS country, g.chosen AS gender, birthdate
FROM t JOIN {_spelling_sql("country")} c ON lower(t.country) = c.folded JOIN {_spelling_sql("gender")} g ON lower(t.gender) = g.folded
"""


def signup_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped by the month they signed up, followed by completed months since their own
    sign-up: how many buy, how many for the first time, and what they spend. Orders from before
    the sign-up don't count."""
    signups = read_table(spark, folder, "customer_signups").where("signup_date IS NOT NULL").withColumn(
        "cohort_month", month_start("signup_date"))
    # Lines are summed per customer and day first, so a busy account is few rows in the join.
    # Both groupings keep nearly a row a line, so their lines are dealt over as many tasks as there is need for.
    dated = star(spark, folder).dated_sales()
    tasks = task_count(dated)
    days = dated.repartition(tasks, "customer_key", "order_date").groupBy("customer_key", "order_date").agg(
        F.sum("sales_amount").alias("v"))
    per_month = (days.join(signups, "customer_key").where("order_date >= signup_date").repartition(tasks, "customer_key")
                 .groupBy("cohort_month", "customer_key", completed_months("signup_date", "order_date").alias("month_number"))
                 .agg(F.sum("v").alias("v")))
    first = F.col("month_number") == F.min("month_number").over(Window.partitionBy("customer_key"))
    active = per_month.withColumn("first", first).groupBy("cohort_month", "month_number").agg(
        F.count("*").alias("active_customers"), F.count_if("first").alias("first_buyers"), F.sum("v").alias("total_sales"))
    sizes = signups.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    # Every cohort has a row for its first month, also without buyers.
    rows = active.unionByName(sizes.select("cohort_month", F.lit(0).alias("month_number")), allowMissingColumns=True)
    counted = rows.groupBy("cohort_month", "month_number").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
        "active_customers", "first_buyers", "total_sales")])
    return counted.join(sizes, "cohort_month").select(
        "cohort_month", "month_number", "cohort_size", "active_customers", "first_buyers", F.col("total_sales").cast(MONEY_TOTAL).alias("total_sales"),
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


SIGNUP_COHORT_ACTIVITY_SQL = f"""
WITH g AS (SELECT customer_key, signup_date, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
           FROM customer_signups WHERE signup_date IS NOT NULL),
     n AS (SELECT cohort_month, count(*) AS cohort_size FROM g GROUP BY 1),
     a AS (SELECT cohort_month, g.customer_key, {months_sql("signup_date", "order_date")} AS month_number, sales_amount
           FROM g JOIN fact_sales f ON f.customer_key = g.customer_key AND order_date >= signup_date),
     b AS (SELECT *, min(month_number) OVER (PARTITION BY customer_key) AS first FROM a),
     k AS (SELECT cohort_month, month_number FROM a UNION SELECT cohort_month, 0 FROM n)
SELECT k.cohort_month, k.month_number, cohort_size, count(DISTINCT customer_key) AS active_customers,
       count(DISTINCT CASE WHEN first = b.month_number THEN customer_key END) AS first_buyers,
       CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28,2)) AS total_sales, count(DISTINCT customer_key) / cohort_size AS retention
FROM k JOIN n ON n.cohort_month = k.cohort_month LEFT JOIN b ON b.cohort_month = k.cohort_month AND b.month_number = k.month_number
GROUP BY 1, 2, 3
"""


def country_order_value_test(spark: SparkSession, folder: str, critical: float = 1.96) -> DataFrame:
    """Welch's t-test of each country's order values against those of all other countries.

    Each country keeps the number, the sum and the sum of squares of its order values, exact in
    decimals. The other countries' are the total less its own, so no order is read twice. Orders
    are dealt over as many tasks as there is need for, since each takes a place in memory."""
    s = star(spark, folder)
    tasks = task_count(s.sales)
    per_key = s.sales.repartition(tasks, "customer_key", "order_number").groupBy("customer_key", "order_number").agg(
        F.sum("sales_amount").alias("v"))
    named = attach(per_key, s.customers, "customer_key", ["country"]).repartition(tasks, "country", "order_number")
    orders = named.groupBy("country", "order_number").agg(F.sum("v").cast("decimal(18,2)").alias("v"))
    value = F.col("v")
    own = orders.groupBy("country").agg(F.count("*").alias("n1"), F.sum(value).cast("decimal(28,2)").alias("s1"),
                                        F.sum((value * value).cast("decimal(36,4)")).cast("decimal(38,4)").alias("q1"))
    all_countries = Window.partitionBy()  # one row for each country
    for name in ("n", "s", "q"):
        own = own.withColumn(f"{name}2", F.sum(f"{name}1").over(all_countries) - F.col(f"{name}1"))

    def spread(side: int) -> Column:
        """n * sum of squares - square of the sum: 0 exactly if all values are equal."""
        n, total, squares = (F.col(f"{name}{side}") for name in ("n", "s", "q"))
        return (n.cast("decimal(18,0)") * squares.cast("decimal(38,4)")).cast("decimal(38,4)") - (total * total).cast("decimal(38,4)")

    def mean(side: int) -> Column:
        return F.when(F.col(f"n{side}") > 0, F.col(f"s{side}").cast("double") / F.col(f"n{side}"))

    def error(side: int) -> Column:
        n = F.col(f"n{side}").cast("double")
        return spread(side).cast("double") / (n * n * (n - 1))

    testable = (F.col("n1") > 1) & (F.col("n2") > 1) & ((spread(1) != 0) | (spread(2) != 0))
    tested = own.withColumn("difference", mean(1) - mean(2)).withColumn(
        "t_value", F.when(testable, F.col("difference") / F.sqrt(error(1) + error(2))))
    return tested.select("country", F.col("n1").alias("total_orders"), mean(1).alias("avg_order_value"),
                         mean(2).alias("other_avg_order_value"), "difference", "t_value",
                         F.coalesce(F.abs("t_value") > critical, F.lit(False)).alias("is_significant"))


COUNTRY_ORDER_VALUE_TEST_SQL = """
WITH o AS (SELECT c.country, f.order_number, CAST(sum(f.sales_amount) AS DOUBLE) AS v
           FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2),
     t AS (SELECT k.country, count(*) FILTER (WHERE own) AS n1, avg(v) FILTER (WHERE own) AS m1, var_samp(v) FILTER (WHERE own) AS v1,
                  count(*) FILTER (WHERE NOT own) AS n2, avg(v) FILTER (WHERE NOT own) AS m2, var_samp(v) FILTER (WHERE NOT own) AS v2
           FROM (SELECT k.country, o.v, o.country IS NOT DISTINCT FROM k.country AS own FROM o, (SELECT DISTINCT country FROM o) k) k
           GROUP BY 1),
     d AS (SELECT *, CASE WHEN n1 > 1 AND n2 > 1 AND v1 + v2 > 0 THEN (m1 - m2) / sqrt(v1 / n1 + v2 / n2) END AS t_value FROM t)
SELECT country, n1 AS total_orders, m1 AS avg_order_value, m2 AS other_avg_order_value, m1 - m2 AS difference, t_value,
       coalesce(abs(t_value) > 1.96, false) AS is_significant
FROM d
"""
