"""Sales over time: forecasts, seasons and unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions import month_start
from starlens.operators.dimension import attach
from starlens.plans.common import star

MONEY_TOTAL = "decimal(28,2)"


def category_months(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product category and calendar month (`month`, its first day). Lines are summed per
    product before the category is attached."""
    s = star(spark, folder)
    per_key = s.dated_sales().groupBy("product_key", month_start("order_date").alias("month")).agg(F.sum("sales_amount").alias("v"))
    return attach(per_key, s.products, "product_key", ["category"]).groupBy("category", "month").agg(
        F.sum("v").cast(MONEY_TOTAL).alias("sales"))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def forecast_months(history: DataFrame, key: str, cutoff: str, months: int = 12, memory: int = 36) -> DataFrame:
    """Expected `sales` of each `key` in the `months` after `cutoff` (the first day of a month), from
    rows of `key`, `month` and `sales`.

    A straight line is fitted to the last `memory` months; months without sales count as 0. Each
    month of the year then has a factor: its sales as a multiple of the line, drawn towards 1 as
    by one more, average month. With less than two years of history, the mean of the last twelve
    months is expected."""
    first, start = _month_number(F.lit(cutoff).cast("date")), F.lit(cutoff).cast("date")
    before = history.where(F.col("month") < start).withColumn("t", _month_number(F.col("month")) - first)
    begun = before.groupBy(key).agg(F.greatest(F.min("t"), F.lit(-memory)).alias("begun"))
    every = begun.select(key, "begun", F.explode(F.sequence("begun", F.lit(-1))).alias("t"))
    same = before.select(F.col(key).alias("__key"), F.col("t").alias("__t"), F.col("sales").cast("double").alias("y"))
    filled = every.join(same, F.col(key).eqNullSafe(F.col("__key")) & (F.col("t") == F.col("__t")), "left").select(
        key, "begun", "t", F.coalesce("y", F.lit(0.0)).alias("y"))
    long_enough, all_months = F.col("begun") <= -24, Window.partitionBy(key)
    mean = F.avg(F.when(F.col("t") >= -12, F.col("y"))).over(all_months)
    line = F.when(long_enough, F.regr_intercept("y", "t").over(all_months)).otherwise(mean)
    slope = F.when(long_enough, F.regr_slope("y", "t").over(all_months)).otherwise(0.0)
    fitted = filled.select(key, "t", "y", mean.alias("mean"), line.alias("line"), slope.alias("slope"), long_enough.alias("seasonal"))
    part = F.pmod(F.col("t"), F.lit(12))
    usual = F.greatest(F.col("line") + F.col("slope") * F.col("t"), F.lit(0.0))
    factor = F.try_divide(F.sum("y") + F.first("mean"), F.sum(usual) + F.first("mean"))
    seasons = fitted.groupBy(key, part.alias("part"), "line", "slope").agg(
        F.when(F.first("seasonal"), F.coalesce(factor, F.lit(1.0))).otherwise(1.0).alias("factor"))
    # A history shorter than a year has no row for some months of the year: their factor is 1.
    lines = seasons.groupBy(key, "line", "slope").agg(F.map_from_entries(F.collect_list(F.struct("part", "factor"))).alias("factors"))
    ahead = lines.withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    expected = F.greatest(F.col("line") + F.col("slope") * F.col("t"), F.lit(0.0))
    return ahead.select(key, F.add_months(start, F.col("t")).alias("month"), (
        expected * F.coalesce(F.try_element_at("factors", F.pmod(F.col("t"), F.lit(12))), F.lit(1.0))).alias("sales"))


def monthly_sales_forecast(spark: SparkSession, folder: str, cutoff: str = "2025-01-01") -> DataFrame:
    """Forecast of each category's sales in the twelve months from `cutoff`, learned from earlier
    months only, beside the actual sales where there are any."""
    history = category_months(spark, folder)
    actual = history.select(F.col("category").alias("__category"), F.col("month").alias("__month"), F.col("sales").alias("actual_sales"))
    ahead = forecast_months(history, "category", cutoff).toDF("category", "forecast_month", "forecast_sales")
    same = F.col("category").eqNullSafe(F.col("__category")) & (F.col("forecast_month") == F.col("__month"))
    return ahead.join(actual, same, "left").select("category", "forecast_month", "actual_sales", "forecast_sales")


def sales_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal index of each category and month of the year: its mean sales as a multiple of the
    category's average month. Only calendar years that the order lines cover whole count."""
    months = category_months(spark, folder)
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        (F.year("first") + (F.month("first") > 1).cast("int")).alias("from_year"),
        (F.year("last") - (F.month("last") < 12).cast("int")).alias("to_year"))
    # `span` is one row.
    counted = months.join(F.broadcast(span), F.year("month").between(F.col("from_year"), F.col("to_year")))
    years = F.first(F.col("to_year") - F.col("from_year") + 1)
    of_month = [F.coalesce(F.sum(F.when(F.month("month") == m, F.col("sales"))), F.lit(0)).cast("double") / years for m in range(1, 13)]
    wide = counted.groupBy("category").agg(F.array(*of_month).alias("means"))
    total = F.aggregate("means", F.lit(0.0), lambda a, b: a + b)
    return (wide.select("category", total.alias("total"), F.posexplode("means").alias("place", "avg_monthly_sales"))
            .select("category", (F.col("place") + 1).alias("month_of_year"), "avg_monthly_sales",
                    F.when(F.col("total") != 0, F.col("avg_monthly_sales") * 12 / F.col("total")).alias("seasonal_index")))


SALES_SEASONALITY_SQL = """
WITH f AS (SELECT p.category, s.order_date, s.sales_amount FROM fact_sales s LEFT JOIN dim_products p ON s.product_key = p.product_key
           WHERE order_date IS NOT NULL),
     y AS (SELECT year(min(order_date)) + CAST(month(min(order_date)) > 1 AS INTEGER) AS a,
                  year(max(order_date)) - CAST(month(max(order_date)) < 12 AS INTEGER) AS b FROM f),
     k AS (SELECT f.*, b - a + 1 AS n FROM f, y WHERE year(order_date) BETWEEN a AND b),
     m AS (SELECT c.category, CAST(t.m AS INTEGER) AS month_of_year, c.n,
                  coalesce((SELECT sum(sales_amount) FROM k WHERE k.category IS NOT DISTINCT FROM c.category AND month(order_date) = t.m), 0) AS v
           FROM (SELECT DISTINCT category, n FROM k) c, range(1, 13) t(m)),
     w AS (SELECT *, sum(v) OVER (PARTITION BY category) AS total FROM m)
SELECT category, month_of_year, CAST(v AS DOUBLE) / n AS avg_monthly_sales,
       CASE WHEN total <> 0 THEN 12 * CAST(v AS DOUBLE) / CAST(total AS DOUBLE) END AS seasonal_index
FROM w
"""


def daily_sales_anomalies(spark: SparkSession, folder: str, window: int = 28, threshold: float = 3) -> DataFrame:
    """Revenue of every calendar day against the mean and deviation of the `window` days before it.
    Days without order lines count as 0, so a missing load stands out too."""
    sales = star(spark, folder).dated_sales().groupBy("order_date").agg(F.sum("sales_amount").cast(MONEY_TOTAL).alias("v"))
    span = sales.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    days = calendar.join(sales, "order_date", "left").select("order_date", F.coalesce("v", F.lit(0)).cast(MONEY_TOTAL).alias("total_sales"))
    # One row for each day, so a single task orders some thousand rows however large the sales are.
    before, value = Window.orderBy("order_date").rowsBetween(-window, -1), F.col("total_sales")
    full = F.count("*").over(before) == window
    rows = days.select("order_date", "total_sales", F.when(full, F.avg(value.cast("double")).over(before)).alias("baseline_sales"),
                       F.when(full, F.stddev_pop(value.cast("double")).over(before)).alias("baseline_stddev"),
                       (F.min(value).over(before) < F.max(value).over(before)).alias("varied"))
    deviation = F.when(F.col("varied"), F.try_divide(value.cast("double") - F.col("baseline_sales"), F.col("baseline_stddev")))
    return rows.withColumn("deviation", deviation).select(
        "order_date", "total_sales", "baseline_sales", "baseline_stddev", "deviation",
        F.coalesce(F.abs("deviation") > threshold, F.lit(False)).alias("is_anomaly"))


DAILY_SALES_ANOMALIES_SQL = """
WITH s AS (SELECT order_date, sum(sales_amount) AS v FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
     c AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM s),
     d AS (SELECT c.order_date, CAST(coalesce(v, 0) AS DECIMAL(28,2)) AS total_sales FROM c LEFT JOIN s ON c.order_date = s.order_date),
     w AS (SELECT *, count(*) OVER b AS n, avg(CAST(total_sales AS DOUBLE)) OVER b AS m, stddev_pop(CAST(total_sales AS DOUBLE)) OVER b AS sd,
                  min(total_sales) OVER b < max(total_sales) OVER b AS varied
           FROM d WINDOW b AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_date, total_sales, CASE WHEN n = 28 THEN m END AS baseline_sales, CASE WHEN n = 28 THEN sd END AS baseline_stddev,
       CASE WHEN n = 28 AND varied THEN (total_sales - m) / sd END AS deviation,
       coalesce(CASE WHEN n = 28 AND varied THEN abs((total_sales - m) / sd) > 3 END, false) AS is_anomaly
FROM w
"""
