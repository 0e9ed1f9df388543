"""Further sales analyses on the same star: load quality, de-duplication, category and
country breakdowns, cohorts, late arrivals, segment trends, RFM scores, estimates and
behaviour clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions import completed_months, first_match, month_start
from starlens.operators.dimension import attach
from starlens.operators.explore import as_rows
from starlens.operators.intervals import day_gaps, histogram_quantiles
from starlens.operators.ordering import value_positions
from starlens.operators.partitions import task_count
from starlens.operators.ranking import rank_n
from starlens.operators.segments import customer_segment
from starlens.operators.trends import share
from starlens.plans.common import REPORT_DATE, months_sql, percent_text_sql, star
from starlens.session import pin
from starlens.sources.schemas import SALES
from starlens.publish import publish

MONEY_TOTAL = "decimal(28,2)"
SALES_COLUMNS = [f.name for f in SALES.fields]


# ---- load quality ----------------------------------------------------------------------

# Names of the load checks, in report order.
QUALITY_CHECKS = ("rows", "missing_order_date", "missing_price", "unknown_customer",
                  "unknown_product", "zero_quantity", "repeated_rows", "late_rows")


def _unknown_keys(sales: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Lines whose key has no dimension row, counted per key before the join."""
    per_key = sales.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (attach(per_key, dim, key)
            .agg(F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("v")))


def fact_sales_quality(spark: SparkSession, folder: str, late_days: int = 30) -> DataFrame:
    """Counts of order-line defects, one row per check, zero counts included."""
    s = star(spark, folder)
    f = s.sales
    delay = F.datediff(F.to_date("load_ts"), F.col("order_date"))
    # One pass over the distinct lines and their number of copies serves every row check.
    copies = F.col("count")
    checks = {
        "rows": copies,
        "missing_order_date": F.when(F.col("order_date").isNull(), copies),
        "missing_price": F.when(F.col("price").isNull(), copies),
        "zero_quantity": F.when(F.col("quantity") == 0, copies),
        "late_rows": F.when(delay > late_days, copies),
        "repeated_rows": copies - 1,
    }
    counted = f.groupBy(*SALES_COLUMNS).count().agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in checks.items()])
    rows = as_rows(counted, {c: c for c in checks}, "bigint", "check_name", "row_count")
    unknown_c = _unknown_keys(f, s.customers, "customer_key").select(
        F.lit("unknown_customer").alias("check_name"), F.col("v").cast("bigint").alias("row_count"))
    unknown_p = _unknown_keys(f, s.products, "product_key").select(
        F.lit("unknown_product").alias("check_name"), F.col("v").cast("bigint").alias("row_count"))
    return rows.unionByName(unknown_c).unionByName(unknown_p)


FACT_SALES_QUALITY_SQL = """
SELECT 'rows' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_sales
UNION ALL SELECT 'missing_order_date', count(*) FILTER (WHERE order_date IS NULL) FROM fact_sales
UNION ALL SELECT 'missing_price', count(*) FILTER (WHERE price IS NULL) FROM fact_sales
UNION ALL SELECT 'unknown_customer', count(*) FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
UNION ALL SELECT 'unknown_product', count(*) FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
UNION ALL SELECT 'zero_quantity', count(*) FILTER (WHERE quantity = 0) FROM fact_sales
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales))
UNION ALL SELECT 'late_rows', count(*) FILTER (WHERE order_date IS NOT NULL AND CAST(load_ts AS DATE) - order_date > 30) FROM fact_sales
"""


def deduplicate_lines(sales: DataFrame) -> DataFrame:
    """One row per distinct full order line; NULLs equal NULLs, load_ts included.

    A single aggregation on all columns: repeats collapse in the map-side partial
    aggregation before the shuffle.
    """
    return sales.dropDuplicates()


def fact_sales_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with exact repeats removed, written as the table `fact_sales_dedup`."""
    lines = deduplicate_lines(star(spark, folder).sales)
    return publish(spark, lines, "fact_sales_dedup")


FACT_SALES_DEDUP_SQL = "SELECT DISTINCT * FROM fact_sales"


# ---- breakdowns ------------------------------------------------------------------------

def country_top_products(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The n best-selling product names by revenue within each customer country."""
    s = star(spark, folder)
    per_pair = s.sales.groupBy("customer_key", "product_key").agg(F.sum("sales_amount").alias("v"))
    named = attach(attach(per_pair, s.customers, "customer_key", ["country"]),
                   s.products, "product_key", ["product_name"])
    per_group = named.groupBy("country", "product_name").agg(
        F.sum("v").cast(MONEY_TOTAL).alias("total_revenue"))
    order = [F.col("total_revenue").desc(), F.col("product_name").asc_nulls_first()]
    return rank_n(per_group, order, n, "rank_product", within=["country"])


COUNTRY_TOP_PRODUCTS_SQL = """
SELECT country, product_name, total_revenue, CAST(rank_product AS INTEGER) AS rank_product FROM (
  SELECT c.country, p.product_name, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_revenue,
         row_number() OVER (PARTITION BY c.country ORDER BY sum(f.sales_amount) DESC, p.product_name ASC NULLS FIRST) AS rank_product
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
       LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY c.country, p.product_name) WHERE rank_product <= 3
"""


def monthly_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of revenue within each calendar month."""
    s = star(spark, folder)
    dated = s.dated_sales()
    per_key = dated.groupBy("product_key", month_start("order_date").alias("order_month")).agg(
        F.sum("sales_amount").alias("v"))
    per = (attach(per_key, s.products, "product_key", ["category"])
           .groupBy("order_month", "category").agg(F.sum("v").cast(MONEY_TOTAL).alias("total_sales")))
    return share(per, "total_sales", within=["order_month"], total_name="month_sales",
                 text_name=None, ratio_name="share")


MONTHLY_CATEGORY_SHARE_SQL = """
SELECT order_month, category, total_sales, month_sales,
       CASE WHEN month_sales = 0 THEN NULL ELSE CAST(total_sales AS DOUBLE) / CAST(month_sales AS DOUBLE) END AS share
FROM (SELECT *, CAST(sum(total_sales) OVER (PARTITION BY order_month) AS DECIMAL(38,2)) AS month_sales
      FROM (SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, p.category,
                   CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
            WHERE f.order_date IS NOT NULL GROUP BY 1, 2))
"""


def category_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and distinct orders by (category, country), with a subtotal per
    category and a grand total; `level` tells the three apart, so a NULL category or
    country stays distinct from a subtotal."""
    s = star(spark, folder)
    lines = s.sales.select("product_key", "customer_key", "order_number", "sales_amount", "quantity")
    named = attach(attach(lines, s.products, "product_key", ["category"]), s.customers, "customer_key", ["country"])
    pair = ("category", "country")
    per_order = (named.repartition(task_count(s.sales), *pair, "order_number").groupBy(*pair, "order_number")
                 .agg(F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q")))
    # An order counts once at each level: with its first row there. An order has at most one row
    # for each category and country, so the levels are added up from sums per pair.
    within = Window.partitionBy("order_number").orderBy(*pair)
    marked = per_order.withColumns({"place": F.row_number().over(within), "before": F.lag("category").over(within)})
    ordered, first = F.col("order_number").isNotNull(), F.col("place") == 1
    per_pair = marked.groupBy(*pair).agg(
        F.sum("s").alias("s"), F.sum("q").alias("q"), F.count_if(ordered).alias("n0"),
        F.count_if(ordered & (first | ~F.col("before").eqNullSafe(F.col("category")))).alias("n1"),
        F.count_if(ordered & first).alias("n3"))
    r = per_pair.rollup(*pair).agg(
        F.sum("s").cast(MONEY_TOTAL).alias("total_sales"), F.sum("q").alias("total_quantity"),
        *[F.sum(n).alias(n) for n in ("n0", "n1", "n3")], F.grouping_id().alias("g")).withColumn(
        "total_orders", F.when(F.col("g") == 0, F.col("n0")).when(F.col("g") == 1, F.col("n1")).otherwise(F.col("n3")))
    level = F.when(F.col("g") == 0, "category_country").when(F.col("g") == 1, "category").otherwise("total")
    return r.select(level.alias("level"), "category", "country", "total_sales", "total_quantity",
                    "total_orders")


CATEGORY_COUNTRY_ROLLUP_SQL = """
SELECT CASE GROUPING_ID(p.category, c.country) WHEN 0 THEN 'category_country' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       p.category, c.country, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
     LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY ROLLUP (p.category, c.country)
"""


def monthly_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, buyers, revenue and average order value per calendar month."""
    dated = star(spark, folder).dated_sales()
    per = dated.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_key").alias("buyers"),
        F.sum("sales_amount").alias("total_sales"))
    return per.withColumn("avg_order_value",
                          F.try_divide(F.col("total_sales"), F.col("total_orders")).cast("double")
                          ).orderBy("order_month")


MONTHLY_ORDER_VALUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders, CAST(count(DISTINCT customer_key) AS BIGINT) AS buyers,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT order_number) AS avg_order_value
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""


# ---- customers over time ---------------------------------------------------------------

def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For customers grouped by the year of their first dated order, how many buy in each
    later year. Works on distinct (customer, year) pairs, at most one row per customer and
    calendar year."""
    dated = star(spark, folder).dated_sales().where(F.col("customer_key").isNotNull())
    pairs = dated.select("customer_key", F.year("order_date").alias("activity_year")).distinct()
    with_cohort = pairs.withColumn("cohort_year",
                                   F.min("activity_year").over(Window.partitionBy("customer_key")))
    per = with_cohort.groupBy("cohort_year", "activity_year").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.sum(F.when(F.col("activity_year") == F.col("cohort_year"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_year"))
    return (per.withColumn("cohort_size", size)
            .withColumn("retention", (F.col("active_customers") / F.col("cohort_size")).cast("double"))
            .select("cohort_year", "activity_year", "active_customers", "cohort_size", "retention")
            .orderBy("cohort_year", "activity_year"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH pairs AS (SELECT DISTINCT customer_key, CAST(year(order_date) AS INTEGER) AS activity_year
               FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
     c AS (SELECT customer_key, activity_year, min(activity_year) OVER (PARTITION BY customer_key) AS cohort_year FROM pairs),
     g AS (SELECT cohort_year, activity_year, CAST(count(*) AS BIGINT) AS active_customers FROM c GROUP BY 1, 2)
SELECT cohort_year, activity_year, active_customers,
       CAST(sum(CASE WHEN activity_year = cohort_year THEN active_customers END) OVER (PARTITION BY cohort_year) AS BIGINT) AS cohort_size,
       active_customers / sum(CASE WHEN activity_year = cohort_year THEN active_customers END) OVER (PARTITION BY cohort_year) AS retention
FROM g
"""


def late_arrival_profile(spark: SparkSession, folder: str, late_days: int = 30) -> DataFrame:
    """Per order month: lines, lines loaded more than `late_days` after their order date,
    their revenue, and the largest delay in days."""
    dated = star(spark, folder).dated_sales()
    delay = F.datediff(F.to_date("load_ts"), F.col("order_date"))
    late = delay > late_days
    return (dated.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, F.col("sales_amount")).otherwise(F.lit(0).cast("decimal(18,2)"))).alias("late_sales"),
        F.max(delay).alias("max_delay_days")).orderBy("order_month"))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE CAST(load_ts AS DATE) - order_date > 30) AS BIGINT) AS late_lines,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE CAST(load_ts AS DATE) - order_date > 30), 0) AS DECIMAL(28,2)) AS late_sales,
       CAST(max(CAST(load_ts AS DATE) - order_date) AS INTEGER) AS max_delay_days
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""


def segment_revenue_by_year(spark: SparkSession, folder: str, min_months: int = 12,
                            vip_sales=5000) -> DataFrame:
    """Yearly revenue and buyers split by each customer's lifetime segment (from dated
    lines). Lines are summed per (customer, year) before the customer key is resolved."""
    s = star(spark, folder)
    dated = s.dated_sales()
    per_key = dated.groupBy("customer_key", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("v"), F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    per_year = (attach(per_key, s.customers, "customer_key").groupBy("customer_key", "order_year")
                .agg(F.sum("v").alias("v"), F.min("d0").alias("d0"), F.max("d1").alias("d1")))
    life = Window.partitionBy("customer_key")
    label = customer_segment(completed_months(F.min("d0").over(life), F.max("d1").over(life)),
                             F.sum("v").over(life), min_months, vip_sales)
    return (per_year.withColumn("customer_segment", label)
            .groupBy("order_year", "customer_segment")
            .agg(F.sum("v").cast(MONEY_TOTAL).alias("total_sales"), F.count("customer_key").alias("buyers"))
            .orderBy("order_year", "customer_segment"))


SEGMENT_REVENUE_BY_YEAR_SQL = f"""
WITH base AS (SELECT c.customer_key, f.order_date, f.sales_amount
              FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
              WHERE f.order_date IS NOT NULL),
     seg AS (SELECT customer_key,
                    CASE WHEN {months_sql('min(order_date)', 'max(order_date)')} >= 12 AND sum(sales_amount) > 5000 THEN 'VIP'
                         WHEN {months_sql('min(order_date)', 'max(order_date)')} >= 12 THEN 'Regular' ELSE 'New' END AS customer_segment
             FROM base GROUP BY customer_key)
SELECT CAST(year(b.order_date) AS INTEGER) AS order_year, s.customer_segment,
       CAST(sum(b.sales_amount) AS DECIMAL(28,2)) AS total_sales, CAST(count(DISTINCT b.customer_key) AS BIGINT) AS buyers
FROM base b JOIN seg s ON b.customer_key IS NOT DISTINCT FROM s.customer_key
GROUP BY 1, 2
"""


def rfm_scores(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Recency, frequency and monetary value per buyer, each scored 1 to 5 against all
    buyers: score = 1 + floor(5 * w / n), w = buyers with a strictly worse value. Ties
    share a score; positions are exact (see `value_positions`)."""
    dated = star(spark, folder).dated_sales().where(F.col("customer_key").isNotNull())
    buyers = dated.groupBy("customer_key").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        F.sum("sales_amount").alias("monetary"))
    # Pinned once: the three rankings and the final joins all read the same buyer rows
    # instead of re-aggregating the order lines for each of them.
    pinned = pin(buyers)
    scored = pinned
    for measure, score, worse_first_desc in (("recency_days", "r_score", True),
                                             ("frequency", "f_score", False),
                                             ("monetary", "m_score", False)):
        pos = value_positions(pinned, measure, descending=worse_first_desc, name="__w", total="__n")
        scored = (scored.join(pos, measure)
                  .withColumn(score, (F.floor(F.col("__w") * 5 / F.col("__n")) + 1).cast("int"))
                  .drop("__w", "__n"))
    return scored.select(
        "customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_code"))


RFM_SCORES_SQL = """
WITH b AS (SELECT customer_key, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
                  CAST(count(DISTINCT order_number) AS BIGINT) AS frequency,
                  CAST(sum(sales_amount) AS DECIMAL(28,2)) AS monetary
           FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1),
     s AS (SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS INTEGER) AS r_score,
                     CAST(1 + (5 * (rank() OVER (ORDER BY frequency ASC) - 1)) // count(*) OVER () AS INTEGER) AS f_score,
                     CAST(1 + (5 * (rank() OVER (ORDER BY monetary ASC) - 1)) // count(*) OVER () AS INTEGER) AS m_score
           FROM b)
SELECT customer_key, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM s
"""


# ---- estimates -------------------------------------------------------------------------

def approx_ordering_customer_count(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers (HyperLogLog++, relative standard error `rsd`).
    Sketches merge map-side, so repeats and hot keys cost nothing extra."""
    return star(spark, folder).sales.agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))


def approx_monthly_active_customers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per calendar month."""
    dated = star(spark, folder).dated_sales()
    return (dated.groupBy(month_start("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))
            .orderBy("order_month"))


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile line price per product category, read from a histogram of
    the prices: lines are counted per product and price before the category is attached."""
    s = star(spark, folder)
    priced = s.sales.where(F.col("price").isNotNull()).groupBy("product_key", "price").count()
    hist = (attach(priced, s.products, "product_key", ["category"])
            .groupBy("category", "price").agg(F.sum("count").alias("lines")))
    q = histogram_quantiles(hist, ["category"], "price", "lines", {"median_price": 0.5, "p90_price": 0.9})
    return q.select("category", F.col("median_price").cast("double"), F.col("p90_price").cast("double"))


# ---- learned segments ------------------------------------------------------------------

def customer_clusters(spark: SparkSession, folder: str, k: int = 4, as_of: str = REPORT_DATE,
                      seed: int = 7) -> DataFrame:
    """Behaviour clusters of buyers from recency, frequency and spending, learned with
    k-means (MLlib, distributed) as an alternative to the rule segments.

    Features are recency in days, log order count and log spending, standardized. Each
    buyer gets a `cluster` id; clusters are numbered by descending mean spending, so 0 is
    the most valuable group.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    s = star(spark, folder)
    buyers = s.dated_sales().groupBy("customer_key").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        F.sum("sales_amount").alias("monetary")).join(s.customers, "customer_key", "left_semi")
    feats = buyers.select(
        "*",
        F.col("recency_days").cast("double").alias("f_r"),
        F.log1p(F.col("frequency").cast("double")).alias("f_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("f_m"))
    # Pinned once: fitting the scaler and k-means, scoring and renumbering all read these
    # rows, which would otherwise re-aggregate the order lines each time.
    feats = pin(feats)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_r", "f_f", "f_m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="raw_cluster"),
    ])
    assigned = pipeline.fit(feats).transform(feats)
    # Renumber clusters by descending mean spending: one row per cluster, so k rows.
    order = (assigned.groupBy("raw_cluster").agg(F.avg(F.col("monetary").cast("double")).alias("m"))
             .withColumn("cluster", (F.row_number().over(Window.orderBy(F.col("m").desc())) - 1).cast("int")))
    return (assigned.join(F.broadcast(order.select("raw_cluster", "cluster")), "raw_cluster")
            .select("customer_key", "recency_days", "frequency", "monetary", "cluster"))


# ---- order size and country reports ----------------------------------------------------

def order_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per calendar month and number of lines in the order, with their revenue and
    average order value. Dated lines only; an order whose lines fall in two months counts
    in each month with the lines of that month."""
    dated = star(spark, folder).dated_sales()
    orders = dated.groupBy(month_start("order_date").alias("order_month"), "order_number").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("sales_amount").alias("order_value"))
    return (orders.groupBy("order_month", "order_lines").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_value").cast(MONEY_TOTAL).alias("total_sales"))
        .withColumn("avg_order_value", (F.col("total_sales") / F.col("total_orders")).cast("double"))
        .orderBy("order_month", "order_lines"))


ORDER_SIZE_PROFILE_SQL = """
SELECT order_month, order_lines, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(order_value) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, order_number,
             CAST(count(*) AS BIGINT) AS order_lines, sum(sales_amount) AS order_value
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
"""


def customer_report_by_country(spark: SparkSession, folder: str, min_months: int = 12,
                               vip_sales=5000) -> DataFrame:
    """The lifetime customer report rolled up per customer country: buyers, VIP buyers,
    revenue, orders, revenue per order and mean monthly spend of buyers with a lifespan.
    Unknown customers and customers without a country form the NULL country."""
    from starlens.operators.reports import customer_lifetime
    s = star(spark, folder)
    life = customer_lifetime(s.dated_sales(), s.customers, ("country",))
    seg = customer_segment("lifespan", "total_sales", min_months, vip_sales)
    spend = F.when(F.col("lifespan") > 0, F.col("total_sales") / F.col("lifespan"))
    out = life.groupBy("country").agg(
        F.count("customer_key").alias("buyers"),
        F.count(F.when(F.col("customer_key").isNotNull() & (seg == "VIP"), True)).alias("vip_buyers"),
        F.sum("total_sales").cast(MONEY_TOTAL).alias("total_sales"),
        F.sum("total_orders").alias("total_orders"),
        F.avg(spend.cast("double")).alias("avg_monthly_spend"))
    return (out.withColumn("avg_order_value", (F.col("total_sales") / F.col("total_orders")).cast("double"))
            .select("country", "buyers", "vip_buyers", "total_sales", "total_orders", "avg_order_value",
                    "avg_monthly_spend")
            .orderBy(F.col("total_sales").desc()))


CUSTOMER_REPORT_BY_COUNTRY_SQL = f"""
WITH life AS (
  SELECT c.customer_key, c.country, count(DISTINCT f.order_number) AS total_orders, sum(f.sales_amount) AS total_sales,
         {months_sql('min(f.order_date)', 'max(f.order_date)')} AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL GROUP BY c.customer_key, c.country)
SELECT country, CAST(count(customer_key) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE customer_key IS NOT NULL AND lifespan >= 12 AND total_sales > 5000) AS BIGINT) AS vip_buyers,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(total_sales) AS DOUBLE) / sum(total_orders) AS avg_order_value,
       avg(CASE WHEN lifespan > 0 THEN CAST(total_sales AS DOUBLE) / lifespan END) AS avg_monthly_spend
FROM life GROUP BY country
"""


# ---- repeat purchases, subcategory mix and product versions -----------------------------

def repeat_purchase_interval(spark: SparkSession, folder: str, min_months: int = 12,
                             vip_sales=5000) -> DataFrame:
    """How often buyers come back, per customer segment: buyers with two or more dated
    orders, their intervals between consecutive orders, and the median, 90th percentile
    (nearest rank) and mean interval in days.

    An order's day is its earliest dated line, and orders on the same day are 0 days
    apart. Only customers present in the customer table count, since unknown keys would
    merge unrelated accounts. The segment is the customer report's rule applied to the
    buyer's own lifespan and dated sales.
    """
    s = star(spark, folder)
    orders = s.dated_sales().groupBy("customer_key", "order_number").agg(
        F.sum("sales_amount").alias("s"), F.min("order_date").alias("order_day"),
        F.max("order_date").alias("d1"))
    # One row per buyer and day: bounded by the calendar however many orders a buyer has.
    days = (orders.groupBy("customer_key", "order_day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("s").alias("s"), F.max("d1").alias("d1"))
        .join(s.customers.select("customer_key").where(F.col("customer_key").isNotNull()),
              "customer_key", "left_semi"))
    whole = Window.partitionBy("customer_key")
    first_day = F.min("order_day").over(whole)
    per_day = days.select(
        "customer_key", "order_day", "orders",
        F.sum("orders").over(whole).alias("total_orders"),
        (F.col("order_day") == first_day).alias("is_first"),
        F.datediff(F.max("order_day").over(whole), first_day).alias("span_days"),
        customer_segment(completed_months(first_day, F.max("d1").over(whole)),
                         F.sum("s").over(whole), min_months, vip_sales).alias("customer_segment"))
    repeat = per_day.where(F.col("total_orders") >= 2)
    hist = (day_gaps(repeat, ["customer_key"], "order_day", "orders", carry=["customer_segment"])
            .groupBy("customer_segment", "gap").agg(F.sum("intervals").alias("intervals")))
    quantiles = histogram_quantiles(hist, ["customer_segment"], "gap", "intervals",
                                    {"median_days": 0.5, "p90_days": 0.9})
    # Per buyer the gaps add up to the days from first to last order.
    firsts = repeat.where("is_first")
    summary = firsts.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("buyers"),
        (F.sum("total_orders") - F.count(F.lit(1))).alias("intervals"),
        F.sum("span_days").alias("__days"))
    return (summary.join(quantiles, "customer_segment")
            .select("customer_segment", "buyers", "intervals", "median_days", "p90_days",
                    (F.col("__days") / F.col("intervals")).alias("avg_days"))
            .orderBy("customer_segment"))


REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH orders AS (
  SELECT customer_key, order_number, min(order_date) AS order_day, max(order_date) AS d1,
         sum(sales_amount) AS s
  FROM fact_sales
  WHERE order_date IS NOT NULL AND customer_key IN (SELECT customer_key FROM dim_customers)
  GROUP BY 1, 2),
buyer AS (
  SELECT customer_key, sum(s) AS total_sales, {months_sql('min(order_day)', 'max(d1)')} AS lifespan
  FROM orders GROUP BY 1),
gaps AS (
  SELECT o.customer_key,
         CASE WHEN b.lifespan >= 12 AND b.total_sales > 5000 THEN 'VIP'
              WHEN b.lifespan >= 12 THEN 'Regular' ELSE 'New' END AS customer_segment,
         CAST(o.order_day - lag(o.order_day) OVER (PARTITION BY o.customer_key
                                                   ORDER BY o.order_day, o.order_number) AS INTEGER) AS gap
  FROM orders o JOIN buyer b USING (customer_key))
SELECT customer_segment, CAST(count(DISTINCT customer_key) AS BIGINT) AS buyers,
       CAST(count(gap) AS BIGINT) AS intervals, quantile_disc(gap, 0.5) AS median_days,
       quantile_disc(gap, 0.9) AS p90_days, avg(gap) AS avg_days
FROM gaps WHERE gap IS NOT NULL GROUP BY 1
"""


def subcategory_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each product subcategory's share of its category's revenue per calendar year, to
    show mix shifts inside a category. Dated lines only; lines of unknown products form
    the NULL category and subcategory."""
    s = star(spark, folder)
    per_key = s.dated_sales().groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        F.sum("sales_amount").alias("s"))
    per_sub = (attach(per_key, s.products, "product_key", ("category", "subcategory"))
               .groupBy("order_year", "category", "subcategory")
               .agg(F.sum("s").cast(MONEY_TOTAL).alias("total_sales")))
    return (share(per_sub, "total_sales", within=["order_year", "category"],
                  total_name="category_sales", text_name="percentage_of_category",
                  ratio_name="share_of_category")
            .orderBy("order_year", "category", F.col("total_sales").desc()))


SUBCATEGORY_SHARE_BY_YEAR_SQL = f"""
SELECT order_year, category, subcategory, total_sales, category_sales,
       {percent_text_sql('total_sales', 'category_sales')} AS percentage_of_category,
       CAST(total_sales AS DOUBLE) / CAST(category_sales AS DOUBLE) AS share_of_category
FROM (SELECT *, CAST(sum(total_sales) OVER (PARTITION BY order_year, category) AS DECIMAL(38,2)) AS category_sales
      FROM (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category, p.subcategory,
                   CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
            WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3))
"""


def product_version_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product id summed over its versions (product keys): versions sold,
    orders, revenue, quantity and first and last sale dates, to compare versions of one
    product. All lines count; lines of unknown product keys form the NULL product id."""
    s = star(spark, folder)
    per_order = s.sales.groupBy("product_key", "order_number").agg(
        F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q"),
        F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    return (attach(per_order, s.products, "product_key", ("product_id",))
            .groupBy("product_id").agg(
                F.count_distinct("product_key").alias("versions_sold"),
                F.count_distinct("order_number").alias("total_orders"),
                F.sum("s").cast(MONEY_TOTAL).alias("total_sales"),
                F.sum("q").alias("total_quantity"),
                F.min("d0").alias("first_sale_date"),
                F.max("d1").alias("last_sale_date"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_id").asc_nulls_first()))


PRODUCT_VERSION_REVENUE_SQL = """
SELECT p.product_id, CAST(count(DISTINCT p.product_key) AS BIGINT) AS versions_sold,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
       CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       min(f.order_date) AS first_sale_date, max(f.order_date) AS last_sale_date
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1
"""


# ---- revenue concentration -------------------------------------------------------------

def product_abc_classes(spark: SparkSession, folder: str, a: float = 0.8, b: float = 0.95) -> DataFrame:
    """Pareto (ABC) classes of sold products by revenue.

    Products are ranked by revenue, best first, ties by product key. Each row carries the
    revenue of all products ranked before it (`sales_before`), the total, and its
    cumulative share including itself. Class A holds the products that start within the
    first `a` of all revenue, B those that start within `b`, C the rest. Lines of unknown
    products form one row with a NULL product key; a NULL revenue ranks as 0.

    The running totals are exact for any number of products without sorting them in one
    task (see `value_positions`).
    """
    s = star(spark, folder)
    per_key = s.sales.groupBy("product_key").agg(F.sum("sales_amount").alias("v"))
    per = (attach(per_key, s.products, "product_key", ("product_name", "category"))
           .groupBy("product_key", "product_name", "category")
           .agg(F.sum("v").cast(MONEY_TOTAL).alias("total_sales")))
    weight = F.coalesce(F.col("total_sales"), F.lit(0))
    # Pinned once: the positions and the final join read the same product rows.
    ranked = pin(per.select("*", weight.alias("__w"),
                            F.struct((-weight).alias("r"), F.col("product_key").alias("k")).alias("__order")))
    pos = value_positions(ranked, "__order", name="sales_before", total="overall_sales", weight="__w")
    overall = F.col("overall_sales").cast("double")
    before = F.try_divide(F.col("sales_before").cast("double"), overall)
    return (ranked.join(pos, "__order")
            .select("product_key", "product_name", "category", "total_sales", "sales_before",
                    "overall_sales",
                    F.try_divide((F.col("sales_before") + F.col("__w")).cast("double"), overall)
                     .alias("cumulative_share"),
                    first_match([(before < a, "A"), (before < b, "B")], "C").alias("abc_class"))
            .orderBy("sales_before", F.col("product_key").asc_nulls_first()))


PRODUCT_ABC_CLASSES_SQL = """
WITH per AS (
  SELECT p.product_key, p.product_name, p.category, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2, 3),
w AS (SELECT *, coalesce(total_sales, 0) AS w FROM per),
c AS (SELECT *, sum(w) OVER (ORDER BY w DESC, product_key ASC NULLS FIRST) - sum(w) OVER (PARTITION BY w, product_key) AS sales_before,
             sum(w) OVER () AS overall_sales FROM w)
SELECT product_key, product_name, category, total_sales, CAST(sales_before AS DECIMAL(38,2)) AS sales_before,
       CAST(overall_sales AS DECIMAL(38,2)) AS overall_sales,
       CASE WHEN overall_sales = 0 THEN NULL ELSE CAST(sales_before + w AS DOUBLE) / CAST(overall_sales AS DOUBLE) END AS cumulative_share,
       CASE WHEN CAST(sales_before AS DOUBLE) / CAST(overall_sales AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(sales_before AS DOUBLE) / CAST(overall_sales AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""


def customer_revenue_concentration(spark: SparkSession, folder: str,
                                   top_percents=(1, 5, 10, 20, 50)) -> DataFrame:
    """How much revenue the best buyers bring: for each p in `top_percents`, the buyers
    in the top p percent by revenue, their revenue and its share of all buyers' revenue.

    A buyer is in the top p percent when fewer than p percent of all buyers have strictly
    more revenue, so buyers tied at the cut are all in. Buyers are customers present in
    the customer table with at least one line; NULL revenue counts as 0. Positions are
    exact for any number of buyers (see `value_positions`); the result has one row per p.
    """
    s = star(spark, folder)
    known = s.customers.select("customer_key").where(F.col("customer_key").isNotNull())
    # Pinned once: the positions and the final join read the same buyer rows.
    per = pin(s.sales.groupBy("customer_key").agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("v"))
              .join(known, "customer_key", "left_semi"))
    ranked = per.join(value_positions(per, "v", descending=True, name="ahead", total="buyers"), "v")
    cols = []
    for i, p in enumerate(top_percents):
        inside = F.col("ahead") * 100 < F.col("buyers") * p
        cols += [F.count_if(inside).alias(f"__n{i}"), F.sum(F.when(inside, F.col("v"))).alias(f"__s{i}")]
    wide = ranked.agg(*cols, F.count(F.lit(1)).alias("total_buyers"),
                      F.sum("v").cast(MONEY_TOTAL).alias("overall_sales"))
    rows = F.inline(F.array(*[
        F.struct(F.lit(p).alias("top_percent"), F.col(f"__n{i}").alias("buyers"),
                 F.coalesce(F.col(f"__s{i}"), F.lit(0)).cast(MONEY_TOTAL).alias("total_sales"))
        for i, p in enumerate(top_percents)]))
    return (wide.select(rows, "total_buyers", "overall_sales")
            .withColumn("share_of_sales", F.try_divide(F.col("total_sales").cast("double"),
                                                       F.col("overall_sales").cast("double")))
            .select("top_percent", "buyers", "total_buyers", "total_sales", "overall_sales", "share_of_sales"))


def _concentration_sql(top_percents=(1, 5, 10, 20, 50)) -> str:
    head = """
WITH per AS (SELECT customer_key, coalesce(sum(sales_amount), 0) AS v FROM fact_sales
             WHERE customer_key IN (SELECT customer_key FROM dim_customers) GROUP BY 1),
r AS (SELECT v, rank() OVER (ORDER BY v DESC) - 1 AS ahead, count(*) OVER () AS n FROM per)
"""
    parts = [f"""SELECT {p} AS top_percent, CAST(count(*) FILTER (WHERE ahead * 100 < n * {p}) AS BIGINT) AS buyers,
       CAST((SELECT count(*) FROM per) AS BIGINT) AS total_buyers,
       CAST(coalesce(sum(v) FILTER (WHERE ahead * 100 < n * {p}), 0) AS DECIMAL(28,2)) AS total_sales,
       CAST((SELECT sum(v) FROM per) AS DECIMAL(28,2)) AS overall_sales,
       CAST(coalesce(sum(v) FILTER (WHERE ahead * 100 < n * {p}), 0) AS DOUBLE) / CAST((SELECT sum(v) FROM per) AS DOUBLE) AS share_of_sales
FROM r""" for p in top_percents]
    return head + "\nUNION ALL\n".join(parts)


CUSTOMER_REVENUE_CONCENTRATION_SQL = _concentration_sql()


# ---- buyer flow ------------------------------------------------------------------------

def buyer_flow_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Where each month's buyers come from and how many stop: per calendar month, the
    active buyers split into new (first dated order ever), retained (also bought the
    month before) and reactivated (bought before, but not the month before), and the
    lapsed buyers, who bought the month before but not in this month. Months appear when
    they have buyers or lapsed buyers, up to the last month with buyers.

    Works on distinct (customer, month) pairs of dated lines with a customer key, so the
    per-customer window holds at most one row per calendar month however many lines a
    customer has.
    """
    dated = star(spark, folder).dated_sales().where(F.col("customer_key").isNotNull())
    pairs = dated.select("customer_key", month_start("order_date").alias("order_month")).distinct()
    w = Window.partitionBy("customer_key").orderBy("order_month")
    month = F.col("order_month")
    flagged = pairs.select("customer_key", "order_month", F.lag(month).over(w).alias("prev_month"),
                           F.lead(month).over(w).alias("next_month"))
    prev, nxt = F.col("prev_month"), F.col("next_month")
    active = flagged.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("active_buyers"),
        F.count_if(prev.isNull()).alias("new_buyers"),
        F.count_if(prev == F.add_months(month, -1)).alias("retained_buyers"),
        F.count_if(prev < F.add_months(month, -1)).alias("reactivated_buyers"))
    # A buyer lapses in the month after an active month that has no successor there.
    lapsed = (flagged.where(nxt.isNull() | (nxt != F.add_months(month, 1)))
              .groupBy(F.add_months(month, 1).alias("order_month"))
              .agg(F.count(F.lit(1)).alias("lapsed_buyers")))
    # Both sides hold one row per calendar month, so the full join and the window over
    # all of its rows (to find the last month with buyers) stay small.
    counts = ("active_buyers", "new_buyers", "retained_buyers", "reactivated_buyers", "lapsed_buyers")
    last = F.max(F.when(F.col("active_buyers").isNotNull(), month)).over(Window.partitionBy())
    return (active.join(lapsed, "order_month", "full")
            .withColumn("__last", last).where(month <= F.col("__last"))
            .select("order_month", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])
            .orderBy("order_month"))


BUYER_FLOW_BY_MONTH_SQL = """
WITH pairs AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month
               FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
f AS (SELECT *, lag(order_month) OVER (PARTITION BY customer_key ORDER BY order_month) AS prev_month,
             lead(order_month) OVER (PARTITION BY customer_key ORDER BY order_month) AS next_month FROM pairs),
a AS (SELECT order_month, CAST(count(*) AS BIGINT) AS active_buyers,
             CAST(count(*) FILTER (WHERE prev_month IS NULL) AS BIGINT) AS new_buyers,
             CAST(count(*) FILTER (WHERE prev_month = CAST(order_month - INTERVAL 1 MONTH AS DATE)) AS BIGINT) AS retained_buyers,
             CAST(count(*) FILTER (WHERE prev_month < CAST(order_month - INTERVAL 1 MONTH AS DATE)) AS BIGINT) AS reactivated_buyers
      FROM f GROUP BY 1),
l AS (SELECT CAST(order_month + INTERVAL 1 MONTH AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS lapsed_buyers
      FROM f WHERE next_month IS NULL OR next_month <> CAST(order_month + INTERVAL 1 MONTH AS DATE) GROUP BY 1)
SELECT coalesce(a.order_month, l.order_month) AS order_month, coalesce(active_buyers, 0) AS active_buyers,
       coalesce(new_buyers, 0) AS new_buyers, coalesce(retained_buyers, 0) AS retained_buyers,
       coalesce(reactivated_buyers, 0) AS reactivated_buyers, coalesce(lapsed_buyers, 0) AS lapsed_buyers
FROM a FULL JOIN l ON a.order_month = l.order_month
WHERE coalesce(a.order_month, l.order_month) <= (SELECT max(order_month) FROM a)
"""


# ---- entry categories ------------------------------------------------------------------

def entry_category_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Which product categories bring new buyers, and how much those buyers spend: per
    year of a buyer's first dated line and category of that line's product, the new
    buyers, their lifetime revenue from dated lines and its mean per buyer.

    The first line is the earliest by order date, then order number and product key
    (NULLs first). A product key held by several product rows takes the smallest
    category; unknown products give a NULL category. One pass aggregates the lines per
    buyer (map-side, so a buyer with a third of all lines is one partial row per task),
    then one row per buyer takes its category.
    """
    s = star(spark, folder)
    dated = s.dated_sales().where(F.col("customer_key").isNotNull())
    first_line = F.struct("order_date", "order_number", "product_key")
    buyers = dated.groupBy("customer_key").agg(
        F.min(first_line).alias("first"), F.sum("sales_amount").alias("lifetime_sales"))
    categories = s.products.groupBy("product_key").agg(F.min("category").alias("entry_category"))
    entry = (buyers.select(F.year("first.order_date").alias("first_year"),
                           F.col("first.product_key").alias("product_key"), "lifetime_sales")
             .join(categories, "product_key", "left"))
    return (entry.groupBy("first_year", "entry_category").agg(
        F.count(F.lit(1)).alias("new_buyers"),
        F.sum("lifetime_sales").cast(MONEY_TOTAL).alias("lifetime_sales"))
        .withColumn("avg_lifetime_sales", F.try_divide(F.col("lifetime_sales").cast("double"),
                                                       F.col("new_buyers").cast("double")))
        .orderBy("first_year", F.col("new_buyers").desc(), F.col("entry_category").asc_nulls_first()))


ENTRY_CATEGORY_BY_YEAR_SQL = """
WITH lines AS (SELECT customer_key, order_date, order_number, product_key, sales_amount,
                      row_number() OVER (PARTITION BY customer_key
                                         ORDER BY order_date, order_number NULLS FIRST, product_key NULLS FIRST) AS rn
               FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
b AS (SELECT customer_key, max(CASE WHEN rn = 1 THEN product_key END) AS product_key,
             max(CASE WHEN rn = 1 THEN order_date END) AS first_date, sum(sales_amount) AS lifetime_sales
      FROM lines GROUP BY 1),
c AS (SELECT product_key, min(category) AS entry_category FROM dim_products GROUP BY 1)
SELECT CAST(year(first_date) AS INTEGER) AS first_year, c.entry_category, CAST(count(*) AS BIGINT) AS new_buyers,
       CAST(sum(lifetime_sales) AS DECIMAL(28,2)) AS lifetime_sales,
       CAST(sum(lifetime_sales) AS DOUBLE) / count(*) AS avg_lifetime_sales
FROM b LEFT JOIN c ON b.product_key = c.product_key
GROUP BY 1, 2
"""
