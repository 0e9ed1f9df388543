"""What is bought together, and what comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions import first_match
from starlens.operators.dimension import attach
from starlens.plans.common import star
from starlens.plans.extended import deduplicate_lines
from starlens.publish import publish_table
from starlens.session import pin
from starlens.sources import read_table


def pair_counts(baskets: DataFrame, items: str) -> DataFrame:
    """How many rows of `baskets` hold each pair of different values of the array column `items`
    (without repeats): `a`, `b` (a before b) and `together`.

    Each row yields the pairs within its own array, first element by element and then with the
    ones behind it, so nothing is joined and no row grows with the square of its array."""
    place, value = "__place", "__a"
    first = baskets.select(F.array_sort(items).alias("__items")).select("__items", F.posexplode("__items").alias(place, value))
    behind = F.slice("__items", F.col(place) + 2, F.size("__items"))
    pairs = first.select(F.col(value).alias("a"), F.explode(behind).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products found in the same order: in how many orders, and how much more often than
    if they were bought independently (`lift`). A product is a name, so its versions are one."""
    s = star(spark, folder)
    lines = s.sales.where("order_number IS NOT NULL").select("order_number", "product_key").distinct()
    named = attach(lines, s.products, "product_key", ["product_name"]).where("product_key IS NOT NULL")
    baskets = pin(named.groupBy("order_number").agg(F.collect_set("product_name").alias("products")))
    orders = baskets.count()
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    together = F.col("orders_together").cast("double")
    return (pair_counts(baskets, "products").toDF("product_a", "product_b", "orders_together")
            .join(single.toDF("product_a", "orders_a"), "product_a").join(single.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (together / orders).alias("support"), (together / F.col("orders_a")).alias("confidence_a_b"),
                    (together / F.col("orders_b")).alias("confidence_b_a"),
                    (together * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT f.order_number, p.product_name FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key),
     n AS (SELECT CAST(count(DISTINCT order_number) AS DOUBLE) AS n FROM b),
     s AS (SELECT product_name, count(*) AS orders FROM b GROUP BY 1),
     t AS (SELECT x.product_name AS a, y.product_name AS b, count(*) AS k
           FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_name < y.product_name GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, k AS orders_together, sa.orders AS orders_a, sb.orders AS orders_b, k / n AS support,
       k / CAST(sa.orders AS DOUBLE) AS confidence_a_b, k / CAST(sb.orders AS DOUBLE) AS confidence_b_a,
       k * n / (CAST(sa.orders AS DOUBLE) * sb.orders) AS lift
FROM t JOIN s sa ON sa.product_name = t.a JOIN s sb ON sb.product_name = t.b, n
"""


def check_returns(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """`returns` with `sold_quantity`, `sold_amount` and `status`: what the returned product's order
    lines come to, and the first reason to reject the return, if any.

    Repeated order lines count once. Both sides are summed per order and product before they
    meet, and an order's products travel as one row, so that one join answers whether the order
    exists and whether it held the product. All returns of a product of an order count together,
    so goods that are returned twice are found whichever return came first."""
    per_product = deduplicate_lines(sales).groupBy("order_number", "product_key").agg(
        F.sum("quantity").alias("quantity"), F.sum("sales_amount").cast("decimal(28,2)").alias("amount"), F.min("order_date").alias("day"))
    orders = per_product.groupBy("order_number").agg(F.map_from_entries(F.collect_list(
        F.struct("product_key", F.struct("quantity", "amount", "day")))).alias("sold"))
    claimed = returns.groupBy("order_number", "product_key").agg(
        F.sum("quantity").alias("__units"), F.sum(F.coalesce("refund_amount", F.lit(0))).alias("__refunds"))
    joined = (returns.join(claimed, ["order_number", "product_key"], "left").join(orders, "order_number", "left")
              .withColumn("__lines", F.try_element_at("sold", F.col("product_key"))))
    status = first_match([
        (F.col("sold").isNull(), "Unknown order"),
        (F.col("__lines").isNull(), "Wrong product"),
        (F.col("return_date") < F.col("__lines.day"), "Before order"),
        (F.col("__units") > F.col("__lines.quantity"), "Too many units"),
        (F.col("__refunds") > F.col("__lines.amount"), "Too much refunded")], "Accepted")
    return joined.select(*[returns[c] for c in returns.columns], status.alias("status"), F.col("__lines.quantity").alias("sold_quantity"),
                         F.col("__lines.amount").alias("sold_amount"))


def returns_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every return with its status and what was sold. Stores the accepted returns as table
    `starlens.accepted_returns` and the others, with the reason, as `starlens.rejected_returns`."""
    checked = pin(check_returns(read_table(spark, folder, "fact_returns"), star(spark, folder).sales.where("order_number IS NOT NULL AND product_key IS NOT NULL")))
    publish_table(spark, checked.where("status = 'Accepted'").drop("status"), "accepted_returns")
    publish_table(spark, checked.where("status <> 'Accepted'"), "rejected_returns")
    return checked.select("return_key", "status", "sold_quantity", "sold_amount")


RETURNS_RECONCILIATION_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fact_sales),
     s AS (SELECT order_number, product_key, sum(quantity) AS q, sum(sales_amount) AS a, min(order_date) AS d FROM lines GROUP BY 1, 2),
     r AS (SELECT *, sum(quantity) OVER w AS units, sum(coalesce(refund_amount, 0)) OVER w AS refunds
           FROM fact_returns WINDOW w AS (PARTITION BY order_number, product_key))
SELECT return_key, CASE WHEN r.order_number NOT IN (SELECT order_number FROM lines) THEN 'Unknown order'
                        WHEN s.order_number IS NULL THEN 'Wrong product' WHEN return_date < d THEN 'Before order'
                        WHEN units > q THEN 'Too many units' WHEN refunds > a THEN 'Too much refunded' ELSE 'Accepted' END AS status,
       CAST(q AS BIGINT) AS sold_quantity, CAST(a AS DECIMAL(28,2)) AS sold_amount
FROM r LEFT JOIN s ON r.order_number = s.order_number AND r.product_key = s.product_key
"""
