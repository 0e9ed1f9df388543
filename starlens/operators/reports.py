"""Customer and product lifetime reports.

Both start from dated order lines joined to their dimension. Facts whose key has no
dimension row form one group with NULL attributes; customers or products that never
sold do not appear. Ages and recencies are counted to an explicit `as_of` date, so a
report is reproducible for any reporting day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions import completed_months
from starlens.operators.dimension import attach
from starlens.operators.partitions import task_count


# Measures of order lines: how they are merged, and of what.
_LIFE = {"sales": ("sum", "sales_amount"), "quantity": ("sum", "quantity"),
         "first_date": ("min", "order_date"), "last_date": ("max", "order_date")}
_UNIT_PRICE = "CASE WHEN quantity <> 0 THEN CAST(try_divide(sales_amount, quantity) AS DECIMAL(30,12)) END"
_UNITS = {"unit_sum": ("sum", _UNIT_PRICE), "unit_count": ("sum", f"CAST({_UNIT_PRICE} IS NOT NULL AS INT)")}


def per_key_query(lines: str, dimension: str, key: str, value: str, tasks: int | None = None,
                  measures: Mapping[str, tuple[str, str]] | None = None) -> str:
    """SQL for the dated `lines` per dimension-side `key`: the number of distinct `value`s as
    `different`, and `measures`. Keys without a dimension row form one group, the NULL key.

    Lines are dealt by key and value over `tasks` partitions and reduced to one row per pair, so
    a busy key is shared among tasks. Pairs of known keys are then only counted; those of unknown
    keys are compared once more, since several keys may hold the same value. Measures need no
    pairs: they come in one row of their own per key, without a value.

    Each task looks rows up in a hash table of its share of the dimension's keys. Sorting the
    pairs by key instead would take memory for each one, and most for those of a busy key.
    """
    measures = measures or {}
    dated = f"FROM {lines} WHERE order_date IS NOT NULL"
    dealt = ", ".join([*([str(tasks)] if tasks else []), key, value])
    none = "".join(f", NULL AS {name}" for name in measures)
    rows = f"SELECT {key}, {value}{none} FROM (SELECT /*+ REPARTITION({dealt}) */ {key}, {value} {dated}) GROUP BY {key}, {value}"
    if measures:
        inner = "".join(f", {how}({of}) AS {name}" for name, (how, of) in measures.items())
        rows += f"\n        UNION ALL SELECT {key}, NULL AS {value}{inner} {dated} GROUP BY {key}"
    outer = "".join(f", {how}(g.{name}) AS {name}" for name, (how, _) in measures.items())
    return f"""
  SELECT /*+ SHUFFLE_HASH(k) */ k.{key}, count(IF(k.{key} IS NULL, NULL, g.{value}))
         + count(DISTINCT IF(k.{key} IS NULL, g.{value}, NULL)) AS different{outer}
  FROM ({rows}) g
       LEFT JOIN (SELECT DISTINCT {key} FROM {dimension}) k ON g.{key} = k.{key}
  GROUP BY k.{key}"""


def customer_lifetime(sales: DataFrame, customers: DataFrame, attributes=()) -> DataFrame:
    """Lifetime measures of the dated order lines per customer-side key and `attributes`.

    Columns: customer_key, attributes, total_orders, total_sales, total_quantity,
    first_order_date, last_order_date, lifespan.
    """
    per_key = sales.sparkSession.sql(
        per_key_query("{sales}", "{customers}", "customer_key", "order_number", task_count(sales), _LIFE),
        sales=sales, customers=customers)
    return (attach(per_key, customers, "customer_key", attributes).groupBy("customer_key", *attributes).agg(
        F.max("different").alias("total_orders"),
        F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"))
        .withColumn("lifespan", completed_months("first_order_date", "last_order_date")))


def _since(start: str, end: str, unit: int) -> str:
    """Completed months (`unit` 32) or years (384) between two dates, as
    `completed_months` and `completed_years` count them."""
    key = "((year({0}) * 12 + month({0})) * 32 + day({0}))"
    return f"CAST(({key.format(end)} - {key.format(start)}) div {unit} AS INT)"


def customer_report_query(sales: str, customers: str, as_of, min_months: int = 12, vip_sales=5000,
                          tasks: int | None = None) -> str:
    """The customer report as SQL over two tables, so that it can be published as a view.

    `tasks` is the `task_count` of the order lines. A published view keeps it: with many more
    lines later its rows stay right, and publishing it again makes its tasks small again.
    """
    day = f"DATE '{as_of}'"
    return f"""
WITH keys AS ({per_key_query(sales, customers, "customer_key", "order_number", tasks, _LIFE)}),
life AS (
  SELECT c.customer_key, c.customer_number, concat(c.first_name, ' ', c.last_name) AS customer_name,
         {_since("c.birthdate", day, 384)} AS age,
         max(k.different) AS total_orders, CAST(sum(k.sales) AS DECIMAL(28,2)) AS total_sales,
         sum(k.quantity) AS total_quantity, max(k.last_date) AS last_order_date,
         {_since("min(k.first_date)", "max(k.last_date)", 32)} AS lifespan
  FROM keys k LEFT JOIN {customers} c ON k.customer_key = c.customer_key
  GROUP BY c.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate)
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age <= 29 THEN '20-29' WHEN age <= 39 THEN '30-39'
            WHEN age <= 49 THEN '40-49' ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= {min_months} AND total_sales > {vip_sales} THEN 'VIP'
            WHEN lifespan >= {min_months} THEN 'Regular' ELSE 'New' END AS customer_segment,
       {_since("last_order_date", day, 32)} AS recency,
       total_orders, total_sales, total_quantity, last_order_date, lifespan,
       CASE WHEN total_sales = 0 THEN 0D
            ELSE CAST(try_divide(total_sales, total_orders) AS DOUBLE) END AS avg_order_value,
       CASE WHEN total_sales = 0 THEN 0D
            ELSE CAST(round(try_divide(total_sales, lifespan), 2) AS DOUBLE) END AS avg_monthly_spend
FROM life"""


def customer_report(sales: DataFrame, customers: DataFrame, as_of,
                    min_months: int = 12, vip_sales=5000) -> DataFrame:
    """One row per buyer with age, segment, recency, orders, sales, quantity, lifespan,
    average order value and average monthly spend. Undated lines are left out."""
    query = customer_report_query("{sales}", "{customers}", as_of, min_months, vip_sales, task_count(sales))
    return sales.sparkSession.sql(query, sales=sales, customers=customers)


def customer_breadth(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer report's lifetime measures plus distinct products bought per buyer."""
    products = sales.sparkSession.sql(
        per_key_query("{sales}", "{customers}", "customer_key", "product_key", task_count(sales)),
        sales=sales, customers=customers).select(F.col("customer_key").alias("buyer"), F.col("different").alias("total_products"))
    names = ("customer_number", "first_name", "last_name")
    life = customer_lifetime(sales, customers, names)
    return life.join(products, life.customer_key.eqNullSafe(products.buyer)).select(
        "customer_key", "customer_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "total_orders", "total_sales", "total_quantity", "total_products", "last_order_date", "lifespan")


def product_report_query(sales: str, products: str, as_of, high=50000, mid=10000, tasks: int | None = None) -> str:
    """The product report as SQL over two tables, so that it can be published as a view.

    Measures are taken per dimension-side key first (unknown keys merge into the NULL key), orders
    and buyers apart; one row per key then takes the attributes. A key held by several dimension
    rows gets one row per attribute variant, and identical repeated rows count the key's lines once
    per copy. `tasks` is the same as in `customer_report_query`.
    """
    return f"""
WITH keys AS ({per_key_query(sales, products, "product_key", "order_number", tasks, _LIFE | _UNITS)}),
buyers AS ({per_key_query(sales, products, "product_key", "customer_key", tasks)}),
life AS (
  SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
         max(k.last_date) AS last_sale_date, {_since("min(k.first_date)", "max(k.last_date)", 32)} AS lifespan,
         max(k.different) AS total_orders, CAST(sum(k.sales) AS DECIMAL(28,2)) AS total_sales,
         sum(k.quantity) AS total_quantity, max(b.different) AS total_customers,
         try_divide(sum(k.unit_sum), CAST(sum(k.unit_count) AS DECIMAL(20,0))) AS unit_price
  FROM keys k JOIN buyers b ON k.product_key <=> b.product_key
       LEFT JOIN {products} p ON k.product_key = p.product_key
  GROUP BY p.product_key, p.product_name, p.category, p.subcategory, p.cost)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       {_since("last_sale_date", f"DATE '{as_of}'", 32)} AS recency_in_months,
       CASE WHEN total_sales > {high} THEN 'High-performer' WHEN total_sales >= {mid} THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       lifespan, total_orders, total_sales, total_quantity, total_customers,
       CAST(round(unit_price, 1) AS DOUBLE) AS avg_selling_price,
       CASE WHEN total_orders = 0 THEN 0D
            ELSE CAST(try_divide(total_sales, total_orders) AS DOUBLE) END AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN 0D
            ELSE CAST(try_divide(total_sales, lifespan) AS DOUBLE) END AS avg_monthly_revenue
FROM life"""


def product_report(sales: DataFrame, products: DataFrame, as_of, high=50000, mid=10000) -> DataFrame:
    """One row per sold product version with recency, segment, lifespan, orders, sales,
    quantity, buyers and average revenues. Undated lines are left out."""
    query = product_report_query("{sales}", "{products}", as_of, high, mid, task_count(sales))
    return sales.sparkSession.sql(query, sales=sales, products=products)
