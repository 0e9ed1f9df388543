"""Exploration of the star: profiling, dimension members, date ranges, headline measures,
breakdowns by dimension and rankings.

Breakdowns of order lines by a dimension attribute follow one plan: aggregate the lines
by dimension key, attach the attribute (unknown keys become one NULL group), regroup by
the attribute. The join therefore sees one row per key instead of every order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions import exact_mean, round_half_up
from starlens.operators.dimension import attach
from starlens.operators.explore import age_range, as_rows, date_range, magnitude, measures, members
from starlens.operators.profile import profile_columns, profile_tables, summarize_tables
from starlens.operators.ranking import first_n, rank_n
from starlens.plans.common import REPORT_DATE, months_sql, round_ratio_sql, star, years_sql

MONEY_TOTAL = "decimal(28,2)"


# ---- profiling -------------------------------------------------------------------------

def warehouse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of star tables and their total row count."""
    return summarize_tables(star(spark, folder).tables())


WAREHOUSE_SUMMARY_SQL = """
SELECT CAST(3 AS BIGINT) AS table_count,
       CAST((SELECT count(*) FROM fact_sales) + (SELECT count(*) FROM dim_customers)
            + (SELECT count(*) FROM dim_products) AS BIGINT) AS total_rows
"""


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The star tables with their row counts."""
    return profile_tables(star(spark, folder).tables())


TABLE_INVENTORY_SQL = """
SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_sales
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every star table with its type and NULL count."""
    return profile_columns(star(spark, folder).tables())


def _column_profile_sql(table: str, columns: list[tuple[str, str]], with_table: bool) -> str:
    parts = []
    for name, dtype in columns:
        prefix = f"'{table}' AS table_name, " if with_table else ""
        parts.append(f"SELECT {prefix}'{name}' AS column_name, '{dtype}' AS data_type, "
                     f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS null_count FROM {table}")
    return "\nUNION ALL ".join(parts)


_SALES_COLUMNS = [("order_number", "string"), ("product_key", "bigint"), ("customer_key", "bigint"),
                  ("order_date", "date"), ("sales_amount", "decimal(18,2)"), ("quantity", "bigint"),
                  ("price", "decimal(18,2)"), ("load_ts", "timestamp_ntz")]
_CUSTOMER_COLUMNS = [("customer_key", "bigint"), ("customer_number", "string"), ("first_name", "string"),
                     ("last_name", "string"), ("country", "string"), ("gender", "string"),
                     ("birthdate", "date")]
_PRODUCT_COLUMNS = [("product_key", "bigint"), ("product_id", "bigint"), ("product_number", "string"),
                    ("product_name", "string"), ("category_id", "string"), ("category", "string"),
                    ("subcategory", "string"), ("maintenance", "string"), ("cost", "decimal(18,2)"),
                    ("product_line", "string"), ("start_date", "date")]

COLUMN_PROFILE_SQL = "\nUNION ALL ".join([
    _column_profile_sql("fact_sales", _SALES_COLUMNS, True),
    _column_profile_sql("dim_customers", _CUSTOMER_COLUMNS, True),
    _column_profile_sql("dim_products", _PRODUCT_COLUMNS, True),
])


def customer_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the customer dimension with type and NULL count."""
    return profile_columns({"dim_customers": star(spark, folder).customers}, with_table=False)


CUSTOMER_COLUMN_PROFILE_SQL = _column_profile_sql("dim_customers", _CUSTOMER_COLUMNS, False)


# ---- dimension members and date ranges -------------------------------------------------

def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer countries, compared exactly (case, spaces and accents matter)."""
    return members(star(spark, folder).customers, ["country"])


DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers"


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (category, subcategory) pairs of the catalogue."""
    return members(star(spark, folder).products, ["category", "subcategory"])


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category, subcategory FROM dim_products"


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Category, subcategory and product name, distinct and sorted with NULLs first."""
    return members(star(spark, folder).products, ["category", "subcategory", "product_name"], sort=True)


PRODUCT_HIERARCHY_SQL = """
SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST
"""


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date and the completed months between them."""
    return date_range(star(spark, folder).sales, "order_date", "first_order_date", "last_order_date",
                      "order_range_months")


ORDER_DATE_RANGE_SQL = f"""
SELECT first_order_date, last_order_date, {months_sql('first_order_date', 'last_order_date')} AS order_range_months
FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM fact_sales)
"""


def customer_age_range(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Oldest and youngest birthdates and their ages at `as_of`."""
    return age_range(star(spark, folder).customers, "birthdate", as_of)


CUSTOMER_AGE_RANGE_SQL = f"""
SELECT oldest_birthdate, {years_sql('oldest_birthdate', "DATE '2026-01-01'")} AS oldest_age,
       youngest_birthdate, {years_sql('youngest_birthdate', "DATE '2026-01-01'")} AS young_age
FROM (SELECT min(birthdate) AS oldest_birthdate, max(birthdate) AS youngest_birthdate FROM dim_customers)
"""


# ---- measures --------------------------------------------------------------------------

def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue over all order lines."""
    return measures(star(spark, folder).sales, total_sales=F.sum("sales_amount"))


TOTAL_SALES_SQL = "SELECT CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales FROM fact_sales"


def total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Total units over all order lines."""
    return measures(star(spark, folder).sales, total_quantity=F.sum("quantity"))


TOTAL_QUANTITY_SQL = "SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales"


def _avg_price_expr():
    return round_half_up(exact_mean("price"), 2).cast("decimal(22,2)")


def avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean unit price per order line (not weighted by quantity), to 2 places."""
    return measures(star(spark, folder).sales, avg_price=_avg_price_expr())


AVG_PRICE_SQL = f"""
SELECT CAST({round_ratio_sql('sum(price)', 'count(price)', 2, 2)} AS DECIMAL(22,2)) AS avg_price FROM fact_sales
"""


def sales_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with all its columns."""
    return star(spark, folder).sales


SALES_SCAN_SQL = "SELECT * FROM fact_sales"


def order_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with an order number (named total_orders, but it counts lines)."""
    return measures(star(spark, folder).sales, total_orders=F.count("order_number"))


ORDER_LINE_COUNT_SQL = "SELECT CAST(count(order_number) AS BIGINT) AS total_orders FROM fact_sales"


def order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders."""
    return measures(star(spark, folder).sales, total_orders=F.count_distinct("order_number"))


ORDER_COUNT_SQL = "SELECT CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders FROM fact_sales"


def product_count(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows with a name; versions sharing a name each count."""
    return measures(star(spark, folder).products, total_products=F.count("product_name"))


PRODUCT_COUNT_SQL = "SELECT CAST(count(product_name) AS BIGINT) AS total_products FROM dim_products"


def distinct_product_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product names."""
    return measures(star(spark, folder).products, total_products=F.count_distinct("product_name"))


DISTINCT_PRODUCT_COUNT_SQL = "SELECT CAST(count(DISTINCT product_name) AS BIGINT) AS total_products FROM dim_products"


def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in the dimension, buyers or not."""
    return measures(star(spark, folder).customers, total_customers=F.count("customer_key"))


CUSTOMER_COUNT_SQL = "SELECT CAST(count(customer_key) AS BIGINT) AS total_customers FROM dim_customers"


def ordering_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer keys that ordered, known to the dimension or not."""
    return measures(star(spark, folder).sales, total_customers=F.count_distinct("customer_key"))


ORDERING_CUSTOMER_COUNT_SQL = "SELECT CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers FROM fact_sales"

# Names of the headline measures, in report order.
KEY_METRIC_LABELS = {
    "total_sales": "Total Sales",
    "total_quantity": "Total Quantity",
    "avg_price": "Avg Price",
    "total_orders": "Total Nm. Orders",
    "total_products": "Total Nm.Products",
    "total_customers": "Total Nm.customers",
}


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures as (measure_name, measure_value) rows.

    The five fact measures come from one pass over the order lines and the product count
    from one pass over the catalogue.
    """
    s = star(spark, folder)
    fact = measures(s.sales, total_sales=F.sum("sales_amount"), total_quantity=F.sum("quantity"),
                    avg_price=_avg_price_expr(), total_orders=F.count_distinct("order_number"),
                    total_customers=F.count_distinct("customer_key"))
    prod = measures(s.products, total_products=F.count_distinct("product_name"))
    labels = KEY_METRIC_LABELS
    fact_rows = as_rows(fact, {k: labels[k] for k in
                               ("total_sales", "total_quantity", "avg_price", "total_orders", "total_customers")},
                        "decimal(38,2)")
    prod_rows = as_rows(prod, {"total_products": labels["total_products"]}, "decimal(38,2)")
    return fact_rows.unionByName(prod_rows)


KEY_METRICS_SQL = f"""
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS DECIMAL(38,2)) FROM fact_sales
UNION ALL SELECT 'Avg Price', CAST({round_ratio_sql('sum(price)', 'count(price)', 2, 2)} AS DECIMAL(38,2)) FROM fact_sales
UNION ALL SELECT 'Total Nm. Orders', CAST(count(DISTINCT order_number) AS DECIMAL(38,2)) FROM fact_sales
UNION ALL SELECT 'Total Nm.Products', CAST(count(DISTINCT product_name) AS DECIMAL(38,2)) FROM dim_products
UNION ALL SELECT 'Total Nm.customers', CAST(count(DISTINCT customer_key) AS DECIMAL(38,2)) FROM fact_sales
"""


# ---- magnitudes ------------------------------------------------------------------------

def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per country, largest first."""
    return magnitude(star(spark, folder).customers, ["country"], "total_customer",
                     total_customer=F.count("customer_key"))


CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, CAST(count(customer_key) AS BIGINT) AS total_customer FROM dim_customers
GROUP BY country ORDER BY total_customer DESC
"""


def customers_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per gender value."""
    return magnitude(star(spark, folder).customers, ["gender"], total_customers=F.count("customer_key"))


CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, CAST(count(customer_key) AS BIGINT) AS total_customers FROM dim_customers GROUP BY gender
"""


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows per category, largest first."""
    return magnitude(star(spark, folder).products, ["category"], "total_products",
                     total_products=F.count("product_key"))


PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, CAST(count(product_key) AS BIGINT) AS total_products FROM dim_products
GROUP BY category ORDER BY total_products DESC
"""


def avg_cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean product cost per category, highest first."""
    return magnitude(star(spark, folder).products, ["category"], "avg_costs",
                     avg_costs=exact_mean("cost").cast("double"))


AVG_COST_BY_CATEGORY_SQL = """
SELECT category, CAST(avg(cost) AS DOUBLE) AS avg_costs FROM dim_products
GROUP BY category ORDER BY avg_costs DESC
"""


def _sales_by_product(sales: DataFrame, products: DataFrame, attributes, measure: str = "sales_amount"):
    per_key = sales.groupBy("product_key").agg(F.sum(measure).alias("v"))
    return attach(per_key, products, "product_key", attributes)


def _sales_by_customer(sales: DataFrame, customers: DataFrame, attributes, measure: str = "sales_amount"):
    per_key = sales.groupBy("customer_key").agg(F.sum(measure).alias("v"))
    return attach(per_key, customers, "customer_key", attributes)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product category (unknown products in the NULL row), highest first."""
    s = star(spark, folder)
    return magnitude(_sales_by_product(s.sales, s.products, ["category"]), ["category"], "total_revenue",
                     total_revenue=F.sum("v").cast(MONEY_TOTAL))


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category ORDER BY total_revenue DESC
"""


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer with names (unknown customers in one NULL row), highest first."""
    s = star(spark, folder)
    names = ["first_name", "last_name"]
    return magnitude(_sales_by_customer(s.sales, s.customers, names), ["customer_key", *names], "total_revenue",
                     total_revenue=F.sum("v").cast(MONEY_TOTAL))


REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_revenue DESC
"""


def items_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per customer country, highest first."""
    s = star(spark, folder)
    return magnitude(_sales_by_customer(s.sales, s.customers, ["country"], "quantity"), ["country"], "total_sold_items",
                     total_sold_items=F.sum("v").cast("bigint"))


ITEMS_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY total_sold_items DESC
"""


# ---- rankings --------------------------------------------------------------------------

def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product name over all order lines; versions sharing a name merge and
    unknown products form one NULL name."""
    s = star(spark, folder)
    return (_sales_by_product(s.sales, s.products, ["product_name"])
            .groupBy("product_name").agg(F.sum("v").cast(MONEY_TOTAL).alias("total_revenue")))


def top_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n product names with the highest revenue, ranked 1..n (ties by name)."""
    order = [F.col("total_revenue").desc(), F.col("product_name").asc_nulls_first()]
    return rank_n(product_revenue(spark, folder), order, n, "rank_product")


def _product_rank_sql(order: str, func: str = "row_number") -> str:
    return f"""
SELECT product_name, total_revenue, CAST(rank_product AS INTEGER) AS rank_product FROM (
  SELECT p.product_name, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_revenue,
         {func}() OVER (ORDER BY {order}) AS rank_product
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.product_name) WHERE rank_product <= 5
"""


TOP_PRODUCTS_SQL = _product_rank_sql("sum(f.sales_amount) DESC, p.product_name ASC NULLS FIRST")


def bottom_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n sold product names with the lowest revenue, ranked 1..n (ties by name)."""
    order = [F.col("total_revenue").asc(), F.col("product_name").asc_nulls_first()]
    return rank_n(product_revenue(spark, folder), order, n, "rank_product")


BOTTOM_PRODUCTS_SQL = _product_rank_sql("sum(f.sales_amount) ASC, p.product_name ASC NULLS FIRST")


def product_rank(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Product names ranked by revenue; ties share a rank and leave gaps. Keeps rank <= n."""
    return rank_n(product_revenue(spark, folder), [F.col("total_revenue").desc()], n,
                  "rank_product", method="rank")


PRODUCT_RANK_SQL = _product_rank_sql("sum(f.sales_amount) DESC", "rank")


def product_dense_rank(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Product names ranked by revenue; ties share a rank with no gaps. Keeps rank <= n."""
    return rank_n(product_revenue(spark, folder), [F.col("total_revenue").desc()], n,
                  "rank_product", method="dense_rank")


PRODUCT_DENSE_RANK_SQL = _product_rank_sql("sum(f.sales_amount) DESC", "dense_rank")


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue (ties by key, NULL first)."""
    order = [F.col("total_revenue").desc(), F.col("customer_key").asc_nulls_first()]
    return first_n(revenue_by_customer(spark, folder), order, n)


TOP_CUSTOMERS_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC, c.customer_key ASC NULLS FIRST LIMIT 10
"""


def fewest_order_customers(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The n buying customers with the fewest distinct orders (ties by key, NULL first).

    Lines are reduced to distinct (customer, order) pairs before the join.
    """
    s = star(spark, folder)
    pairs = s.sales.select("customer_key", "order_number").distinct()
    per_customer = (attach(pairs, s.customers, "customer_key", ["first_name", "last_name"])
                    .groupBy("customer_key", "first_name", "last_name")
                    .agg(F.count_distinct("order_number").alias("total_orders")))
    order = [F.col("total_orders").asc(), F.col("customer_key").asc_nulls_first()]
    return first_n(per_customer, order, n)


FEWEST_ORDER_CUSTOMERS_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_orders ASC, c.customer_key ASC NULLS FIRST LIMIT 3
"""

# The exploration statements, in script order.
EXPLORATION = {
    "warehouse_summary": warehouse_summary,
    "table_inventory": table_inventory,
    "column_profile": column_profile,
    "customer_column_profile": customer_column_profile,
    "distinct_countries": distinct_countries,
    "distinct_categories": distinct_categories,
    "product_hierarchy": product_hierarchy,
    "order_date_range": order_date_range,
    "customer_age_range": customer_age_range,
    "total_sales": total_sales,
    "total_quantity": total_quantity,
    "avg_price": avg_price,
    "sales_scan": sales_scan,
    "order_line_count": order_line_count,
    "order_count": order_count,
    "product_count": product_count,
    "distinct_product_count": distinct_product_count,
    "customer_count": customer_count,
    "ordering_customer_count": ordering_customer_count,
    "key_metrics": key_metrics,
    "customers_by_country": customers_by_country,
    "customers_by_gender": customers_by_gender,
    "products_by_category": products_by_category,
    "avg_cost_by_category": avg_cost_by_category,
    "revenue_by_category": revenue_by_category,
    "revenue_by_customer": revenue_by_customer,
    "items_by_country": items_by_country,
    "top_products": top_products,
    "bottom_products": bottom_products,
    "top_customers": top_customers,
    "fewest_order_customers": fewest_order_customers,
}
