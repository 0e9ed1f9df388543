"""Declared schemas of the star tables. Every field is nullable."""

from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(18, 2)

SALES = StructType([
    StructField("order_number", StringType()),
    StructField("product_key", LongType()),
    StructField("customer_key", LongType()),
    StructField("order_date", DateType()),
    StructField("sales_amount", MONEY),
    StructField("quantity", LongType()),
    StructField("price", MONEY),
    StructField("load_ts", TimestampNTZType()),
])

CUSTOMERS = StructType([
    StructField("customer_key", LongType()),
    StructField("customer_number", StringType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("country", StringType()),
    StructField("gender", StringType()),
    StructField("birthdate", DateType()),
])

PRODUCTS = StructType([
    StructField("product_key", LongType()),
    StructField("product_id", LongType()),
    StructField("product_number", StringType()),
    StructField("product_name", StringType()),
    StructField("category_id", StringType()),
    StructField("category", StringType()),
    StructField("subcategory", StringType()),
    StructField("maintenance", StringType()),
    StructField("cost", MONEY),
    StructField("product_line", StringType()),
    StructField("start_date", DateType()),
])

PRODUCT_CSV_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_number", LongType()),
    StructField("line_text", StringType()),
])

CUSTOMER_SIGNUPS = StructType([
    StructField("customer_key", LongType()),
    StructField("signup_date", DateType()),
])

RETURNS = StructType([
    StructField("return_key", LongType()),
    StructField("order_number", StringType()),
    StructField("product_key", LongType()),
    StructField("return_date", DateType()),
    StructField("quantity", LongType()),
    StructField("refund_amount", MONEY),
])

TABLE_SCHEMAS = {
    "fact_sales": SALES,
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "product_csv_lines": PRODUCT_CSV_LINES,
    "customer_signups": CUSTOMER_SIGNUPS,
    "fact_returns": RETURNS,
}
