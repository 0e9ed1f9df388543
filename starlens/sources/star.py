"""The star: one order-line fact table and its customer and product dimensions."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starlens.sources.schemas import TABLE_SCHEMAS

STAR_TABLES = ("fact_sales", "dim_customers", "dim_products")


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as `<folder>/<name>.parquet` (a file or a folder of files)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema.

    The declared schema keeps column types stable whatever the writer inferred, and lets
    Catalyst prune columns and push filters into the Parquet scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Star:
    """The three tables every analysis starts from. All are lazy DataFrames."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"fact_sales": self.sales, "dim_customers": self.customers,
                "dim_products": self.products}

    def dated_sales(self) -> DataFrame:
        """Order lines that carry an order date; trend and report jobs use only these."""
        from pyspark.sql import functions as F
        return self.sales.where(F.col("order_date").isNotNull())


def load_star(spark: SparkSession, folder: str) -> Star:
    """Load `fact_sales`, `dim_customers` and `dim_products` from a folder of Parquet tables."""
    return Star(
        sales=read_table(spark, folder, "fact_sales"),
        customers=read_table(spark, folder, "dim_customers"),
        products=read_table(spark, folder, "dim_products"),
    )
