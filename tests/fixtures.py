"""Building small stars from rows written in the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from starlens.sources.schemas import CUSTOMERS, PRODUCTS, SALES


def _value(field, v):
    if v is None or v == "":
        return None
    t = field.dataType.simpleString()
    if t == "bigint":
        return int(v)
    if t.startswith("decimal"):
        return Decimal(str(v))
    if t == "date":
        return dt.date.fromisoformat(v) if isinstance(v, str) else v
    if t == "timestamp_ntz":
        return dt.datetime.fromisoformat(v) if isinstance(v, str) else v
    return v


def frame(spark, schema, rows, columns=None):
    """A DataFrame of `schema` from tuples holding the listed `columns` (others NULL)."""
    columns = columns or [f.name for f in schema.fields]
    full = []
    for r in rows:
        d = dict(zip(columns, r))
        full.append(tuple(_value(f, d.get(f.name)) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def write_star(spark, folder, sales, customers, products, sales_cols=None, customer_cols=None,
               product_cols=None):
    """Write the three star tables as Parquet under `folder`."""
    for name, schema, rows, cols in (("fact_sales", SALES, sales, sales_cols),
                                     ("dim_customers", CUSTOMERS, customers, customer_cols),
                                     ("dim_products", PRODUCTS, products, product_cols)):
        frame(spark, schema, rows, cols).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
