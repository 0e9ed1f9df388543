"""Rule-based segments. The first matching rule gives the label; NULL inputs fall through
to the last label. Thresholds are parameters whose defaults are the standard bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions import first_match
from starlens.functions.util import as_col

# Product cost bands, in rule order.
COST_BANDS = ("Below 100", "100-500", "500-1000", "Above 1000")
# Customer spending segments, in rule order.
CUSTOMER_SEGMENTS = ("VIP", "Regular", "New")


def cost_band(cost) -> Column:
    """`Below 100`, `100-500` (inclusive), `500-1000` (above 500 up to 1000) or `Above 1000`
    (NULL cost included)."""
    c = as_col(cost)
    return first_match([(c < 100, COST_BANDS[0]), (c.between(100, 500), COST_BANDS[1]),
                        (c.between(500, 1000), COST_BANDS[2])], COST_BANDS[3])


def customer_segment(lifespan, sales, min_months: int = 12, vip_sales=5000) -> Column:
    """`VIP`: at least `min_months` of history and sales above `vip_sales`; `Regular`:
    that history with lower sales; `New`: shorter (or unknown) history."""
    life, s = as_col(lifespan), as_col(sales)
    return first_match([((life >= min_months) & (s > vip_sales), CUSTOMER_SEGMENTS[0]),
                        (life >= min_months, CUSTOMER_SEGMENTS[1])], CUSTOMER_SEGMENTS[2])


def segment(df: DataFrame, label: Column, name: str, count_col: str) -> DataFrame:
    """Label rows and count the non-NULL `count_col` values per label, largest first."""
    return (df.withColumn(name, label).groupBy(name)
              .agg(F.count(count_col).alias("__n"))
              .orderBy(F.col("__n").desc()))
