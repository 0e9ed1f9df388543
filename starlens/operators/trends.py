"""Time trends, running totals, period comparisons and part-to-whole shares.

All window operators here run on already aggregated rows (one per period, or per period
and entity), so a window's partition holds at most one row per calendar period. Windows
without a partition key (running totals over all months) are bounded by the calendar,
not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import first_match, percent_text
from starlens.functions.util import as_col

GRAINS = ("day", "month", "year")

# Labels for comparisons with an entity's own mean and with its previous period.
ABOVE_AVG, BELOW_AVG, AT_AVG = "Above avg", "Below avg", "Avg"
INCREASE, DECREASE, NO_CHANGE = "Increase", "Decrease", "No change"


def period(date_col, grain: str) -> Column:
    """The period a date falls in: the date itself, its month's first day, or its year."""
    d = as_col(date_col)
    if grain == "day":
        return d
    if grain == "month":
        return F.trunc(d, "month")
    if grain == "year":
        return F.year(d)
    raise ValueError(f"grain must be one of {GRAINS}")


def trend(df: DataFrame, date_col: str, grain: str, by: Sequence = (), sort: bool = True,
          period_name: str | None = None, **aggs: Column) -> DataFrame:
    """Measures per period (and optional extra grouping columns), in period order."""
    name = period_name or {"day": date_col, "month": "order_month", "year": "order_year"}[grain]
    out = df.groupBy(period(date_col, grain).alias(name), *by).agg(
        *[e.alias(n) for n, e in aggs.items()])
    return out.orderBy(name, *by) if sort else out


def cumulative(df: DataFrame, order: str, sums: dict[str, str] = None, avgs: dict[str, str] = None,
               reset_by: Sequence[str] = (), trailing: int | None = None) -> DataFrame:
    """Running sums and running means over rows ordered by `order`.

    sums/avgs map an output column to its input column. `reset_by` restarts the window
    for every value of those columns; `trailing=k` limits the frame to the k previous
    values of `order` (a range frame, so absent periods are simply absent) plus the
    current one. Means skip NULLs.
    """
    w = Window.orderBy(order)
    if reset_by:
        w = Window.partitionBy(*reset_by).orderBy(order)
    frame = (w.rangeBetween(-trailing, Window.currentRow) if trailing is not None
             else w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = df
    for name, src in (sums or {}).items():
        out = out.withColumn(name, F.sum(src).over(frame))
    for name, src in (avgs or {}).items():
        out = out.withColumn(name, F.avg(src).over(frame))
    return out


def compare_periods(df: DataFrame, entity: Sequence[str], order: str, metric: str,
                    prev: str = "py") -> DataFrame:
    """Compare each period's `metric` with the entity's own mean and its previous period.

    Adds `avg_sales`, `diff_avg`, `avg_change`, `<prev>_sales`, `diff_<prev>` and
    `<prev>_change`. The previous period is the latest earlier row of the same entity, so
    periods without sales are skipped; the first period has no previous value and is
    labelled `No change`. The mean-comparison label is decided exactly in decimal
    (value * n against the entity's total), not from the floating-point mean.
    """
    whole = Window.partitionBy(*entity)
    ordered = Window.partitionBy(*entity).orderBy(order)
    v = F.col(metric)
    total, n = F.sum(v).over(whole), F.count(v).over(whole)
    prev_sales, diff_prev = f"{prev}_sales", f"diff_{prev}"
    out = df.select(
        *df.columns,
        F.try_divide(total.cast("double"), n).alias("avg_sales"),
        (v * n - total).alias("__gap"),
        F.lag(v).over(ordered).alias(prev_sales),
    )
    gap, diff = F.col("__gap"), v - F.col(prev_sales)
    return out.select(
        *df.columns, "avg_sales",
        (v.cast("double") - F.col("avg_sales")).alias("diff_avg"),
        first_match([(gap > 0, ABOVE_AVG), (gap < 0, BELOW_AVG)], AT_AVG).alias("avg_change"),
        prev_sales,
        diff.alias(diff_prev),
        first_match([(diff > 0, INCREASE), (diff < 0, DECREASE)], NO_CHANGE).alias(f"{prev}_change"),
    )


def share(df: DataFrame, metric: str, within: Sequence[str] = (), total_name: str = "overall_sales",
          text_name: str | None = "percentage_of_total", ratio_name: str | None = None) -> DataFrame:
    """Each row's share of the total of `metric` over all rows, or over rows with equal
    `within` values. Adds the total, a percentage text (`5.50%`) and/or a ratio (double);
    both are NULL when the total is 0 or NULL.

    Meant for aggregated rows (one per group), so the total's window is small.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    out = df.withColumn(total_name, F.sum(metric).over(w))
    if text_name:
        out = out.withColumn(text_name, percent_text(metric, total_name))
    if ratio_name:
        out = out.withColumn(ratio_name, F.try_divide(F.col(metric).cast("double"), F.col(total_name).cast("double")))
    return out
