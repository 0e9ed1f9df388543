"""Exact positions in a global order without moving all rows through one task.

`value_positions` counts, for every distinct value, the rows whose value comes strictly
earlier in the order (ties share a count); `rows_before` attaches those counts to every
row. Only the distinct values are sorted: they are range-partitioned
across the cluster, each range partition computes local running counts, and a table with
one row per range partition supplies each partition's offset. A value held by a third of
all rows is a single histogram row, so hot values do not skew the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import pin


def value_positions(df: DataFrame, col: str, descending: bool = False, name: str = "rows_before",
                    total: str = "rows_total", weight: str | None = None) -> DataFrame:
    """One row per distinct non-NULL `col` value of `df`: `name` = rows of `df` whose value
    comes strictly earlier in the order, and `total` = rows of `df` with a value.

    With `weight`, rows are not counted but their `weight` is summed (NULL weighs 0), so
    `name` becomes a running total of that column up to, not including, the value."""
    key = F.col(col).desc() if descending else F.col(col).asc()
    size = F.lit(1) if weight is None else F.coalesce(F.col(weight), F.lit(0))
    hist = (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.sum(size).alias("__cnt")))
    # Range partitions are chosen by sampling; checkpointing pins one assignment so that
    # the local counts and the partition offsets below see the same partitions.
    ranged = pin(hist.repartitionByRange(key).withColumn("__part", F.spark_partition_id()))
    earlier = Window.partitionBy("__part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)))
    parts = ranged.groupBy("__part").agg(F.sum("__cnt").alias("__pc"))
    prior = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "__part",
        F.coalesce(F.sum("__pc").over(prior), F.lit(0)).alias("__off"),
        F.sum("__pc").over(Window.partitionBy()).alias(total))
    # One row per range partition, so its size is bounded by the partition count.
    return local.join(F.broadcast(offsets), "__part").select(
        col, (F.col("__off") + F.col("__local")).alias(name), total)


def rows_before(df: DataFrame, col: str, descending: bool = False, name: str = "rows_before",
                total: str = "rows_total", weight: str | None = None) -> DataFrame:
    """Add `name` = rows of `df` strictly before this row's `col` value in the order, and
    `total` = rows of `df` (or the sums of `weight`, see `value_positions`). Rows with a
    NULL `col` are dropped."""
    return df.join(value_positions(df, col, descending, name, total, weight), col)
