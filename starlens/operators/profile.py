"""Data profiling: row counts per table and type and NULL count per column.

Each table is read once: a single aggregate computes the row count or every column's
NULL count, and the wide row is unpivoted into one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: `table_name`, `row_count` (duplicates counted, 0 if empty)."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count"))
          .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def profile_columns(tables: dict[str, DataFrame], with_table: bool = True) -> DataFrame:
    """One row per column: `table_name`, `column_name`, `data_type`, `null_count`.

    `data_type` is Spark's lower-case type name (`string`, `bigint`, `decimal(18,2)`, ...).
    Empty strings are values, not NULLs.
    """
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
        rows = counts.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"c{i}").alias("null_count"))
            for i, f in enumerate(fields)
        ])).alias("c")).select("c.*")
        if with_table:
            rows = rows.select(F.lit(name).alias("table_name"), "*")
        frames.append(rows)
    return _union(frames)


def summarize_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: `table_count` and `total_rows` over the given tables."""
    return profile_tables(tables).agg(
        F.count(F.lit(1)).alias("table_count"), F.sum("row_count").cast("bigint").alias("total_rows"))
