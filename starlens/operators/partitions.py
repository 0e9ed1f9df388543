"""How many tasks share the rows of a table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def task_count(rows: DataFrame) -> int:
    """Number of partitions that gives each task about `ROWS_PER_TASK` of `rows`, and each core one.

    Grouping by a nearly unique key, such as the order number, holds about one entry a row in
    memory. With this many partitions a task needs the same memory however large the table is."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
