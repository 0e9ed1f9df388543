"""Best and worst N, with a choice of how ties are ranked.

Ranks are computed with a window function filtered on a literal N. Spark plans such a
filter as a per-partition group limit before the exchange, so only N rows per input
partition (per group) ever reach the final ranking task, never the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_METHODS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def rank_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank",
           method: str = "row_number", within: Sequence[str] = ()) -> DataFrame:
    """Keep rows ranked 1..n by `order`, optionally within groups `within`.

    method: `row_number` (positions, `order` must break ties), `rank` (ties share a rank,
    gaps follow) or `dense_rank` (ties share a rank, no gaps).
    """
    w = Window.orderBy(*order)
    if within:
        w = Window.partitionBy(*within).orderBy(*order)
    ranked = df.withColumn(rank_col, _METHODS[method]().over(w))
    return ranked.where(F.col(rank_col) <= n)


def first_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows by `order` (a top-k plan: each partition keeps its own n rows)."""
    return df.orderBy(*order).limit(n)
