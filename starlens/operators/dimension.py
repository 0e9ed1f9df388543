"""Joining facts to a dimension, with the aggregation done below the join.

Breakdowns by a dimension attribute group on the dimension's columns: every fact whose
key has no dimension row lands in one NULL group, together with dimension rows whose
attribute is NULL. Aggregating the facts by key first and joining the much smaller
per-key result means the join never moves raw order lines, and a hot key (a counter
account holding a tenth of all lines) is a single row by the time it is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIM_KEY = "__dimension_key"


def attach(per_key: DataFrame, dim: DataFrame, key: str, columns: Sequence[str] = ()) -> DataFrame:
    """Left-join rows keyed by `key` to dimension attributes.

    The result's `key` column is the dimension-side key: NULL where the dimension has no
    row for the fact's key, so all unknown keys fall into one group when regrouped.
    Spark picks the join strategy from the dimension's measured size (broadcast while it
    is under the broadcast threshold, a shuffled join beyond it).
    """
    side = dim.select(F.col(key).alias(_DIM_KEY), *[F.col(c) for c in columns if c != key])
    joined = per_key.join(side, per_key[key] == side[_DIM_KEY], "left")
    return joined.drop(key).withColumnRenamed(_DIM_KEY, key)


def known_key(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Replace the fact's `key` with the dimension-side key (NULL when unknown), keeping
    every fact row. Use when the grouping must stay at fact grain."""
    return attach(facts, dim, key, ())
