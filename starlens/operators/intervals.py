"""Gaps between an entity's consecutive events, and exact quantiles of counted values.

Both work on counted rows instead of raw events. Events are first reduced to one row per
(entity, day) with the number of events that day, so an account holding a third of all
orders is still at most one row per calendar day when its window is sorted. Quantiles are
read from a histogram (value, count) whose size is bounded by the number of distinct
values, never by the number of events, so no task ever holds a whole group's values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_gaps(days: DataFrame, entity: Sequence[str], day: str, events: str,
             carry: Sequence[str] = ()) -> DataFrame:
    """Counted gaps, in days, between each event and the entity's previous event.

    `days` holds one row per (entity, day) with the number of events that day in
    `events`. Returns rows (entity, carry, gap, intervals): the first event of a day is
    `gap` days after the entity's previous event day; the other events of that day are 0
    days after one another. An entity with n events yields n - 1 intervals in total.
    `carry` columns must be constant per entity (a segment label, for example).
    """
    ordered = Window.partitionBy(*entity).orderBy(day)
    prev = F.lag(F.col(day)).over(ordered)
    with_prev = days.select(*entity, *carry, day, events, prev.alias("__prev"))
    pieces = F.array(
        F.struct(F.datediff(F.col(day), F.col("__prev")).alias("gap"),
                 F.when(F.col("__prev").isNotNull(), F.lit(1)).otherwise(F.lit(0))
                 .cast("long").alias("intervals")),
        F.struct(F.lit(0).alias("gap"), (F.col(events) - 1).cast("long").alias("intervals")))
    return (with_prev.select(*entity, *carry, F.explode(pieces).alias("__p"))
            .select(*entity, *carry, "__p.gap", "__p.intervals")
            .where(F.col("intervals") > 0))


def histogram_quantiles(hist: DataFrame, within: Sequence[str], value: str, count: str,
                        probs: Mapping[str, float]) -> DataFrame:
    """Exact nearest-rank quantiles from a histogram, one row per `within` group.

    `hist` holds (within, value, count) with one row per distinct value of a group. For
    each output column name -> p, the result is the smallest value v such that at least
    ceil(p * n) of the group's n counted items are <= v. p is taken as an exact fraction
    of its decimal text, so 0.9 means nine tenths.
    """
    group = Window.partitionBy(*within)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(*within, value, F.sum(count).over(running).alias("__cum"),
                      F.sum(count).over(group).alias("__n"))
    picks = []
    for name, p in probs.items():
        frac = Fraction(str(p))
        # ceil(n * num / den) in integer arithmetic
        rank = F.floor((F.col("__n") * frac.numerator + (frac.denominator - 1)) / frac.denominator)
        picks.append(F.min(F.when(F.col("__cum") >= F.greatest(rank, F.lit(1)), F.col(value))).alias(name))
    return cum.groupBy(*within).agg(*picks)
