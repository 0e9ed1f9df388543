"""Exploration: distinct members, date spans, global measures and breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions import completed_months, completed_years
from starlens.functions.util import as_col


def members(df: DataFrame, cols: Sequence[str], sort: bool = False) -> DataFrame:
    """Distinct combinations of `cols` (NULL equals NULL), optionally sorted with NULLs first."""
    out = df.select(*cols).distinct()
    if sort:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return out


def date_range(df: DataFrame, col: str, first: str = "first_date", last: str = "last_date",
               months: str = "range_months") -> DataFrame:
    """Earliest and latest non-NULL date of a column and the completed months between them."""
    bounds = df.agg(F.min(col).alias(first), F.max(col).alias(last))
    return bounds.withColumn(months, completed_months(first, last))


def age_range(df: DataFrame, col: str, as_of) -> DataFrame:
    """Oldest and youngest birthdates and their ages in completed years at `as_of`."""
    as_of = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    bounds = df.agg(F.min(col).alias("oldest_birthdate"), F.max(col).alias("youngest_birthdate"))
    return bounds.select(
        "oldest_birthdate",
        completed_years("oldest_birthdate", as_of).alias("oldest_age"),
        "youngest_birthdate",
        completed_years("youngest_birthdate", as_of).alias("young_age"),
    )


def measures(df: DataFrame, **exprs: Column) -> DataFrame:
    """One row of global measures, computed in a single pass over `df`."""
    return df.agg(*[e.alias(name) for name, e in exprs.items()])


def as_rows(wide: DataFrame, labels: dict[str, str], value_type: str,
            name_col: str = "measure_name", value_col: str = "measure_value") -> DataFrame:
    """Turn a one-row frame of measures into (name, value) rows, in the order of `labels`.

    `labels` maps each column of `wide` to the name shown for it; all values are cast to
    `value_type` so the rows share one column type.
    """
    cast = wide.select(*[as_col(c).cast(value_type).alias(c) for c in labels])
    return cast.unpivot([], list(labels), name_col, value_col).select(
        F.coalesce(*[F.when(F.col(name_col) == c, F.lit(label)) for c, label in labels.items()])
        .alias(name_col),
        F.col(value_col),
    )


def magnitude(df: DataFrame, by: Sequence[str], descending: str | None = None, **aggs: Column) -> DataFrame:
    """Measures per group, optionally sorted by one measure, largest first."""
    out = df.groupBy(*by).agg(*[e.alias(n) for n, e in aggs.items()])
    if descending:
        out = out.orderBy(F.col(descending).desc())
    return out
