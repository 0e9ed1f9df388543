"""Calendar arithmetic on DATE columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions.util import as_col


def _calendar_key(d: Column) -> Column:
    # Orders dates so that whole months differ by 32 and whole years by 384; the day of
    # month only breaks ties, which is what "completed" units need.
    return (F.year(d).cast("long") * 12 + F.month(d)) * 32 + F.dayofmonth(d)


def completed_months(start, end) -> Column:
    """Whole calendar months from `start` to `end`, truncated toward zero.

    31 January to 28 February is 0 months; 15 January to 15 February is 1. Negative when
    `end` is earlier. NULL if either date is NULL.
    """
    s, e = as_col(start), as_col(end)
    return ((_calendar_key(e) - _calendar_key(s)) / 32).cast("long").cast("int")


def completed_years(start, end) -> Column:
    """Whole years from `start` to `end`, truncated toward zero (an age when `start` is a birthdate)."""
    s, e = as_col(start), as_col(end)
    return ((_calendar_key(e) - _calendar_key(s)) / 384).cast("long").cast("int")


def month_start(d) -> Column:
    """First day of the calendar month of a date, as a DATE."""
    return F.trunc(as_col(d), "month")


def month_label(d) -> Column:
    """Two-digit year, a dash and the English month name, such as `21-January`."""
    return F.date_format(as_col(d), "yy-MMMM")
