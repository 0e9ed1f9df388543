"""Exact money arithmetic: decimal means, half-away-from-zero rounding and percentage text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions.util import as_col


def exact_mean(c) -> Column:
    """Aggregate: mean of the non-NULL values of a decimal column, as a decimal with 12
    or more places.

    `avg` on a decimal rounds to 6 places; dividing the exact decimal sum by the count
    keeps enough places that rounding the mean afterwards is exact in practice.
    """
    c = as_col(c)
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))


def round_half_up(c, places: int = 0) -> Column:
    """Round half away from zero (2.5 -> 3, -2.5 -> -3). Decimal input stays decimal."""
    return F.round(as_col(c), places)


def percent_text(part, whole) -> Column:
    """part / whole as a percentage text with exactly two decimals, such as `5.50%`.

    NULL when `whole` is 0 or NULL. Rounded once, half away from zero, by whole-number
    division of the amounts in cents.
    """
    a, b = ((as_col(c).cast("decimal(30,2)") * 100).cast("decimal(30,0)") for c in (part, whole))
    size = F.call_function("div", F.abs(a) * 20000 + F.abs(b), F.abs(b) * 2)
    hundredths = F.when(b != 0, size * (F.signum(a) * F.signum(b)).cast("long"))
    text = (hundredths.cast("decimal(20,0)") / 100).cast("decimal(22,2)").cast("string")
    return F.concat(text, F.lit("%"))
