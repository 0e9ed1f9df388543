"""Column expressions shared by the operators. All are built-in Spark expressions, so
they run inside whole-stage code generation with no Python in the data path."""

from starlens.functions.dates import completed_months, completed_years, month_label, month_start
from starlens.functions.numbers import exact_mean, percent_text, round_half_up
from starlens.functions.rules import first_match

__all__ = ["completed_months", "completed_years", "month_label", "month_start", "exact_mean",
           "percent_text", "round_half_up", "first_match"]
