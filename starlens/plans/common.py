"""Shared pieces of the named analyses."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starlens.sources import Star, load_star

# Reporting date used when none is given, so that ages and recencies are reproducible.
REPORT_DATE = "2026-01-01"


def star(spark: SparkSession, folder: str) -> Star:
    return load_star(spark, folder)


# DuckDB fragments for the SQL statements of each analysis.
def months_sql(a: str, b: str) -> str:
    """Completed months from date a to date b."""
    return (f"CAST(trunc((((year({b})*12+month({b}))*32+day({b})) - "
            f"((year({a})*12+month({a}))*32+day({a}))) / 32) AS INTEGER)")


def years_sql(a: str, b: str) -> str:
    """Completed years from date a to date b."""
    return (f"CAST(trunc((((year({b})*12+month({b}))*32+day({b})) - "
            f"((year({a})*12+month({a}))*32+day({a}))) / 384) AS INTEGER)")


def round_ratio_sql(n: str, d: str, scale: int, places: int) -> str:
    """Exact n/d rounded half away from zero to `places`, where n is a decimal with
    `scale` places and d an integer; returns DOUBLE. Integer arithmetic avoids the binary
    rounding of DOUBLE division."""
    ni = f"CAST(round(({n}) * {10 ** scale}) AS HUGEINT)"
    shift = 10 ** places
    # |n|*shift / (d*10^scale), rounded half up, sign restored.
    num = f"(abs({ni}) * {shift})"
    den = f"(CAST({d} AS HUGEINT) * {10 ** scale})"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({ni}) * "
            f"((2 * {num} + {den}) // (2 * {den})) / {float(shift)} END)")


def percent_text_sql(part: str, whole: str) -> str:
    """part/whole*100 rounded half away from zero, as text with two decimals and '%'."""
    p = f"CAST(round(({part}) * 100) AS HUGEINT)"
    w = f"CAST(round(({whole}) * 100) AS HUGEINT)"
    r = f"((2 * abs({p}) * 10000 + abs({w})) // (2 * abs({w})))"
    sign = f"(CASE WHEN sign({p}) * sign({w}) < 0 THEN '-' ELSE '' END)"
    return (f"(CASE WHEN {whole} = 0 OR {whole} IS NULL THEN NULL ELSE "
            f"{sign} || CAST({r} // 100 AS VARCHAR) || '.' || lpad(CAST({r} % 100 AS VARCHAR), 2, '0') || '%' END)")
