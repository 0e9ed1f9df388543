"""Boundary cases of the shared expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starlens.functions import (completed_months, completed_years, first_match, month_label,
                                percent_text, round_half_up)

D = dt.date.fromisoformat


def test_completed_months_and_years(spark):
    cases = [("2023-01-31", "2023-02-28", 0, 0), ("2022-01-15", "2023-01-14", 11, 0),
             ("2022-01-15", "2023-01-15", 12, 1), ("2020-02-29", "2021-02-28", 11, 0),
             ("2020-02-29", "2021-03-01", 12, 1), ("2023-03-15", "2023-01-20", -1, 0),
             (None, "2023-01-20", None, None)]
    df = spark.createDataFrame([(D(a) if a else None, D(b), m, y) for a, b, m, y in cases],
                               "a date, b date, m int, y int")
    got = df.select(completed_months("a", "b").alias("gm"), completed_years("a", "b").alias("gy"),
                    "m", "y").collect()
    for r in got:
        assert (r.gm, r.gy) == (r.m, r.y)


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("-2.5"),), (Decimal("1.25"),)], "x decimal(10,2)")
    got = [r[0] for r in df.select(round_half_up("x", 0)).collect()]
    assert got == [Decimal("3"), Decimal("-3"), Decimal("1")]


def test_percent_text(spark):
    df = spark.createDataFrame([(Decimal("5.5"), Decimal("100")), (Decimal("1"), Decimal("0")),
                                (Decimal("2"), Decimal("3")), (Decimal("7"), Decimal("7")),
                                (Decimal("1"), None)], "p decimal(28,2), w decimal(38,2)")
    got = [r[0] for r in df.select(percent_text("p", "w")).collect()]
    assert got == ["5.50%", None, "66.67%", "100.00%", None]


def test_first_match_null_falls_through(spark):
    df = spark.createDataFrame([(5,), (50,), (None,)], "x int")
    label = first_match([(F.col("x") < 10, "small"), (F.col("x") < 100, "medium")], "other")
    assert [r[0] for r in df.select(label).collect()] == ["small", "medium", "other"]


def test_month_label_is_english_and_two_digit_year(spark):
    df = spark.createDataFrame([(D("2021-01-05"),), (D("2019-04-30"),)], "d date")
    assert [r[0] for r in df.select(month_label("d")).collect()] == ["21-January", "19-April"]


def test_percent_text_rounds_once(spark):
    from starlens.functions import percent_text
    rows = spark.sql("SELECT * FROM VALUES (1, 1234499.97BD, 10000000.00BD), (2, 1.00BD, 8.00BD), (3, -1.00BD, 8.00BD),"
                     " (4, 0.01BD, 0.00BD), (5, 1.00BD, 3.00BD), (6, CAST(NULL AS DECIMAL(18,2)), 1.00BD) AS t(i, a, b)")
    got = [r[0] for r in rows.orderBy("i").select(percent_text("a", "b")).collect()]
    assert got == ["12.34%", "12.50%", "-12.50%", None, "33.33%", None]


def test_share_ratio_has_full_precision(spark):
    from starlens.operators.trends import share
    rows = spark.sql("SELECT * FROM VALUES (1.00BD), (29999999.00BD) AS t(x)")
    got = [r.r for r in share(rows, "x", text_name=None, ratio_name="r").orderBy("x").collect()]
    assert got == [1 / 30000000, 29999999 / 30000000]
