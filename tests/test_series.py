"""Forecasts, seasons and unusual days on sales made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from starlens.plans import series
from tests.fixtures import write_star

LINE = ["order_number", "product_key", "order_date", "sales_amount"]


def shop(spark, folder, lines):
    products = [(1, "Lamp", "Gear"), (2, "Bike", "Cycles"), (3, "Thing", None)]
    rows = [("O", key, day, str(amount)) for key, day, amount in lines]
    return write_star(spark, str(folder), rows, [], products, LINE, None, ["product_key", "product_name", "category"])


def trend(year, month):
    """Sales that grow by 10 a month and double in December."""
    return (1000 + 10 * (12 * (year - 2020) + month)) * (2 if month == 12 else 1)


def test_forecast_follows_trend_and_season_and_ignores_later_rows(spark, tmp_path):
    past = [(1, f"{y}-{m:02}-15", trend(y, m)) for y in range(2020, 2025) for m in range(1, 13)]
    past += [(2, "2024-11-03", 60), (3, "2021-05-05", 12)]  # little history, and long without sales
    later = [(1, "2025-02-02", 5), (2, "2025-01-31", 7), (2, "2026-01-01", 9)]
    known = {(r.category, r.forecast_month): r for r in series.monthly_sales_forecast(spark, shop(spark, tmp_path / "a", past + later)).collect()}
    months = [dt.date(2025, m, 1) for m in range(1, 13)]
    assert set(known) == {(c, m) for c in ("Gear", "Cycles", None) for m in months}
    for m in months:
        assert abs(known["Gear", m].forecast_sales / trend(2025, m.month) - 1) < .25
        assert known["Cycles", m].forecast_sales == 30  # the mean of November and December
        assert 0 <= known[None, m].forecast_sales < 12
    assert known["Gear", months[11]].forecast_sales > 1.5 * known["Gear", months[10]].forecast_sales
    assert known["Cycles", months[0]].actual_sales == 7 and known["Gear", months[0]].actual_sales is None
    other = series.monthly_sales_forecast(spark, shop(spark, tmp_path / "b", past + [(1, "2025-06-01", 10**6), (2, "2025-01-01", 1)]))
    assert {(r.category, r.forecast_month): r.forecast_sales for r in other.collect()} == {k: r.forecast_sales for k, r in known.items()}


def test_seasonal_index_counts_whole_years_and_empty_months(spark, tmp_path):
    # 2021 starts in February, so only 2022 and 2023 count; 2024 ends in November.
    lines = [(1, "2021-02-01", 999), (1, "2022-01-10", 30), (1, "2023-01-20", 10), (1, "2023-07-01", 20), (2, "2022-03-03", 5),
             (2, "2022-04-03", -5), (3, "2024-11-30", 50)]
    rows = {(r.category, r.month_of_year): r for r in series.sales_seasonality(spark, shop(spark, tmp_path, lines)).collect()}
    assert set(rows) == {(c, m) for c in ("Gear", "Cycles") for m in range(1, 13)}
    assert [rows["Gear", m].avg_monthly_sales for m in (1, 2, 7)] == [20, 0, 10]
    assert [rows["Gear", m].seasonal_index for m in (1, 2, 7)] == [8, 0, 4]
    assert {rows["Cycles", m].seasonal_index for m in range(1, 13)} == {None}
    few = shop(spark, tmp_path / "few", [(1, "2022-01-10", 30), (1, "2022-11-10", 30)])
    assert series.sales_seasonality(spark, few).collect() == []


def test_unusual_days(spark, tmp_path):
    start = dt.date(2024, 1, 1)
    sales = {i: 100 + i % 2 for i in range(28)} | {29: 100, 30: 400}  # nothing on day 28
    lines = [(1, str(start + dt.timedelta(i)), v) for i, v in sales.items()]
    rows = series.daily_sales_anomalies(spark, shop(spark, tmp_path, lines)).orderBy("order_date").collect()
    assert len(rows) == 31 and all(r.baseline_sales is None and not r.is_anomaly for r in rows[:28])
    gap = rows[28]
    assert (gap.total_sales, gap.baseline_sales, gap.is_anomaly) == (Decimal(0), 100.5, True)
    assert math.isclose(gap.baseline_stddev, .5) and math.isclose(gap.deviation, -201)
    assert not rows[29].is_anomaly and rows[30].is_anomaly


@pytest.mark.parametrize("last", [5, 9])
def test_equal_days_have_no_deviation(spark, tmp_path, last):
    lines = [(1, str(dt.date(2024, 1, 1) + dt.timedelta(i)), "0.10") for i in range(28)] + [(1, "2024-01-29", last)]
    row = series.daily_sales_anomalies(spark, shop(spark, tmp_path, lines)).orderBy("order_date").collect()[-1]
    assert row.deviation is None and not row.is_anomaly and math.isclose(row.baseline_sales, .1)
