"""A hand-worked star with every edge the reports must handle: undated lines, unknown
customer and product keys, NULL names and birthdates, zero quantities and sales, and
buyers with a zero lifespan. Names and figures are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from starlens.plans import advanced, exploration

D = dt.date.fromisoformat
AS_OF = "2024-01-15"

CUSTOMERS = [
    (1, "C1", "Ada", "North", "Norway", "Female", "2004-01-16"),
    (2, "C2", "Bo", "East", "Norway", "Male", "2004-01-15"),
    (3, "C3", "Cy", None, "Peru", "n/a", "1988-02-29"),
    (4, "C4", "Di", "West", "Peru", "Female", "1974-01-16"),
    (5, "C5", "Ed", "South", None, "Male", None),
    (6, "C6", "Fay", "Idle", "Kenya", "Female", "1960-06-01"),
]
PRODUCTS = [(1, "Bell", "Gear", "Small", 99), (2, "Rack", "Gear", "Large", 100),
            (3, "Frame", "Parts", "Large", 500), (4, "Motor", "Parts", "Large", 1000),
            (5, "Strap", None, None, None), (6, "Tandem", "Cycles", "Large", 1001)]
SALES = [
    ("N1", 4, 1, "2021-01-15", 50000, 2, 25000), ("N2", 4, 1, "2023-01-15", 1, 1, 1),
    ("N2", 3, 1, "2023-01-15", 5000, 1, 5000), ("N3", 3, 2, "2022-01-15", 2500, 1, 2500),
    ("N4", 3, 2, "2023-01-15", 2500, 1, 2500), ("N5", 1, 2, None, 10, 1, 10),
    ("N6", 2, 3, "2022-01-15", 3000, 1, 3000), ("N7", 2, 3, "2023-01-14", 3000, 1, 3000),
    ("N8", 1, 4, "2023-01-31", 30, 3, 10), ("N9", 1, 4, "2023-02-28", 10, 0, 10),
    ("N10", 5, 5, "2023-06-01", 0, 1, 0), ("N11", 98, 98, "2023-07-01", 7, 1, 7),
    ("N12", 99, 99, "2023-09-01", 8, 1, 8),
]


@pytest.fixture(scope="module")
def star_folder(spark, tmp_path_factory):
    from tests.fixtures import write_star
    folder = str(tmp_path_factory.mktemp("hand_star"))
    sales = [r + ((r[3] or "2023-12-01") + "T10:00:00",) for r in SALES]
    return write_star(
        spark, folder, sales, CUSTOMERS, PRODUCTS,
        sales_cols=["order_number", "product_key", "customer_key", "order_date", "sales_amount",
                    "quantity", "price", "load_ts"],
        customer_cols=["customer_key", "customer_number", "first_name", "last_name", "country",
                       "gender", "birthdate"],
        product_cols=["product_key", "product_name", "category", "subcategory", "cost"])


def _by_key(rows, key):
    return {r[key]: r for r in rows}


def _close(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)


def test_customer_report(spark, star_folder):
    rows = _by_key(advanced.report_customers(spark, star_folder, AS_OF).collect(), "customer_key")
    expected = [
        (1, "C1", "Ada North", 19, "Under 20", "VIP", 12, 2, 55001, 4, "2023-01-15", 24, 27500.5, 2291.71),
        (2, "C2", "Bo East", 20, "20-29", "Regular", 12, 2, 5000, 2, "2023-01-15", 12, 2500, 416.67),
        (3, "C3", None, 35, "30-39", "New", 12, 2, 6000, 2, "2023-01-14", 11, 3000, 545.45),
        (4, "C4", "Di West", 49, "40-49", "New", 10, 2, 40, 3, "2023-02-28", 0, 20, None),
        (5, "C5", "Ed South", None, "50 and above", "New", 7, 1, 0, 1, "2023-06-01", 0, 0, 0),
        (None, None, None, None, "50 and above", "New", 4, 2, 15, 2, "2023-09-01", 2, 7.5, 7.5),
    ]
    assert set(rows) == {e[0] for e in expected}  # customer 6 never bought
    for e in expected:
        r = rows[e[0]]
        assert tuple(r[:8]) == e[:8]
        assert r.total_sales == Decimal(e[8]) and r.total_quantity == e[9]
        assert r.last_order_date == D(e[10]) and r.lifespan == e[11]
        assert _close(r.avg_order_value, e[12]) and _close(r.avg_monthly_spend, e[13])
    assert spark.table("report_customers").count() == 6


def test_product_report(spark, star_folder):
    rows = _by_key(advanced.report_products(spark, star_folder, AS_OF).collect(), "product_key")
    expected = [
        (1, "Bell", "Gear", "Small", 99, "2023-02-28", 10, "Low-Performer", 0, 2, 40, 3, 1, 10, 20, 0),
        (2, "Rack", "Gear", "Large", 100, "2023-01-14", 12, "Low-Performer", 11, 2, 6000, 2, 1, 3000, 3000, 545.4545),
        (3, "Frame", "Parts", "Large", 500, "2023-01-15", 12, "Mid-Range", 12, 3, 10000, 3, 2, 3333.3, 3333.3333, 833.3333),
        (4, "Motor", "Parts", "Large", 1000, "2023-01-15", 12, "High-performer", 24, 2, 50001, 3, 1, 12500.5, 25000.5, 2083.375),
        (5, "Strap", None, None, None, "2023-06-01", 7, "Low-Performer", 0, 1, 0, 1, 1, 0, 0, 0),
        (None, None, None, None, None, "2023-09-01", 4, "Low-Performer", 2, 2, 15, 2, 2, 7.5, 7.5, 7.5),
    ]
    assert set(rows) == {e[0] for e in expected}
    for e in expected:
        r = rows[e[0]]
        assert tuple(r[:4]) == e[:4]
        assert (r.cost is None and e[4] is None) or r.cost == Decimal(e[4])
        assert r.last_sale_date == D(e[5])
        assert tuple(r[6:13]) == (e[6], e[7], e[8], e[9], Decimal(e[10]), e[11], e[12])
        assert _close(r.avg_selling_price, e[13]) and _close(r.avg_order_revenue, e[14])
        assert _close(r.avg_monthly_revenue, e[15])


def test_measures_and_breakdowns(spark, star_folder):
    r = exploration.order_date_range(spark, star_folder).first()
    assert (r.first_order_date, r.last_order_date, r.order_range_months) == (D("2021-01-15"), D("2023-09-01"), 31)
    metrics = {m.measure_name: m.measure_value for m in exploration.key_metrics(spark, star_folder).collect()}
    assert metrics == {"Total Sales": Decimal("66066.00"), "Total Quantity": Decimal("15.00"),
                       "Avg Price": Decimal("3157.38"), "Total Nm. Orders": Decimal("12.00"),
                       "Total Nm.Products": Decimal("6.00"), "Total Nm.customers": Decimal("7.00")}
    share = [(r.category, r.total_sales, r.percentage_of_total)
             for r in advanced.category_share(spark, star_folder).collect()]
    assert share == [("Parts", Decimal("60001.00"), "90.82%"), ("Gear", Decimal("6050.00"), "9.16%"),
                     (None, Decimal("15.00"), "0.02%")]
    fewest = [(r.customer_key, r.total_orders) for r in exploration.fewest_order_customers(spark, star_folder).collect()]
    assert fewest == [(5, 1), (None, 2), (1, 2)]


def test_running_totals_restart_or_accumulate(spark, star_folder):
    per_year = [r.running_total_sales for r in advanced.yearly_cumulative(spark, star_folder).collect()]
    assert per_year == [Decimal("50000.00"), Decimal("5500.00"), Decimal("10556.00")]
    running = [r.running_total_sales for r in advanced.yearly_running_total(spark, star_folder).collect()]
    assert running == [Decimal("50000.00"), Decimal("55500.00"), Decimal("66056.00")]
    new = [(r.create_year, r.total_customers) for r in advanced.new_customers_by_year(spark, star_folder).collect()]
    assert new == [(2021, 1), (2022, 2), (2023, 4)]


def test_year_over_year_labels(spark, star_folder):
    rows = {(r.order_year, r.product_name): r for r in advanced.product_yoy(spark, star_folder).collect()}
    motor = rows[(2023, "Motor")]
    assert motor.py_sales == Decimal("50000.00") and motor.py_change == "Decrease"
    for year in (2022, 2023):
        rack = rows[(year, "Rack")]
        assert rack.avg_change == "Avg" and rack.py_change == "No change"


def test_segments(spark, star_folder):
    bands = {r.cost_range: r.total_products for r in advanced.product_cost_segments(spark, star_folder).collect()}
    assert bands == {"Below 100": 1, "100-500": 2, "500-1000": 1, "Above 1000": 2}
    segs = {r.customer_segment: r.total_customers for r in advanced.customer_segments(spark, star_folder).collect()}
    assert segs == {"VIP": 2, "New": 3}
