"""Customer dimension, sign-up cohorts and country comparison on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import statistics

from starlens.plans import customers
from starlens.sources.schemas import CUSTOMER_SIGNUPS, CUSTOMERS
from tests.fixtures import frame, write_star


def test_one_spelling_and_nothing_left_to_clean(spark):
    rows = [(1, "C1", " Ann\t", "\r\n", "Peru", "Female", "1990-01-01"), (2, "C2", "Bo", None, "peru ", "female", "2026-01-01"),
            (3, "C3", "Cy", "de  la Cruz ", "PERU", "N/A", "2026-01-02"), (4, "C4", "Di", "D", "peru", None, None),
            (5, "C5", "Ed", "E", "Perú", " n/a", None), (6, "C6", "Flo", "F", "ÉIRE", "FEMALE", None), (7, "C7", "Gus", "G", "Éire", "", None),
            (8, "C8", "Hal", "H", " ", "Male", None)]
    table = frame(spark, CUSTOMERS, rows)
    clean = customers.clean_customers(table, "2026-01-01")
    found = {r.customer_key: tuple(r)[2:] for r in clean.collect()}
    assert clean.columns == table.columns
    assert {k: v[0:2] for k, v in found.items()} == {1: ("Ann", None), 2: ("Bo", None), 3: ("Cy", "de  la Cruz"), 4: ("Di", "D"),
                                                     5: ("Ed", "E"), 6: ("Flo", "F"), 7: ("Gus", "G"), 8: ("Hal", "H")}
    # peru: two rows after trimming; Female, female and FEMALE tie, as do the two spellings of Éire.
    assert [found[k][2] for k in range(1, 9)] == ["peru", "peru", "peru", "peru", "Perú", "ÉIRE", "ÉIRE", "n/a"]
    assert [found[k][3] for k in range(1, 9)] == ["FEMALE", "FEMALE", "n/a", "n/a", "n/a", "FEMALE", "n/a", "Male"]
    assert [found[k][4] for k in (1, 2, 3)] == [dt.date(1990, 1, 1), dt.date(2026, 1, 1), None]
    assert sorted(customers.clean_customers(clean, "2026-01-01").collect()) == sorted(clean.collect())


def test_months_count_from_each_customers_own_day(spark, tmp_path):
    signups = [(1, "2024-01-31"), (2, "2024-01-05"), (3, "2024-01-09"), (4, "2024-03-01"), (5, None)]
    lines = [(1, "2024-01-30", 100), (1, "2024-02-29", 10), (1, "2024-03-31", 20),  # a guest order, then months 0 and 2
             (2, "2024-01-05", 1), (2, "2024-02-04", 2), (2, "2024-02-05", 4), (2, "2024-02-05", 4), (5, "2024-02-05", 7), (9, "2024-02-05", 7)]
    write_star(spark, str(tmp_path), [(f"O{i}", *r) for i, r in enumerate(lines)], [], [], ["order_number", "customer_key", "order_date", "sales_amount"])
    frame(spark, CUSTOMER_SIGNUPS, signups).write.parquet(os.path.join(str(tmp_path), "customer_signups.parquet"))
    rows = [(r.cohort_month.month, r.month_number, r.cohort_size, r.active_customers, r.first_buyers, float(r.total_sales), r.retention)
            for r in customers.signup_cohort_activity(spark, str(tmp_path)).collect()]
    assert sorted(rows) == [(1, 0, 3, 2, 2, 13.0, 2 / 3), (1, 1, 3, 1, 0, 8.0, 1 / 3), (1, 2, 3, 1, 0, 20.0, 1 / 3), (3, 0, 1, 0, 0, 0.0, 0.0)]


def test_difference_between_countries(spark, tmp_path):
    people = [(1, "Peru"), (2, "Peru"), (3, "Chad"), (4, None)]
    values = {1: [10, 12], 2: [11.5], 3: [30, 31, 29.5, 30.5], 4: [5], 99: [6]}  # customer 99 is unknown
    lines = [(f"O{key}-{i}", key, v / 2) for key, own in values.items() for i, v in enumerate(own) for _ in range(2)]
    write_star(spark, str(tmp_path), lines, people, [], ["order_number", "customer_key", "sales_amount"], ["customer_key", "country"])
    by_country = {"Peru": [10, 12, 11.5], "Chad": values[3], None: [5, 6]}
    found = {r.country: r for r in customers.country_order_value_test(spark, str(tmp_path)).collect()}
    assert set(found) == set(by_country)
    for country, own in by_country.items():
        others = [v for c, vs in by_country.items() if c != country for v in vs]
        difference = statistics.mean(own) - statistics.mean(others)
        t = difference / (statistics.variance(own) / len(own) + statistics.variance(others) / len(others)) ** .5
        row = found[country]
        assert (row.total_orders, row.is_significant) == (len(own), abs(t) > 1.96)
        assert abs(row.difference - difference) < 1e-9 and abs(row.t_value - t) < 1e-9


def test_no_test_without_spread_or_others(spark, tmp_path):
    lines = [("A", 1, "0.10"), ("B", 1, "0.10"), ("C", 2, "0.30"), ("D", 2, "0.30")]
    write_star(spark, str(tmp_path / "equal"), lines, [(1, "Peru"), (2, "Chad")], [], ["order_number", "customer_key", "sales_amount"], ["customer_key", "country"])
    assert {(r.t_value, r.is_significant) for r in customers.country_order_value_test(spark, str(tmp_path / "equal")).collect()} == {(None, False)}
    write_star(spark, str(tmp_path / "alone"), lines, [(1, "Peru"), (2, "Peru")], [], ["order_number", "customer_key", "sales_amount"], ["customer_key", "country"])
    (row,) = customers.country_order_value_test(spark, str(tmp_path / "alone")).collect()
    assert (row.total_orders, row.other_avg_order_value, row.difference, row.t_value) == (4, None, None, None)
