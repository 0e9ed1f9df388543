"""Revenue concentration, ABC classes and monthly buyer flow against brute-force Python
over a small made-up star with unknown and NULL keys, NULL dates and amounts, repeated
lines, a product key held by two dimension rows and months without any buyer."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from starlens.plans import extended
from tests.fixtures import write_star

SALES_COLS = ["order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity"]
# (order, product, customer, date, amount, quantity); all made up for the test
LINES = [
    ("O1", 10, 1, "2024-01-05", "100.00", 1),
    ("O1", 11, 1, "2024-01-05", "50.00", 1),
    ("O2", 10, 1, "2024-02-10", "100.00", 1),
    ("O3", 12, 2, "2024-01-20", "300.00", 3),
    ("O3", 12, 2, "2024-01-20", "300.00", 3),  # repeated line
    ("O4", 13, 2, "2024-04-01", "20.00", 1),   # gap: no buyer in March
    ("O5", 10, 3, "2024-02-28", "700.00", 7),
    ("O6", 11, 3, "2024-04-15", None, 2),      # NULL amount
    ("O7", 99, 4, "2024-02-01", "80.00", 1),   # unknown product
    ("O8", 10, 88, "2024-02-02", "40.00", 1),  # unknown customer
    ("O9", 11, None, "2024-01-09", "60.00", 1),
    ("O10", 12, 5, None, "900.00", 9),         # undated
    ("O11", 13, 5, "2024-04-30", "10.00", 1),
    ("O12", 10, 6, "2024-01-31", "100.00", 1),
    ("O13", 10, 6, "2024-04-01", "100.00", 1),
    ("O14", 11, 4, "2024-04-02", "700.00", 7),
]
CUSTOMERS = [(k, f"C{k}") for k in range(1, 7)]
# product 12 is held by two rows that differ in name
PRODUCTS = [(10, "Ten", "A"), (11, "Eleven", "A"), (12, "Twelve", "B"), (12, "Twelve v2", "B"),
            (13, "Thirteen", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("flow"))
    return write_star(spark, path, LINES, CUSTOMERS, PRODUCTS, sales_cols=SALES_COLS,
                      customer_cols=["customer_key", "customer_number"],
                      product_cols=["product_key", "product_name", "category"])


def _date(s):
    return dt.date.fromisoformat(s) if s else None


def _month(d):
    return d.replace(day=1)


def _prev_month(m):
    return (m - dt.timedelta(days=1)).replace(day=1)


def _next_month(m):
    return (m + dt.timedelta(days=31)).replace(day=1)


def test_buyer_flow_matches_brute_force(spark, folder):
    pairs = {(c, _month(_date(d))) for _, _, c, d, _, _ in LINES if c is not None and d}
    active_months = {m for _, m in pairs}
    months = sorted(m for m in active_months | {_next_month(m) for m in active_months}
                    if m <= max(active_months))
    first = {}
    for c, m in pairs:
        first[c] = min(first.get(c, m), m)
    want = {}
    for m in months:
        active = {c for c, x in pairs if x == m}
        before = {c for c, x in pairs if x == _prev_month(m)}
        new = {c for c in active if first[c] == m}
        retained = active & before
        if active or before - active:
            want[m] = (len(active), len(new), len(retained), len(active - new - retained),
                       len(before - active))
    got = {r.order_month: (r.active_buyers, r.new_buyers, r.retained_buyers, r.reactivated_buyers,
                           r.lapsed_buyers) for r in extended.buyer_flow_by_month(spark, folder).collect()}
    assert got == want
    # March has no buyer but every February buyer lapses then; nothing follows April.
    assert got[dt.date(2024, 3, 1)][0] == 0 and got[dt.date(2024, 3, 1)][4] > 0
    assert max(got) == dt.date(2024, 4, 1)


def test_product_abc_classes_match_brute_force(spark, folder):
    dims = defaultdict(list)
    for key, name, cat in PRODUCTS:
        dims[key].append((key, name, cat))
    sums = {}
    for _, p, _, _, amount, _ in LINES:
        for group in dims.get(p, [(None, None, None)]):
            if amount is not None:
                sums[group] = sums.get(group, Decimal(0)) + Decimal(amount)
            else:
                sums.setdefault(group, None)
    weight = {g: (v if v is not None else Decimal(0)) for g, v in sums.items()}
    total = sum(weight.values())

    def order(g):
        return (-weight[g], g[0] is not None, g[0] or 0)

    got = {(r.product_key, r.product_name, r.category): r
           for r in extended.product_abc_classes(spark, folder).collect()}
    assert set(got) == set(sums)
    for g in sums:
        before = sum(weight[h] for h in sums if order(h) < order(g))
        r = got[g]
        assert r.total_sales == sums[g] and r.sales_before == before and r.overall_sales == total
        share = float(before) / float(total)
        assert r.abc_class == ("A" if share < 0.8 else "B" if share < 0.95 else "C")
        assert r.cumulative_share == pytest.approx(float(before + weight[g]) / float(total))


def test_revenue_concentration_matches_brute_force(spark, folder):
    known = {k for k, _ in CUSTOMERS}
    per = {}
    for _, _, c, _, amount, _ in LINES:
        if c in known:
            per[c] = per.get(c, Decimal(0)) + (Decimal(amount) if amount is not None else Decimal(0))
    n, total = len(per), sum(per.values())
    got = {r.top_percent: r for r in extended.customer_revenue_concentration(spark, folder).collect()}
    assert set(got) == {1, 5, 10, 20, 50}
    for p, r in got.items():
        top = [c for c, v in per.items() if sum(1 for w in per.values() if w > v) * 100 < p * n]
        revenue = sum((per[c] for c in top), Decimal(0))
        assert (r.buyers, r.total_buyers, r.total_sales, r.overall_sales) == (len(top), n, revenue, total)
        assert r.share_of_sales == pytest.approx(float(revenue) / float(total))


def test_entry_category_matches_brute_force(spark, folder):
    categories = {}
    for key, _, cat in PRODUCTS:
        if cat is not None:
            categories[key] = min(categories.get(key, cat), cat)
    first, lifetime = {}, {}
    for order, p, c, d, amount, _ in LINES:
        if c is None or not d:
            continue
        line = (_date(d), order, p)
        first[c] = min(first.get(c, line), line)
        if amount is not None:
            lifetime[c] = lifetime.get(c, Decimal(0)) + Decimal(amount)
    want = {}
    for c, (day, _, p) in first.items():
        group = (day.year, categories.get(p))
        n, total = want.get(group, (0, Decimal(0)))
        want[group] = (n + 1, total + lifetime.get(c, Decimal(0)))
    got = {(r.first_year, r.entry_category): (r.new_buyers, r.lifetime_sales)
           for r in extended.entry_category_by_year(spark, folder).collect()}
    assert got == want
