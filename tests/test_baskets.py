"""Baskets and returns on small tables made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter
from decimal import Decimal

from starlens.plans import baskets
from starlens.sources.schemas import RETURNS, SALES
from tests.fixtures import frame, write_star

SALE = ["order_number", "product_key", "quantity", "sales_amount", "order_date"]


def test_pairs_match_a_plain_count(spark, tmp_path):
    rng = random.Random(1)
    # Keys 1 and 2 are versions that share a name; key 99 is unknown; one name differs only in case.
    names = {1: "Bell", 2: "Bell", 3: "bell", 4: "Lamp", 5: "Pump", 6: "Ötzi Hat", 7: "Never Sold"}
    lines = [(f"O{o}", rng.choice([1, 2, 3, 4, 5, 6, 99]), 1, 5) for o in range(80) for _ in range(rng.randint(1, 6))]
    lines += [("big", k, 1, 5) for k in (1, 2, 3, 4, 5, 6)] + [("unknown only", 99, 1, 5), ("one", 4, 1, 5), ("one", 4, 1, 5)]
    write_star(spark, str(tmp_path), lines, [], list(names.items()), SALE[:4], None, ["product_key", "product_name"])
    orders = {}
    for order, key, *_ in lines:
        if key in names:
            orders.setdefault(order, set()).add(names[key])
    single = Counter(p for products in orders.values() for p in products)
    pairs = Counter(pair for products in orders.values() for pair in itertools.combinations(sorted(products), 2))
    found = baskets.products_bought_together(spark, str(tmp_path)).collect()
    assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b) for r in found} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    for r in found:
        assert abs(r.lift - r.orders_together * len(orders) / (r.orders_a * r.orders_b)) < 1e-9
        assert abs(r.support * len(orders) - r.orders_together) < 1e-9


def test_each_status_and_its_limits(spark, tmp_path):
    sales = [("A", 1, 2, "20.00", "2024-03-10"), ("A", 1, 1, "10.00", "2024-03-12"), ("A", 2, 1, "7.00", None),
             ("A", 1, 2, "20.00", "2024-03-10"),  # sent twice, counts once
             ("B", 1, 5, "50.00", "2024-04-01"), ("C", 1, 2, "20.00", "2024-04-01")]
    returns = [(1, "X", 1, "2024-05-01", 1, "1.00"), (2, "A", 3, "2024-05-01", 1, "1.00"),
               (3, "A", 1, "2024-03-10", 2, "30.00"), (4, "A", 1, "2024-03-09", 1, None),  # together all 3 units and 30.00
               (5, "B", 1, None, 3, "1.00"), (6, "B", 1, "2024-05-01", 3, "1.00"),  # entered twice: 6 of 5 units
               (7, "C", 1, "2024-05-01", 2, "20.01"), (8, "A", 2, "2020-01-01", 1, "7.00")]
    frame(spark, SALES, sales, SALE).write.parquet(os.path.join(str(tmp_path), "fact_sales.parquet"))
    for name in ("dim_customers", "dim_products"):
        spark.range(0).write.parquet(os.path.join(str(tmp_path), f"{name}.parquet"))
    frame(spark, RETURNS, returns).write.parquet(os.path.join(str(tmp_path), "fact_returns.parquet"))
    found = {r.return_key: (r.status, r.sold_quantity, r.sold_amount) for r in baskets.returns_reconciliation(spark, str(tmp_path)).collect()}
    sold = 3, Decimal("30.00")
    assert found == {1: ("Unknown order", None, None), 2: ("Wrong product", None, None), 3: ("Accepted", *sold), 4: ("Before order", *sold),
                     5: ("Too many units", 5, Decimal("50.00")), 6: ("Too many units", 5, Decimal("50.00")),
                     7: ("Too much refunded", 2, Decimal("20.00")), 8: ("Accepted", 1, Decimal("7.00"))}
    assert {r.return_key for r in spark.table("starlens.accepted_returns").collect()} == {3, 8}
    assert {r.return_key: r.status for r in spark.table("starlens.rejected_returns").collect()} == {
        k: v[0] for k, v in found.items() if v[0] != "Accepted"}
