"""Orders that span categories and countries count once at each level of the roll-up."""

from __future__ import annotations

from starlens.plans import extended
from tests.fixtures import write_star


def test_shared_orders_count_once_at_each_level(spark, tmp_path):
    lines = [("A", 1, 1, 1, 1), ("A", 1, 2, 2, 1), ("A", 2, 1, 4, 1), ("A", 9, 9, 8, 1),
             ("B", 9, 1, 16, 1), ("B", 9, 1, 16, 1), (None, 1, 1, 32, 1)]
    write_star(spark, str(tmp_path), lines, [(1, "Peru"), (2, "Chad")], [(1, "Cycles"), (2, "Spares")],
               ["order_number", "product_key", "customer_key", "sales_amount", "quantity"],
               ["customer_key", "country"], ["product_key", "category"])
    df = extended.category_country_rollup(spark, str(tmp_path))
    assert {(r.level, r.category, r.country, int(r.total_sales), r.total_quantity, r.total_orders) for r in df.collect()} == {
        ("category_country", "Cycles", "Peru", 33, 2, 1), ("category_country", "Cycles", "Chad", 2, 1, 1),
        ("category_country", "Spares", "Peru", 4, 1, 1), ("category_country", None, None, 8, 1, 1),
        ("category_country", None, "Peru", 32, 2, 1), ("category", "Cycles", None, 35, 3, 1),
        ("category", "Spares", None, 4, 1, 1), ("category", None, None, 40, 3, 2), ("total", None, None, 79, 7, 2)}
    # Each line takes part once, however many levels there are.
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
    assert "count(distinct" not in df._jdf.queryExecution().analyzed().toString()
