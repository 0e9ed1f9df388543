"""Estimates stay within their stated error of the exact answer; clusters cover every buyer."""

from __future__ import annotations

import math

import duckdb
import pytest

from starlens.plans import extended
from tests.compare import duck


def test_approx_distinct_customers(spark, sf001, odd):
    for folder in (sf001, odd):
        est = extended.approx_ordering_customer_count(spark, folder).first().approx_customers
        exact = duck(folder).execute("SELECT count(DISTINCT customer_key) FROM fact_sales").fetchone()[0]
        assert abs(est - exact) <= 0.05 * exact


def test_approx_monthly_active(spark, sf001):
    got = {r.order_month: r.approx_customers for r in extended.approx_monthly_active_customers(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_key) FROM fact_sales "
        "WHERE order_date IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_price_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.category: (r.median_price, r.p90_price) for r in
           extended.approx_price_quantiles_by_category(spark, sf001).collect()}
    con = duck(sf001)
    groups = con.execute("""SELECT p.category, list(f.price ORDER BY f.price) FROM fact_sales f
        LEFT JOIN dim_products p ON f.product_key = p.product_key WHERE f.price IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {g[0] for g in groups}
    for cat, prices in groups:
        prices = [float(p) for p in prices]
        n = len(prices)
        slack = max(1, math.ceil(0.01 * n))
        for q, value in zip((0.5, 0.9), got[cat]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("k", [4])
def test_clusters_cover_every_buyer(spark, sf001, k):
    rows = extended.customer_clusters(spark, sf001, k=k).collect()
    exact = duck(sf001).execute("""SELECT count(DISTINCT f.customer_key) FROM fact_sales f
        JOIN dim_customers c ON f.customer_key = c.customer_key WHERE f.order_date IS NOT NULL""").fetchone()[0]
    assert len(rows) == exact and len({r.customer_key for r in rows}) == exact
    clusters = {r.cluster for r in rows}
    assert clusters == set(range(k))
    mean = {c: sum(float(r.monetary) for r in rows if r.cluster == c) / sum(1 for r in rows if r.cluster == c)
            for c in clusters}
    assert mean[0] == max(mean.values())


def test_clusters_recover_planted_groups(spark, tmp_path):
    """Three made-up groups of buyers with clearly different recency, frequency and
    spending: k-means with k=3 must put each group in a cluster of its own, and the
    big spenders in cluster 0."""
    import datetime as dt
    import random
    from decimal import Decimal

    import pyarrow as pa
    import pyarrow.parquet as pq

    from starlens.sources.schemas import TABLE_SCHEMAS

    rnd = random.Random(11)
    as_of = dt.date(2026, 1, 1)
    groups = {"big": (5, 20, 2000), "middle": (365, 5, 200), "lapsed": (1100, 1, 20)}
    lines, customers, planted = [], [], {}
    key = 0
    for name, (days_ago, orders, amount) in groups.items():
        for _ in range(30):
            key += 1
            planted[key] = name
            customers.append((key, f"CU{key}", "Made", "Up", "Nowhere", "n/a", dt.date(1980, 1, 1)))
            last = as_of - dt.timedelta(days=days_ago + rnd.randint(0, 3))
            for o in range(orders):
                day = last - dt.timedelta(days=7 * o)
                value = Decimal(amount + rnd.randint(0, amount // 10))
                lines.append((f"SO{key}-{o}", 1, key, day, value, 1, value,
                              dt.datetime.combine(day, dt.time(9))))

    def write(name, rows):
        schema = TABLE_SCHEMAS[name]
        arrow = pa.schema([(f.name, {"StringType()": pa.string(), "LongType()": pa.int64(),
                                     "DateType()": pa.date32(), "DecimalType(18,2)": pa.decimal128(18, 2),
                                     "TimestampNTZType()": pa.timestamp("us")}[str(f.dataType)])
                           for f in schema.fields])
        cols = list(zip(*rows)) if rows else [[] for _ in arrow]
        pq.write_table(pa.table([pa.array(c, type=t.type) for c, t in zip(cols, arrow)], schema=arrow),
                       str(tmp_path / f"{name}.parquet"))

    write("fact_sales", lines)
    write("dim_customers", customers)
    write("dim_products", [(1, 1, "P1", "Made-up product", "C1", "Cat", "Sub", "No", Decimal(1), "R",
                            dt.date(2020, 1, 1))])
    rows = extended.customer_clusters(spark, str(tmp_path), k=3).collect()
    assert len(rows) == len(planted)
    cluster_of = {}
    for r in rows:
        cluster_of.setdefault(planted[r.customer_key], set()).add(r.cluster)
    assert all(len(c) == 1 for c in cluster_of.values())
    assert len({next(iter(c)) for c in cluster_of.values()}) == 3
    assert cluster_of["big"] == {0}
