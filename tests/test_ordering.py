"""Exact positions against a brute-force count, with ties, a hot value and NULLs."""

from __future__ import annotations

import random

from starlens.operators.ordering import rows_before


def test_rows_before_matches_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 50) for _ in range(400)] + [7] * 300 + [None] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(5)
    for descending in (False, True):
        got = {r.id: (r.before, r.n) for r in rows_before(df, "v", descending, "before", "n").collect()}
        present = [v for v in values if v is not None]
        for i, v in enumerate(values):
            if v is None:
                assert i not in got
                continue
            want = sum(1 for x in present if (x > v if descending else x < v))
            assert got[i] == (want, len(present))


def test_weighted_rows_before_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 30), rnd.choice([None, 0, 1, 2, 5, 40])) for i in range(300)]
    rows += [(1000 + i, 12, 3) for i in range(200)]  # a hot value
    df = spark.createDataFrame(rows, "id int, v int, w int").repartition(4)
    got = {r.id: (r.before, r.total) for r in rows_before(df, "v", True, "before", "total", weight="w").collect()}
    total = sum(w or 0 for _, _, w in rows)
    for i, v, _ in rows:
        want = sum(w or 0 for _, x, w in rows if x > v)
        assert got[i] == (want, total)
