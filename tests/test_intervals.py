"""Gaps between consecutive events and histogram quantiles, checked against a brute-force
computation over small rows built here (same-day events, single-event entities, one
entity holding most events, NULL-free keys only as the operator expects)."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starlens.operators.intervals import day_gaps, histogram_quantiles


def _events():
    rng = random.Random(7)
    start = dt.date(2020, 1, 1)
    rows = []
    for _ in range(400):  # a hot entity with most events, many on the same days
        rows.append(("hot", start + dt.timedelta(days=rng.randrange(30))))
    for e in range(30):
        for _ in range(rng.randrange(1, 6)):
            rows.append((f"e{e}", start + dt.timedelta(days=rng.randrange(400))))
    rows.append(("single", start))           # one event: no interval
    rows += [("same_day", start)] * 3        # three events on one day: two 0-day intervals
    return rows


def _brute_gaps(rows):
    by = defaultdict(list)
    for e, d in rows:
        by[e].append(d)
    gaps = Counter()
    for days in by.values():
        days.sort()
        for a, b in zip(days, days[1:]):
            gaps[(b - a).days] += 1
    return gaps


def _nearest_rank(values, p):
    values = sorted(values)
    return values[max(math.ceil(p * len(values)), 1) - 1]


def test_day_gaps_match_brute_force(spark):
    rows = _events()
    events = spark.createDataFrame(rows, "entity string, day date")
    days = events.groupBy("entity", "day").agg(F.count(F.lit(1)).alias("n"))
    got = Counter()
    for r in day_gaps(days, ["entity"], "day", "n").groupBy("gap").agg(F.sum("intervals")).collect():
        got[r[0]] = r[1]
    assert got == _brute_gaps(rows)
    assert sum(got.values()) == len(rows) - len({e for e, _ in rows})


def test_histogram_quantiles_are_nearest_rank(spark):
    rng = random.Random(3)
    groups = {"a": [rng.randrange(50) for _ in range(101)], "b": [5], "c": [1, 2, 3, 4],
              "d": [0, 0, 0, 9]}
    hist = [(g, v, n) for g, vals in groups.items() for v, n in Counter(vals).items()]
    df = spark.createDataFrame(hist, "g string, v int, n long")
    probs = {"p10": 0.1, "median": 0.5, "p90": 0.9, "top": 1.0}
    got = {r.g: r for r in histogram_quantiles(df, ["g"], "v", "n", probs).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        for name, p in probs.items():
            assert got[g][name] == _nearest_rank(vals, p), (g, name)
