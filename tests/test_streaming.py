"""Streaming jobs: lines arrive as files, jobs stop and resume, and a batch replayed after a
failure is not counted twice. Final results equal the batch answer over all lines.
The order lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starlens.streaming import jobs
from tests.compare import assert_same, duck

ARROW_SALES = pa.schema([
    ("order_number", pa.string()), ("product_key", pa.int64()), ("customer_key", pa.int64()),
    ("order_date", pa.date32()), ("sales_amount", pa.decimal128(18, 2)), ("quantity", pa.int64()),
    ("price", pa.decimal128(18, 2)), ("load_ts", pa.timestamp("us")),
])
ARROW_CUSTOMERS = pa.schema([
    ("customer_key", pa.int64()), ("customer_number", pa.string()), ("first_name", pa.string()),
    ("last_name", pa.string()), ("country", pa.string()), ("gender", pa.string()), ("birthdate", pa.date32()),
])


def _lines(seed: int, n: int, start: dt.date):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        day = start + dt.timedelta(days=rnd.randint(0, 500))
        delay = rnd.choice([0, 1, 2, 45, 120]) if i % 7 == 0 else rnd.randint(0, 2)
        price = Decimal(rnd.randint(100, 99999)) / 100
        qty = rnd.randint(0, 3)
        out.append((f"SO{seed}{i // 2}", rnd.randint(1, 20), rnd.choice([1, 1, 1, 2, 3, 4, 5, 999]),
                    None if i % 11 == 0 else day, price * qty, qty, price,
                    dt.datetime.combine(day + dt.timedelta(days=delay), dt.time(8, i % 60))))
    return out


def _write(path: str, rows, schema):
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema), path)


@pytest.fixture()
def landing(tmp_path):
    folder = str(tmp_path)
    os.makedirs(os.path.join(folder, "fact_sales.parquet"))
    customers = [(k, f"CU{k}", f"Name{k}", "Made-up", "Nowhere", "n/a", dt.date(1980, 1, k)) for k in range(1, 6)]
    _write(os.path.join(folder, "dim_customers.parquet"), customers, ARROW_CUSTOMERS)
    return folder


def _deliver(folder: str, part: int, rows):
    path = os.path.join(folder, "fact_sales.parquet", f"part-{part:03d}.parquet")
    _write(path, rows, ARROW_SALES)
    t = 1_700_000_000 + part * 100  # file order follows delivery order
    os.utime(path, (t, t))


def _forget_last_commit(spark, job: str, folder: str):
    commits = os.path.join(jobs.stream_store(spark, job, folder), "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # As if the job died after writing its output but before committing the batch.
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


CASES = [
    ("stream_daily_sales", jobs.STREAM_DAILY_SALES_SQL),
    ("stream_daily_sales_cutoff", jobs.STREAM_DAILY_SALES_CUTOFF_SQL),
    ("stream_monthly_active_customers", jobs.STREAM_MONTHLY_ACTIVE_CUSTOMERS_SQL),
    ("stream_customer_report", jobs.STREAM_CUSTOMER_REPORT_SQL),
    ("stream_fact_ingest", jobs.STREAM_FACT_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_resumes_and_replays_exactly_once(spark, landing, job, sql):
    first = _lines(1, 80, dt.date(2023, 1, 1))
    _deliver(landing, 0, first[:40])
    _deliver(landing, 1, first[40:] + first[:10])  # ten lines sent twice
    run = getattr(jobs, job)
    assert_same(run(spark, landing, max_files_per_trigger=1), duck(landing), sql)

    _forget_last_commit(spark, job, landing)
    _deliver(landing, 2, _lines(2, 60, dt.date(2023, 3, 1)) + first[20:25])
    assert_same(run(spark, landing, max_files_per_trigger=1), duck(landing), sql)


def test_published_table_has_one_row_per_key(spark, landing):
    rows = _lines(4, 60, dt.date(2023, 1, 1))
    for part in range(3):
        _deliver(landing, part, rows[part * 20:part * 20 + 20])
        jobs.stream_daily_sales(spark, landing, max_files_per_trigger=1)
    _forget_last_commit(spark, "stream_daily_sales", landing)
    jobs.stream_daily_sales(spark, landing, max_files_per_trigger=1)
    published = spark.table("stream_daily_sales")
    days = {r[3] for r in rows if r[3]}
    assert published.count() == len(days) == published.select("order_date").distinct().count()
    # All rows come from the newest version alone, whatever the number of batches before.
    assert len({os.path.dirname(f) for f in published.inputFiles()}) == 1


def test_late_lines_are_diverted(spark, landing):
    rows = _lines(3, 70, dt.date(2023, 1, 1))
    _deliver(landing, 0, rows)
    jobs.stream_daily_sales_cutoff(spark, landing)
    late = jobs.late_lines(spark, landing).count()
    want = duck(landing).execute("SELECT count(*) FROM fact_sales WHERE order_date IS NOT NULL "
                                 "AND CAST(load_ts AS DATE) - order_date > 30").fetchone()[0]
    assert late == want > 0
