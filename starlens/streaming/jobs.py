"""Streaming jobs over arriving order lines.

Each job function processes everything that has arrived (`availableNow`), stops, and
returns the stored result. Called again later it resumes from its checkpoint and only
processes lines that arrived since. On a cluster the same query can run continuously
with a processing-time trigger instead.

Aggregates that must be exact over all history (daily totals, distinct buyers, lifetime
reports) keep running values in Spark's checkpointed state store and log the keys each
micro-batch changed into a `KeyedTable`, published under the name of the job.

A run takes at most `FILES_PER_BATCH` files into one micro-batch, so that a first run over
a long backlog is many batches of a bounded size.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType)

from starlens.functions import completed_months, month_start
from starlens.operators.dimension import attach
from starlens.operators.segments import customer_segment
from starlens.session import pin, source_dir
from starlens.sources import read_table
from starlens.sources.schemas import SALES
from starlens.streaming.sinks import KeyedTable, same_keys

TOTAL = DecimalType(28, 2)
SALES_COLUMNS = [f.name for f in SALES.fields]
FILES_PER_BATCH = 1000


def order_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The order-line table of `folder` as a stream, oldest files first.

    The path is given as a glob (a one-character class), which the file stream source
    accepts both for a table stored as one file and for a folder of files.
    """
    reader = (spark.readStream.schema(SALES).option("latestFirst", "false")
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    return reader.parquet(os.path.join(folder, "[f]act_sales.parquet"))


def stream_store(spark: SparkSession, job: str, folder: str) -> str:
    """Where a job keeps its checkpoint and tables for the source in `folder`."""
    return source_dir(spark, job, folder)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---- ingest with exact de-duplication --------------------------------------------------

INGESTED = StructType(list(SALES.fields) + [StructField("load_month", DateType())])


def ingest_lines(spark: SparkSession, lines: DataFrame, table: str, checkpoint: str) -> None:
    """Append arriving lines to the Parquet table at `table`, dropping exact repeats of
    lines already stored (all columns equal, NULLs equal).

    Repeats share `load_ts`, so the table is partitioned by its calendar month and each
    batch is compared only with the stored partitions of the load months it contains: these
    few dates are collected first, so that Spark reads no other partition. Each batch
    writes about one file per load month it touches; the rebalance lets adaptive execution
    split a month that holds a large share of the batch over several writers. A replayed batch finds its own
    lines already stored and appends nothing, so repeats are dropped across restarts too.
    """
    spark.createDataFrame([], INGESTED).write.mode("append").partitionBy("load_month").parquet(table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = pin(batch.dropDuplicates().withColumn("load_month", F.trunc(F.to_date("load_ts"), "month")))
        stored = spark.read.schema(INGESTED).parquet(table)
        months = [r.load_month for r in fresh.select("load_month").distinct().collect()]
        known = F.col("load_month").isin([m for m in months if m])
        touched = stored.where(known | F.col("load_month").isNull() if None in months else known)
        new = same_keys(fresh, touched, SALES_COLUMNS, "left_anti")
        (new.select(*[f.name for f in INGESTED.fields]).hint("rebalance", "load_month")
            .write.mode("append").partitionBy("load_month").parquet(table))

    _run(lines.writeStream.foreachBatch(write_batch), checkpoint)


def stream_fact_ingest(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Order lines appended to a warehouse table as they arrive, exact repeats dropped."""
    store = stream_store(spark, "stream_fact_ingest", folder)
    table = os.path.join(store, "fact_sales")
    ingest_lines(spark, order_lines(spark, folder, max_files_per_trigger), table,
                 os.path.join(store, "checkpoint"))
    return spark.read.schema(INGESTED).parquet(table).select(*SALES_COLUMNS)


# ---- daily totals ----------------------------------------------------------------------

DAILY = StructType([StructField("order_date", DateType()), StructField("total_sales", TOTAL),
                    StructField("total_lines", LongType())])


def _daily_totals(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.sum("sales_amount").alias("total_sales"), F.count(F.lit(1)).alias("total_lines")))


def keep_daily_sales(spark: SparkSession, lines: DataFrame, store: str) -> KeyedTable:
    """Maintain revenue and line count per order day; late lines update their day."""
    table = KeyedTable(spark, os.path.join(store, "daily_sales"), DAILY, ["order_date"])
    _run(_daily_totals(lines).writeStream.outputMode("update")
         .foreachBatch(lambda rows, batch_id: table.upsert(rows, batch_id)),
         os.path.join(store, "checkpoint"))
    return table


def stream_daily_sales(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Daily revenue and line counts kept current as lines arrive, late lines included."""
    store = stream_store(spark, "stream_daily_sales", folder)
    return keep_daily_sales(spark, order_lines(spark, folder, max_files_per_trigger), store).publish("stream_daily_sales")


def stream_daily_sales_cutoff(spark: SparkSession, folder: str, max_days: int = 30,
                              max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Daily revenue counting only lines loaded within `max_days` of their order date.

    Later lines do not change a closed day; they are appended unchanged to the table
    `late_lines` next to the daily table by Spark's exactly-once file sink.
    """
    store = stream_store(spark, "stream_daily_sales_cutoff", folder)
    lines = order_lines(spark, folder, max_files_per_trigger).where(F.col("order_date").isNotNull())
    late = F.datediff(F.to_date("load_ts"), F.col("order_date")) > max_days
    _run(lines.where(late).writeStream.format("parquet").outputMode("append")
         .option("path", os.path.join(store, "late_lines")), os.path.join(store, "checkpoint_late"))
    table = KeyedTable(spark, os.path.join(store, "daily_sales"), DAILY, ["order_date"])
    _run(_daily_totals(lines.where(~late | late.isNull())).writeStream.outputMode("update")
         .foreachBatch(lambda rows, batch_id: table.upsert(rows, batch_id)),
         os.path.join(store, "checkpoint"))
    return table.publish("stream_daily_sales_cutoff")


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines diverted by `stream_daily_sales_cutoff` for the source in `folder`."""
    return spark.read.schema(SALES).parquet(
        os.path.join(stream_store(spark, "stream_daily_sales_cutoff", folder), "late_lines"))


# ---- distinct counts in a stream ------------------------------------------------------

def count_first_seen(rows: DataFrame, group: Sequence[str], distinct: str, name: str,
                     measures: DataFrame) -> DataFrame:
    """Stream rows for one running aggregation per `group` that counts distinct values
    exactly: one row with `name` = 1 for the first arrival of each (group, `distinct`)
    pair, found by Spark's streaming de-duplication, and one row with `name` = 0 for every
    row of `measures`, which carries the columns to sum or bound.

    Both state stores are keyed (pairs seen; running values per group), so a micro-batch
    costs in proportion to its own rows, never to the history. NULL values of `distinct`
    are not counted, as in `count(DISTINCT ...)`.
    """
    firsts = (rows.where(F.col(distinct).isNotNull()).select(*group, distinct).dropDuplicates()
              .select(*group, F.lit(1).alias(name)))
    values = measures.withColumn(name, F.lit(0))
    return values.unionByName(firsts, allowMissingColumns=True)


# ---- distinct buyers per month ---------------------------------------------------------

MONTHLY = StructType([StructField("order_month", DateType()), StructField("total_customers", LongType()),
                      StructField("total_sales", TOTAL)])


def stream_monthly_active_customers(spark: SparkSession, folder: str,
                                    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Exact distinct buyers and revenue per calendar month, kept current.

    A buyer adds one to a month the first time any of their lines for that month
    arrives; the state store remembers the (month, customer) pairs seen, so each batch
    updates only the months it touched from its own lines.
    """
    store = stream_store(spark, "stream_monthly_active_customers", folder)
    months = KeyedTable(spark, os.path.join(store, "monthly"), MONTHLY, ["order_month"])
    lines = (order_lines(spark, folder, max_files_per_trigger).where(F.col("order_date").isNotNull())
             .withColumn("order_month", month_start("order_date")))
    rows = count_first_seen(lines, ["order_month"], "customer_key", "new_buyer",
                            lines.select("order_month", "sales_amount"))
    per_month = rows.groupBy("order_month").agg(
        F.sum("new_buyer").alias("total_customers"), F.sum("sales_amount").cast(TOTAL).alias("total_sales"))
    _run(per_month.writeStream.outputMode("update")
         .foreachBatch(lambda changed, batch_id: months.upsert(changed, batch_id)),
         os.path.join(store, "checkpoint"))
    return months.publish("stream_monthly_active_customers")


# ---- lifetime customer report ----------------------------------------------------------

STREAM_REPORT = StructType([
    StructField("customer_key", LongType()), StructField("total_orders", LongType()),
    StructField("total_sales", TOTAL), StructField("total_quantity", LongType()),
    StructField("last_order_date", DateType()), StructField("lifespan", IntegerType()),
    StructField("customer_segment", StringType())])


def stream_customer_report(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH,
                           min_months: int = 12, vip_sales=5000) -> DataFrame:
    """The lifetime customer report kept current as lines arrive.

    Lines are resolved against the customer dimension (a stream-static join; unknown keys
    become one NULL customer). Running totals per customer live in the state store, and
    an order counts once, when its first line for that customer arrives. Each batch
    upserts the report rows of the customers it touched into the report table.
    """
    store = stream_store(spark, "stream_customer_report", folder)
    report = KeyedTable(spark, os.path.join(store, "report"), STREAM_REPORT, ["customer_key"])
    customers = read_table(spark, folder, "dim_customers")
    lines = order_lines(spark, folder, max_files_per_trigger).where(F.col("order_date").isNotNull())
    resolved = attach(lines.select("customer_key", "order_number", "sales_amount", "quantity", "order_date"),
                      customers, "customer_key")
    rows = count_first_seen(resolved, ["customer_key"], "order_number", "new_order",
                            resolved.select("customer_key", "sales_amount", "quantity", "order_date"))
    life = rows.groupBy("customer_key").agg(
        F.sum("new_order").alias("total_orders"),
        F.sum("sales_amount").cast(TOTAL).alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        lifespan = completed_months("first_order_date", "last_order_date")
        report.upsert(changed.select(
            "customer_key", "total_orders", "total_sales", "total_quantity", "last_order_date",
            lifespan.alias("lifespan"),
            customer_segment(lifespan, "total_sales", min_months, vip_sales).alias("customer_segment")),
            batch_id)

    _run(life.writeStream.outputMode("update").foreachBatch(write_batch),
         os.path.join(store, "checkpoint"))
    return report.publish("stream_customer_report")


# DuckDB statements for the final state of each stream, which equals the batch result
# over the whole order-line table.
STREAM_FACT_INGEST_SQL = "SELECT DISTINCT * FROM fact_sales"

STREAM_DAILY_SALES_SQL = """
SELECT order_date, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales, CAST(count(*) AS BIGINT) AS total_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

STREAM_DAILY_SALES_CUTOFF_SQL = """
SELECT order_date, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales, CAST(count(*) AS BIGINT) AS total_lines
FROM fact_sales WHERE order_date IS NOT NULL AND CAST(load_ts AS DATE) - order_date <= 30 GROUP BY 1
"""

STREAM_MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

STREAM_CUSTOMER_REPORT_SQL = """
SELECT customer_key, total_orders, total_sales, total_quantity, last_order_date, lifespan,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END
         AS customer_segment
FROM (SELECT c.customer_key, CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
             CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
             max(f.order_date) AS last_order_date,
             CAST(trunc((((year(max(f.order_date))*12+month(max(f.order_date)))*32+day(max(f.order_date)))
                        - ((year(min(f.order_date))*12+month(min(f.order_date)))*32+day(min(f.order_date)))) / 32) AS INTEGER)
               AS lifespan
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
      WHERE f.order_date IS NOT NULL GROUP BY c.customer_key)
"""
