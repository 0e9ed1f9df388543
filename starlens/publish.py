"""Publishing results: written tables, named views and tables kept as whole versions.

Tables go under the shared working folder (`spark.checkpoint.dir`). Every run writes into
a folder of its own and never removes earlier output; the name a reader uses (a view)
is moved to the newest run. Re-running a job with the same inputs therefore yields the
same table under the same name. Names are views in the session's catalog: with a
persistent catalog, other jobs and later sessions can read them too.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.session import job_dir, new_run_id

VERSIONS = "number long, folder string"
SCHEMA = "starlens"  # holds the stored tables, apart from tables of others


def _run_name() -> str:
    return f"run-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{new_run_id()}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`; names sort by start time."""
    return job_dir(spark, job, _run_name())


def files(path: str) -> str:
    """The Parquet table at `path`, as the FROM clause of a SQL query names it."""
    return "parquet.`" + path.replace("`", "``") + "`"


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish `query` under `name` and return its rows. Every read of the name runs the
    query over the files present at that time."""
    spark.catalog.dropTempView(name)  # a temporary view would hide the published one
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def publish(spark: SparkSession, df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write `df` as Parquet table `name` (in `folder`, or a new run folder), publish the
    written table under that name and return it."""
    target = os.path.join(folder or run_folder(spark, name), name)
    df.write.parquet(target)
    return publish_view(spark, name, f"SELECT * FROM {files(target)}")


def publish_table(spark: SparkSession, df: DataFrame, name: str, schema: str = SCHEMA) -> DataFrame:
    """Store `df` as table `name` of `schema` and return the stored table.

    The rows are written to a new folder first. A table of that name then gets this folder as its
    location, so readers see the old rows or the new ones, and earlier files stay as they are."""
    target = os.path.join(run_folder(spark, schema), name)
    df.write.parquet(target)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{job_dir(spark, schema)}'")
    table = f"{schema}.{name}"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=target, source="parquet", schema=df.schema)
    return spark.table(table)


def newest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the newest whole version of the table kept under `path`."""
    try:
        stored = spark.read.schema(VERSIONS).parquet(os.path.join(path, "versions"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = stored.agg(F.max(F.struct("number", "folder")).alias("v")).first().v
    return newest and (newest.number, newest.folder)


def add_version(spark: SparkSession, df: DataFrame, path: str, number: int) -> str:
    """Write `df` as whole version `number` of the table kept under `path` and return its
    folder. The version counts only once its files are complete; earlier ones stay."""
    folder = os.path.join(path, _run_name())
    df.write.parquet(folder)
    (spark.range(0, 1, 1, 1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"))
     .write.mode("append").parquet(os.path.join(path, "versions")))
    return folder


def append_snapshot(spark: SparkSession, df: DataFrame, history: str, snapshot_col: str, name: str) -> DataFrame:
    """Add one snapshot to the history stored at `history`, partitioned by `snapshot_col`
    and by a write stamp, and return the history as published under `name`: for each
    snapshot value the rows of its latest write. Other snapshots are never touched."""
    (df.withColumn("written", F.lit(_run_name())).write.mode("append")
       .partitionBy(snapshot_col, "written").parquet(history))
    columns = ", ".join(df.columns)
    return publish_view(spark, name, f"""
        SELECT {columns} FROM {files(history)} WHERE ({snapshot_col}, written) IN
          (SELECT {snapshot_col}, max(written) FROM {files(history)} GROUP BY {snapshot_col})""")
