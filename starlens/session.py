"""Spark session defaults and the shared working folder used for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and coalesces
# shuffle partitions from runtime sizes, and splits skewed join partitions (one customer
# may hold a large share of all order lines).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state for exact history grows with the data: keep it in RocksDB on local
    # disk (checkpointed as change logs) rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "starlens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster leave `master` unset (spark-submit supplies it) and size
    `shuffle_partitions` so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write and for streaming checkpoints.

    It is the cluster's `spark.checkpoint.dir`. Only a local session without that
    setting gets a fresh folder of its own, since a machine-local folder is not visible
    to executors on other hosts.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="starlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def pin(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the shared checkpoint folder, so that later reads
    neither repeat the work nor depend on one executor."""
    work_dir(df.sparkSession)  # makes sure that there is a checkpoint folder
    return df.checkpoint()


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for one job under the working folder."""
    return os.path.join(work_dir(spark), "starlens", job, *parts)


def source_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Where a job keeps what it stores between runs for the tables in `folder`."""
    return job_dir(spark, job, hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12])


def new_run_id() -> str:
    """A unique id for one run, used to keep each run's output in its own folder."""
    return uuid.uuid4().hex[:12]
