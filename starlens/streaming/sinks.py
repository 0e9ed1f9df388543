"""Stored tables for streaming jobs, written from `foreachBatch`."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starlens.publish import add_version, files, newest_version, publish_view

BATCH = "batch_id"


class KeyedTable:
    """A table with one row per key, brought up to date by micro-batches.

    Each micro-batch appends the new row of every key it changed to a change log. When the
    stream pauses, `publish` folds the log into a new whole version of the table, and the
    next run starts an empty log, so a read never depends on the number of past batches. A
    batch replayed after a failure logs the same rows under the same batch id again, which
    changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, list(keys)
        self.version = newest_version(spark, path)
        self.log = os.path.join(path, f"changes-after-{self.version[0] if self.version else 'start'}")
        self.logged = StructType([*schema.fields, StructField(BATCH, LongType())])
        # An empty write creates the folder, so that a run without new rows can read it.
        self._write(spark.createDataFrame([], self.logged))

    def _write(self, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy(BATCH).parquet(self.log)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Log the new row of every key in `rows` as of `batch_id`."""
        self._write(rows.select(*self.schema.names).withColumn(BATCH, F.lit(batch_id).cast("long")))

    def publish(self, name: str) -> DataFrame:
        """Fold the logged changes into the table, publish it under `name` and return it."""
        changes = self.spark.read.schema(self.logged).parquet(self.log)
        last = changes.agg(F.max(BATCH)).first()[0]
        if last is not None or self.version is None:
            rows = changes
            if self.version:
                number, folder = self.version
                stored = self.spark.read.schema(self.schema).parquet(folder)
                rows = rows.unionByName(stored.withColumn(BATCH, F.lit(number).cast("long")))
            # An aggregate, not a window: versions collapse per key before the shuffle, so a
            # key changed by every micro-batch never gathers all its rows in one task.
            values = [c for c in self.schema.names if c not in self.keys]
            latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), BATCH).alias("latest"))
            table = latest.select(*self.keys, "latest.*").select(*self.schema.names)
            number = -1 if last is None else last
            self.version = (number, add_version(self.spark, table, self.path, number))
        return publish_view(self.spark, name, f"SELECT * FROM {files(self.version[1])}")


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Semi- or anti-join on `keys` treating NULL as equal to NULL (unknown customers
    form a NULL key)."""
    side = right.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"__key{i}"))
        cond = c if cond is None else cond & c
    return left.join(side, cond, how)
