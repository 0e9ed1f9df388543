"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of `folder`, a file or a folder of files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents, chosen by a checksum of the id, that models
    never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column of texts into runs of about `max_bytes` of UTF-8 (one text at least), as
    (position of the first text, texts); NULL becomes empty. Work per run then needs bounded
    memory, however many texts an Arrow batch holds."""
    run: list[bytes] = []
    start = size = 0
    for i, text in enumerate(texts.cast(pa.binary())):
        data = text.as_py() or b""
        if run and size + len(data) > max_bytes:
            yield start, run
            run, start, size = [], i, 0
        run.append(data)
        size += len(data)
    if run:
        yield start, run


def sized(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """`df`, marked to be sent to every task if it has at most `max_rows` rows. Beyond that it
    is left as it is, and joins with it shuffle. For narrow tables that are already stored."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
