"""Removal of repeated passages by winnowing over line hashes.

A window is the shortest run of lines from a given line on, or up to it, that has at least
`MIN_WORDS` words.
From each window the line with the smallest hash is selected, so a few lines stand for all
windows, and a passage of a window's length that occurs twice has the same line selected in both
places. Selected lines are joined by hash; where one occurs again, the windows around it are
compared whole. Each line of a repeated passage lies in a window that ends within the passage,
from its start or up to its end, so matches reach to both sides as far as the texts agree. A window that
occurred before is a repeat, and its lines are deleted; the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import table
from starlens.session import pin

MIN_WORDS = 50


def selected_windows(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """For each selected line its hash and the windows that selected it, as (hash of the window's
    lines, first line, last line). White space at the ends of lines doesn't count, and lines
    without words are passed over."""
    lines = [(i, line.strip()) for i, line in enumerate(text.split("\n"))]
    lines = [(i, line) for i, line in lines if line]
    hashes = [xxhash.xxh64_intdigest(line) for _, line in lines]
    words = np.cumsum([0] + [len(line.split()) for _, line in lines])
    found: dict[int, tuple[int, list]] = {}
    onward = enumerate(np.searchsorted(words, words[:-1] + min_words).tolist())
    back = enumerate((np.searchsorted(words, words[1:] - min_words, "right") - 1).tolist(), 1)
    spans = {(first, last) for first, last in onward if last <= len(lines)} | {(first, last) for last, first in back if first >= 0}
    for first, last in sorted(spans):
        own = hashes[first:last]
        place = first + min(range(len(own)), key=lambda k: (own[k], -k))
        window = xxhash.xxh64_intdigest(np.array(own, np.uint64).tobytes())
        found.setdefault(place, (hashes[place], []))[1].append((window, lines[first][0], lines[last - 1][0]))
    return list(found.values())


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """`id`, `first` and `last` line (from 0) of every window that repeats an earlier one. Earlier
    is a smaller id, or the same text further up as long as the two do not overlap."""
    span = pa.list_(pa.struct({"window": pa.int64(), "first": pa.int64(), "last": pa.int64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                if found := selected_windows(text.as_py() or "", min_words):
                    spans = [[dict(zip(("window", "first", "last"), (int(_signed([w])[0]), a, b))) for w, a, b in v] for _, v in found]
                    yield pa.record_batch([pa.array([doc_id] * len(found), pa.int64()), pa.array(_signed([h for h, _ in found])),
                                           pa.array(spans, span)], ["id", "line", "windows"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    selected = pin(rows.mapInArrow(run, "id long, line long, windows array<struct<window:long,first:long,last:long>>"))
    again = selected.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    windows = selected.join(again, "line", "left_semi").select("id", F.inline("windows"))
    earliest = windows.groupBy("window").agg(F.min(F.struct("id", "first", "last")).alias("origin"))
    return (windows.join(earliest, "window")
            .where((F.col("id") != F.col("origin.id")) | (F.col("first") > F.col("origin.last")))
            .select("id", "first", "last"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with `lines_removed`, and without the lines of passages that occurred before.

    Texts without repeats, NULL and empty ones stay as they are. Rows with a NULL id are neither
    searched nor changed. Rows with the same id count as one document. Other columns are kept; one named
    `lines_removed` is replaced."""
    spans = repeated_windows(docs, id_col, text_col, min_words).groupBy("id").agg(
        F.collect_set(F.struct("first", "last")).alias("__spans")).withColumnRenamed("id", "__id")

    @F.udf("struct<text:string,removed:int>", useArrow=True)
    def cut(text, spans):
        lines = (text or "").split("\n")
        gone = {i for s in spans or [] for i in range(s["first"], s["last"] + 1)}
        return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone & set(range(len(lines))))

    kept = [c for c in docs.columns if c != "lines_removed"]
    rows = docs.select(*kept).join(spans, F.col(id_col) == F.col("__id"), "left")
    repeats = F.col("__spans").isNotNull()  # only these texts are sent to Python
    rows = rows.withColumn("__cut", cut(F.when(repeats, F.col(text_col)), F.col("__spans")))
    text = F.when(repeats, F.col("__cut.text")).otherwise(F.col(text_col))
    return rows.withColumn(text_col, text).select(*kept, F.coalesce("__cut.removed", F.lit(0)).alias("lines_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one already had: doc_id, text and the
    number of lines removed."""
    return remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
