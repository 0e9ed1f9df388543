"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

A text is described by the set of its words, word pairs and pairs with one or two words left out
between them, hashed to a fixed number of buckets. The weights are learned by FTRL-proximal:
each bucket has a learning rate of its own, which falls as it gathers evidence, and its weight
stays exactly 0 until that evidence exceeds the L1 penalty. What remains are some hundred
weights, which travel to every reader of the texts.

The model is fitted on a bounded sample of the labelled texts (`max_training_docs`), which is
small enough for the driver; scoring reads every text whole and in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import slices, table

BUCKET_BITS = 22
MAX_TRAINING_DOCS = 10_000
GAPS = (1, 2, 3)  # distance between the two words of a pair: neighbours, and one or two words apart
TOXIC_SCORE = 0.3

_SHIFT = np.uint64(64 - BUCKET_BITS)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _letters() -> np.ndarray:
    """For each byte its lower-case form if it belongs to a word (ASCII letters and digits, and
    all bytes of other characters), else 0."""
    codes = np.arange(256, dtype=np.uint8)
    word = (codes >= 128) | np.isin(codes, np.frombuffer(
        b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
    lower = np.where((codes >= ord("A")) & (codes <= ord("Z")), codes + 32, codes)
    return np.where(word, lower, 0).astype(np.uint8)


_LETTERS = _letters()
# One odd factor for each place in a word; longer words use them again from the start.
_PLACES = np.cumprod(np.full(64, _ODD, np.uint64))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and bucket of every word and pair, repeats included."""
    codes = _LETTERS[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = codes != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = np.arange(len(codes)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(codes)]))
    words = np.add.reduceat((codes + np.uint64(1)) * _PLACES[places & 63] * inside, starts) + (ends - starts).astype(np.uint64)
    words = (words ^ (words >> np.uint64(29))) * _ODD
    # A text ends where the space that joins it to the next one stands.
    limits = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(limits, starts, side="right")
    found, owners = [words], [owner]
    for gap in GAPS:
        pair = (words[:-gap] * np.uint64(2 * gap + 1)) ^ (words[gap:] >> np.uint64(7))
        same = owner[:-gap] == owner[gap:]
        found.append((pair * _ODD)[same])
        owners.append(owner[gap:][same])
    return np.concatenate(owners), (np.concatenate(found) >> _SHIFT).astype(np.int64)


@dataclass
class ToxicityModel:
    """The buckets with a weight, in ascending order, their weights, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Scores of a column of texts, worked through in parts of bounded size."""
        dense = np.zeros(1 << BUCKET_BITS, np.float32)
        dense[self.buckets] = self.weights
        margins = [np.empty(0)]
        for _, texts in slices(column):
            owner, bucket = features(texts)
            weighed = dense[bucket] != 0
            # Each bucket counts once a text; only those with a weight need to be told apart.
            once = np.unique((owner[weighed] << BUCKET_BITS) | bucket[weighed])
            margins.append(np.bincount(once >> BUCKET_BITS, dense[once & ((1 << BUCKET_BITS) - 1)], len(texts)))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(margins) + self.bias, -30, 30)))


def fit(rows: list[np.ndarray], toxic: np.ndarray, rate: float = 2.0, smooth: float = 1.0, l1: float = 4.0,
        passes: int = 3, seed: int = 11) -> ToxicityModel:
    """FTRL-proximal over texts given by their distinct buckets. The last place holds the bias,
    which every text has and which no penalty applies to. The penalty is above what `passes` over
    one text can add up to, so a word needs several texts to gain a weight."""
    gathered, squares = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)
    bias = 1 << BUCKET_BITS

    def weights(at: np.ndarray) -> np.ndarray:
        z, penalty = gathered[at], np.where(at == bias, 0.0, l1)
        pull = np.sign(z) * np.maximum(np.abs(z) - penalty, 0)
        return -pull * rate / (smooth + np.sqrt(squares[at]))

    rows = [np.append(r, bias) for r in rows]
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - toxic[i]
            slower = (np.sqrt(squares[at] + error * error) - np.sqrt(squares[at])) / rate
            gathered[at] += error - slower * w
            squares[at] += error * error
    kept = np.flatnonzero(np.abs(gathered[:-1]) > l1)
    return ToxicityModel(kept, weights(kept).astype(np.float32), float(weights(np.array([bias]))[0]))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            _, found = features([(text.as_py() or "").encode()])
            yield pa.record_batch({"toxic": [label], "found": [np.unique(found).astype("<u4").tobytes()]})


def train_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   id_col: str = "doc_id", max_training_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Fit the classifier on the texts of `docs` that `labels` marks 1 (toxic) or 0.

    At most `max_training_docs` labels are used, chosen by a hash of the id, so the sample does not
    depend on row order; only their texts leave the scan. Rows with a NULL id or label are left
    out; a NULL text counts as empty; repeated rows count as often as they occur. Without rows
    every text scores 0.5."""
    sample = (labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
              .where("toxic IS NOT NULL AND id IS NOT NULL").orderBy(F.xxhash64("id"), "id", "toxic").limit(max_training_docs))
    # The sample has a fixed number of rows, so it can go to every reader of the texts.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(sample), "id").select("id", "toxic", "text")
            .mapInArrow(_feature_rows, "toxic boolean, found binary").toArrow())
    # In an order of their own, so that the same rows always give the same weights.
    pairs = sorted(zip(rows["found"].to_pylist(), rows["toxic"].to_pylist()))
    return fit([np.frombuffer(found, "<u4").astype(np.int64) for found, _ in pairs],
               np.array([label for _, label in pairs], dtype=float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """`docs` with `toxicity` (0 to 1) from each whole text. NULL and empty texts have no words
    and get the score of the bias alone. A column of that name is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(texts))

    return docs.withColumn("toxicity", score(F.col(text_col)))


def toxicity_held_out(doc_id: Column) -> Column:
    """True for the quarter of all documents, chosen by a checksum of the id, that the
    classifier never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out.

    Returns doc_id, held_out, score and predicted (1 if the score is 0.3 or more)."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aside = toxicity_held_out(F.col("doc_id"))
    model = train_toxicity(docs, table(spark, folder, "labels").where(~aside))
    return score_toxicity(docs, model).select("doc_id", aside.alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
