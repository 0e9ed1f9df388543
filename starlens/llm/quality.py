"""Quality classifier: a linear support vector machine on Naive Bayes features.

A text is described by the set of its n-grams, hashed to a fixed number of buckets: n-grams
of three bytes, n-grams of character classes (so `WORD!! WORD!!` and `a | b | c` look alike
whatever the words are) and n-grams of "same word as before" marks. Every present n-gram
counts as the logarithm of how much likelier it is in good than in bad texts, and a hinge-loss
model with these values as features is fitted by dual coordinate descent. The margin is turned
into a probability on labelled texts that the fit has not seen.

The model is fitted on a bounded sample of the labelled texts (`max_training_docs`), which is
small enough for the driver; scoring reads every text whole and in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import held_out, table

BUCKET_BITS = 18
MAX_TRAINING_DOCS = 8000
KEEP_SCORE = 0.3

_SHIFT = np.uint32(32 - BUCKET_BITS)


def _character_classes() -> np.ndarray:
    """Class of each byte: lower-case letters and all non-ASCII bytes 1, upper case 2, digits 3,
    white space 4, every other ASCII character a class of its own."""
    classes = np.arange(256, dtype=np.uint32)
    classes[128:] = classes[ord("a"):ord("z") + 1] = 1
    classes[ord("A"):ord("Z") + 1] = 2
    classes[ord("0"):ord("9") + 1] = 3
    classes[[9, 10, 11, 12, 13, 32]] = 4
    return classes


_CLASSES = _character_classes()


def _buckets(codes: np.ndarray, salt: int) -> np.ndarray:
    mixed = (codes.astype(np.uint32) ^ np.uint32(salt)) * np.uint32(2654435761)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519) >> _SHIFT


def _grams(codes: np.ndarray, n: int, salt: int) -> np.ndarray:
    """Hashed n-grams of a sequence; none if it is shorter than `n`."""
    if len(codes) < n:
        return np.empty(0, np.uint32)
    mixed = np.zeros(len(codes) - n + 1, np.uint32)
    for i in range(n):
        mixed = mixed * np.uint32(16777619) + codes[i:len(codes) - n + 1 + i]
    return _buckets(mixed, salt)


def features(data: bytes, mark: np.ndarray) -> np.ndarray:
    """The distinct n-gram buckets of a UTF-8 text. `mark` is a scratch array with one int64
    for each bucket: each n-gram writes its position there and the last one to do so stands
    for its bucket, which finds the distinct ones without sorting."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    classes = _CLASSES[codes]
    runs = classes[np.flatnonzero(np.diff(classes, prepend=0))]
    words = data.split()
    repeats = np.array([a == b for a, b in zip(words, words[1:])], np.uint32)
    found = np.concatenate([_grams(codes, 3, 1), _grams(runs, 4, 2), _grams(runs, 6, 3), _grams(repeats, 3, 4)])
    order = np.arange(len(found))
    mark[found] = order
    return found[mark[found] == order]


@dataclass
class QualityModel:
    """Weight of each n-gram bucket, bias, and slope and offset from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        mark = np.zeros(1 << BUCKET_BITS, np.int64)
        margins = np.array([self.margin(features(t, mark)) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum(dtype=np.float64)) / max(1.0, len(found)) ** 0.5 + self.bias


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of each bucket's share among good and among bad texts."""
    counts = [np.ones(1 << BUCKET_BITS), np.ones(1 << BUCKET_BITS)]
    for found, label in zip(rows, good):
        counts[int(label)][found] += 1
    bad, fine = (c / c.sum() for c in counts)
    return np.log(fine / bad)


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
              passes: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Minimise the L2-regularised squared hinge loss by dual coordinate descent: one dual
    variable for each text, visited in random order, with the primal weights kept current.
    Features are the log-count ratios of present n-grams over the root of their number."""
    values = [ratios[found] / max(1, len(found)) ** 0.5 for found in rows]
    sign = np.where(good, 1.0, -1.0)
    # Each class carries half of the total cost, however rare it is.
    upper = 1 / (2 * cost * len(good) / (2 * np.where(good, max(1, good.sum()), max(1, (~good).sum()))))
    diagonal = np.array([v @ v + 1 for v in values]) + upper
    weights, bias, dual = np.zeros(1 << BUCKET_BITS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1 + upper[i] * dual[i]
            new = max(0.0, dual[i] - gradient / diagonal[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights * ratios, bias


def fit_probability(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margin to probability, by Newton's method on
    smoothed targets. With one class only, the curve is flat at that class's smoothed share."""
    n_good, n_bad = int(good.sum()), int((~good).sum())
    if not n_good or not n_bad:
        return 0.0, float(np.log((n_good + 1) / (n_bad + 1)))
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, theta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * theta), -2, 2)
    return max(0.0, float(theta[0])), float(theta[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on four fifths of the labelled texts and map margins to probabilities on the rest."""
    aside = np.arange(len(rows)) % 5 == 0
    learn = [r for r, a in zip(rows, aside) if not a]
    ratios = log_count_ratios(learn, good[~aside])
    if len(learn) and good[~aside].any() and not good[~aside].all():
        weights, bias = fit_hinge(learn, good[~aside], ratios)
    else:
        weights, bias = np.zeros(1 << BUCKET_BITS), 0.0
    model = QualityModel(weights.astype(np.float32), bias, 1.0, 0.0)
    margins = np.array([model.margin(r) for r, a in zip(rows, aside) if a])
    model.slope, model.offset = fit_probability(margins, good[aside])
    return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mark = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for label, text in zip(batch["good"].to_pylist(), batch["text"]):
            found = features((text.as_py() or "").encode(), mark)
            yield pa.record_batch({"good": [label], "found": [found.astype("<u4").tobytes()]})


def train_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality",
                  id_col: str = "doc_id", max_training_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Fit the classifier on the texts of `docs` that `labels` marks 1 (good) or 0 (bad).

    At most `max_training_docs` labels are used, chosen by a hash of the id, so the sample does not
    depend on row order; only their texts leave the scan. Rows with a NULL label are left out; a
    NULL text counts as empty. With no rows, or labels of one class only, the model gives every
    text the same score."""
    sample = (labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good"))
              .where("good IS NOT NULL AND id IS NOT NULL").orderBy(F.xxhash64("id"), "id", "good").limit(max_training_docs))
    # The sample has a fixed number of rows, so it can go to every reader of the texts.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(sample), "id").select("good", "text")
            .mapInArrow(_feature_rows, "good boolean, found binary").toArrow())
    return fit([np.frombuffer(x, "<u4") for x in rows["found"].to_pylist()],
               np.array(rows["good"].to_pylist(), dtype=bool))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """`docs` with `quality_score` (0 to 1, higher is better) from each whole text. NULL and
    empty texts are scored as texts without n-grams. A column of that name is replaced."""
    # One number for each n-gram bucket: about a megabyte, whatever the corpus.
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.scores([(t or "").encode() for t in texts]), dtype="float64")

    return docs.withColumn("quality_score", score(F.col(text_col)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out.

    Returns doc_id, held_out, score and predicted (1 if the score is 0.3 or more)."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))

