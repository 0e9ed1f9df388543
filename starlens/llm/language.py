"""Language identification with one character language model per language.

Texts are read as lower-case letters with one gap between words. For each language an
interpolated Kneser-Ney model of order 4 is trained. The models share sorted arrays of n-gram
keys, with one log probability for each language beside every key, so one binary search serves
all languages; n-grams that no language has seen fall back to shorter ones. A text belongs to
the language with the lowest cross-entropy per letter.

Labelled texts that the models have not seen give the sharpness of the confidence, and the
cross-entropy beyond which a text is unlike its language and its prediction is marked rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.common import held_out, sized, table
from starlens.session import pin

ORDER = 4
DOCS_PER_LANGUAGE = 1500
UNKNOWN = "und"
PIECE = 1 << 18  # letters scored at a time, so that long texts need little memory


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter as a 16-bit number: 0 if it is no letter, 65535
    for letters that need more bits."""
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = min(ord(char.lower()[0]), 0xFFFF)
    return table


def letters(text: str) -> np.ndarray:
    """Lower-case letters of a text, with a single 0 before each word and at the end; empty if
    there is no letter."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[np.uint16(0)], codes, [np.uint16(0)]])
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    return codes if codes.any() else codes[:0]


def keys(codes: np.ndarray, order: int) -> np.ndarray:
    """Keys of the n-grams that end at each symbol after the first; those that would begin
    before the text are filled up with gaps."""
    wide = np.concatenate([np.zeros(order - 2, np.uint16), codes]).astype(np.uint64) if order > 1 else codes[1:].astype(np.uint64)
    out = np.zeros(len(codes) - 1, np.uint64)
    for i in range(order):
        out = out << np.uint64(16) | wide[i:i + len(out)]
    return out


@dataclass
class LanguageModel:
    """For each order the sorted keys and their log probabilities by language, and the sorted
    contexts and the log weights with which they pass on to the next shorter order."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    unseen: float = 0.0
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    def entropy(self, text: str) -> np.ndarray | None:
        """Cross-entropy per symbol of the text under each language; None without letters."""
        codes = letters(text)
        if not len(codes):
            return None
        total = np.zeros(len(self.languages))
        for at in range(0, len(codes) - 1, PIECE):
            before = min(at, ORDER - 2)
            total += self._log_probability(keys(codes[at - before:at + PIECE + 1], ORDER)[before:])
        return -total / (len(codes) - 1)

    def _log_probability(self, found: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for order in range(ORDER, 0, -1):
            known, values = self.grams[order - 1]
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hit = known[at] == found
            total += values[at[hit]].sum(0, dtype=np.float64)
            found = found[~hit]
            if not len(found):
                return total
            known, values = self.contexts[order - 1]
            context = found >> np.uint64(16)
            at = np.minimum(np.searchsorted(known, context), len(known) - 1)
            total += values[at[known[at] == context]].sum(0, dtype=np.float64)
            found = found & np.uint64((1 << 16 * (order - 1)) - 1)
        return total + len(found) * self.unseen

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text is unlike that language."""
        entropy = self.entropy(text) if self.languages else None
        if entropy is None:
            return UNKNOWN, 0.0, True
        best = int(entropy.argmin())
        odds = np.exp(-self.sharpness * (entropy - entropy[best]))
        return self.languages[best], float(1 / odds.sum()), bool(entropy[best] > self.limits[best])


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Interpolated Kneser-Ney models from the (keys, counts) of each language's longest n-grams.
    Shorter n-grams are counted by the different symbols that precede them."""
    model = LanguageModel(sorted(counts))
    if not counts:
        return model
    width = len(model.languages)
    by_order = [{x: counts[x] for x in model.languages}]
    for order in range(ORDER - 1, 0, -1):
        mask = np.uint64((1 << 16 * order) - 1)
        by_order.insert(0, {x: np.unique(k & mask, return_counts=True) for x, (k, _) in by_order[0].items()})
    symbols = len(np.unique(np.concatenate([k for k, _ in by_order[0].values()]))) + 1
    lower = None
    for order, tables in enumerate(by_order, 1):
        known = np.unique(np.concatenate([k for k, _ in tables.values()]))
        contexts = np.unique(known >> np.uint64(16))
        share, passed = np.zeros((len(known), width)), np.ones((len(contexts), width))
        for j, (found, number) in enumerate(tables[x] for x in model.languages):
            once, twice = (number == 1).sum(), (number == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            place = np.searchsorted(contexts, found >> np.uint64(16))
            total = np.bincount(place, number, len(contexts))
            kinds = np.bincount(place, minlength=len(contexts))
            seen = total > 0
            passed[seen, j] = discount * kinds[seen] / total[seen]
            share[np.searchsorted(known, found), j] = (number - discount) / total[place]
        if lower is None:
            shorter = np.full((len(known), width), 1 / symbols)
        else:
            shorter = lower[1][np.searchsorted(lower[0], known & np.uint64((1 << 16 * (order - 1)) - 1))]
        full = share + passed[np.searchsorted(contexts, known >> np.uint64(16))] * shorter
        lower = (known, full)
        model.grams.append((known, np.log(full).astype(np.float32)))
        model.contexts.append((contexts, np.log(passed).astype(np.float32)))
    model.unseen = float(-np.log(symbols))
    return model


def calibrate(model: LanguageModel, rows: list[tuple[str, list[float]]]) -> None:
    """Set sharpness and limits from (true language, cross-entropies) of texts left aside."""
    model.limits = np.full(len(model.languages), np.inf)
    rows = [(model.languages.index(x), np.array(e)) for x, e in rows if x in model.languages]
    if not rows:
        return
    truth, entropy = np.array([t for t, _ in rows]), np.stack([e for _, e in rows])
    gap = entropy - entropy.min(1, keepdims=True)

    def loss(sharpness: float) -> float:
        return float((sharpness * gap[np.arange(len(gap)), truth] + np.log(np.exp(-sharpness * gap).sum(1))).mean())

    model.sharpness = min((float(s) for s in np.geomspace(1, 100, 21)), key=loss)
    for j in range(len(model.languages)):
        own = entropy[(truth == j) & (gap[:, j] == 0), j]
        if len(own):
            model.limits[j] = own.max() + own.std()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            codes = letters(text or "")
            if len(codes):
                found[language].append(np.unique(keys(codes, ORDER), return_counts=True))
        for language, parts in found.items():
            known, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            number = np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
            yield pa.record_batch({"lang": [language] * len(known), "gram": known.view(np.int64), "n": number})


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Train on at most `docs_per_language` texts of each language, chosen by a hash of the id.
    A fifth of them only serves to calibrate. Rows with a NULL language or id are left out; a
    language whose texts have no letters is not learned."""
    order = (F.xxhash64("id"), "id")
    # First the candidates of many small parts of each language, so that no task sorts a whole one.
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(1024))
    in_part, first = Window.partitionBy("lang", part).orderBy(*order), Window.partitionBy("lang").orderBy(*order)
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    chosen = (rows.where("id IS NOT NULL AND lang IS NOT NULL").select("id", "lang")
              .withColumn("place", F.row_number().over(in_part)).where(F.col("place") <= docs_per_language)
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= docs_per_language))
    sample = pin(rows.drop("lang").join(sized(pin(chosen)), "id"))
    aside = F.col("place") % 5 == 0
    counted = (sample.where(~aside).select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    lang, gram, number = (counted[c].to_numpy() for c in ("lang", "gram", "n"))
    counts = {}
    for x in set(lang):
        own = lang == x
        order = np.argsort(gram[own].view(np.uint64))
        counts[x] = gram[own].view(np.uint64)[order], number[own][order]
    model = build_model(counts)
    if counts:
        calibrate(model, _aside_entropies(sample.where(aside), model))
    return model


def _aside_entropies(sample: DataFrame, model: LanguageModel) -> list[tuple[str, list[float]]]:
    sent = sample.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(x, sent.value.entropy(t or "")) for x, t in zip(batch["lang"].to_pylist(), batch["text"].to_pylist())]
            found = [(x, e.tolist()) for x, e in found if e is not None]
            yield pa.record_batch([pa.array([x for x, _ in found], pa.string()),
                                   pa.array([e for _, e in found], pa.list_(pa.float64()))], ["lang", "entropy"])

    rows = sample.select("lang", "text").mapInArrow(run, "lang string, entropy array<double>").toArrow()
    return list(zip(rows["lang"].to_pylist(), rows["entropy"].to_pylist()))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `language`, `confidence` and `rejected` for every whole text. NULL texts and texts
    without a letter are `und` with confidence 0; so is everything if no language was learned."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(t.as_py() or "") for t in batch["text"]]
            language, confidence, rejected = zip(*found) if found else ((), (), ())
            yield pa.record_batch([batch["id"], pa.array(language, pa.string()), pa.array(confidence, pa.float64()),
                                   pa.array(rejected, pa.bool_())], ["id", "language", "confidence", "rejected"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, language string, confidence double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out: doc_id, held_out,
    lang_pred, score and rejected."""
    docs = table(spark, folder, "documents")
    model = train_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"),
                        F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "rejected")
