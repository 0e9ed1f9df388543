"""Groups spelling variants: words of a corpus that differ by a single edit.

Words are padded to rows of code points, in blocks, and pairs of blocks are compared column by
column: from the left for the length of the common prefix, from the right for that of the common
suffix. Two words are one inserted, deleted or replaced code point apart exactly if both lengths
add up to at least the longer word's length minus one.

Only blocks that can hold such pairs meet. Each word is cut into three parts; a single edit leaves
two of them as they are, so words are grouped by their length and all but one of their parts. A
group larger than a block is dealt to several, and every pair of its blocks is a task's work.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import sized, slices, table
from starlens.session import pin

LETTERS = "[a-zÀ-ÿ]+"  # after lower-casing A-Z
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE = 5  # a form occurs at least so many times as often as its variant
BLOCK = 512
TILE = 1 << 20  # pairs of words, or code points, that are compared at once
PARTS = 3


def _word_counts(noise: int, min_length: int):
    """Counts words in whole texts; see `count_words`."""
    runs = re.compile(LETTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            ids = batch["id"].to_pylist()
            for first, texts in slices(batch["text"]):
                for doc_id, text in zip(ids[first:], texts):
                    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    # A-Z only: the lower-case method of bytes leaves all other characters alone.
                    for word, n in Counter(runs.findall(text.lower().decode())).items():
                        if noise and len(word) >= min_length:
                            number = zlib.crc32(word.encode(), start)
                            if number % noise == 0:
                                at = number % len(word)
                                word = word[:at] + word[at + 1:]
                        if len(word) >= min_length:
                            found[word] += n
                if len(found) > 200_000:
                    yield counted()
        yield counted()

    return count


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", noise: int = 0,
                min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """`word` and `n` for all words of at least `min_length` letters and `min_count` occurrences.

    Words are runs of Latin letters in lower case (A to Z only). NULL and empty texts have none;
    repeated rows count as often as they occur. `noise` misspells about one in that many words:
    if it divides a checksum of the document's id and the word, one letter is left out."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(_word_counts(noise, min_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _groups() -> Column:
    """The groups of a word: for its own length and for the one below (as the longer word of an
    insertion), all but one of the parts. Words that share a hash by chance only cost a comparison."""
    groups = []
    for longer in (0, 1):
        base = F.length("word") - longer  # length of the shorter word of a pair
        for part in range(PARTS):
            before, after = F.floor(base * part / PARTS), base - F.floor(base * (part + 1) / PARTS)
            shared = F.xxhash64(F.left("word", before), F.right("word", after))
            groups.append(F.struct(base.alias("base"), F.lit(part).alias("part"), shared.alias("shared")))
    return F.array(*groups)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For pairs of blocks of padded words (pair, word, code point): the number of equal leading
    code points of every word of the one with every word of the other."""
    alive = np.ones((len(left), left.shape[1], right.shape[1]), bool)
    total = np.zeros(alive.shape, np.int32)
    for i in range(left.shape[2]):
        alive &= (left[:, :, None, i] == right[:, None, :, i]) & (left[:, :, None, i] != 0)
        if not alive.any():
            break
        total += alive
    return total


def near_pairs(words: list[str], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compare pairs of blocks. `left` and `right` hold the numbers of the words of each pair's
    blocks, filled up with the number of the empty word at the end of `words`.

    For each two words that are one edit apart: the number of the pair of blocks, the numbers of
    both words, the length of the shorter one and its first part that can hold the edit."""
    length = np.array([len(w) for w in words])
    used, place = np.unique(np.concatenate([left.ravel(), right.ravel()]), return_inverse=True)
    width = int(length[used].max())
    a, b = place[:left.size].reshape(left.shape), place[left.size:].reshape(right.shape)

    def padded(fill) -> np.ndarray:
        return np.frombuffer("".join(fill(words[i], width, "\0") for i in used).encode("utf-32-le"), "<u4").reshape(-1, width)

    start, end = padded(str.ljust), padded(str.rjust)[:, ::-1]
    prefix, suffix = _common(start[a], start[b]), _common(end[a], end[b])
    longer = np.maximum(length[left][:, :, None], length[right][:, None, :])
    shorter = np.minimum(length[left][:, :, None], length[right][:, None, :])
    pair, i, j = np.nonzero((prefix + suffix >= longer - 1) & (longer - shorter <= 1) & (prefix < longer) & (shorter > 0))
    prefix, suffix, base = prefix[pair, i, j], suffix[pair, i, j], shorter[pair, i, j]
    part = np.full(len(pair), PARTS)
    for k in reversed(range(PARTS)):
        part[(prefix >= base * k // PARTS) & (suffix >= base - base * (k + 1) // PARTS)] = k
    return pair, left[pair, i], right[pair, j], base, part


def _blocks(column: pa.ListArray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of each block's first word, counted from `first`, and of its words."""
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return first + np.cumsum(size) - size, size


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of the pairs of blocks in each row. Pairs of blocks of like size and length of
    words are compared together, up to `TILE` pairs of words at once."""
    for batch in batches:
        values = [batch[side].flatten() for side in ("left", "right")]
        column = pa.concat_arrays([v.field("word") for v in values] + [pa.array([""])])
        counts = np.concatenate([v.field("n").to_numpy() for v in values])
        words = column.to_pylist()
        (start_a, size_a), (start_b, size_b) = _blocks(batch["left"], 0), _blocks(batch["right"], len(values[0]))
        itself = size_b == 0  # a block without a partner meets itself
        start_b, size_b = np.where(itself, start_a, start_b), np.where(itself, size_a, size_b)
        wide, base, part = np.maximum(size_a, size_b), batch["base"].to_numpy(), batch["part"].to_numpy()
        order = np.lexsort((base, wide))
        while len(order):
            # The widest of the next rows sets the width of all.
            room = np.maximum.accumulate(wide[order]) * np.maximum(np.maximum.accumulate(wide[order]), np.maximum.accumulate(base[order]) + 1)
            take = max(1, int(np.searchsorted(room * np.arange(1, len(order) + 1), TILE, side="right")))
            rows, order = order[:take], order[take:]
            step = np.arange(wide[rows].max())
            left, right = (np.where(step < size[rows, None], start[rows, None] + step, len(words) - 1)
                           for start, size in ((start_a, size_a), (start_b, size_b)))
            pair, x, y, shorter, place = near_pairs(words, left, right)
            # Two words can meet in several groups; they count in one.
            own = (shorter == base[rows][pair]) & (place == part[rows][pair])
            back = own & ~itself[rows][pair]
            x, y = np.concatenate([x[own], y[back]]), np.concatenate([y[own], x[back]])
            yield pa.record_batch([column.take(pa.array(x)), column.take(pa.array(y)), pa.array(counts[y])], ["word", "form", "form_n"])


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each word of `words` (word, n) with near words: `n_near` and the most frequent one with
    its count (`form`, `form_n`; the first in code-point order among equals)."""
    key = ["base", "part", "shared"]
    grouped = words.select("word", "n", F.explode(_groups()).alias("group")).select("word", "n", "group.*")
    large = pin(grouped.groupBy(*key).agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1"))
    dealt = grouped.join(sized(large), key, "left").withColumn(
        "block", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("word"), F.col("blocks"))))
    blocks = dealt.groupBy(*key, "block").agg(F.collect_list(F.struct("word", "n")).alias("left"))
    alone = blocks.where("size(left) > 1").withColumn("right", F.lit(None).cast("array<struct<word: string, n: bigint>>"))
    # Only groups larger than a block have several, of which every two meet.
    several = pin(blocks.where("block IS NOT NULL"))
    pairs = several.join(several.select(*key, F.col("block").alias("other"), F.col("left").alias("right")), key).where("block < other")
    near = alone.unionByName(pairs, allowMissingColumns=True).select("base", "part", "left", "right").mapInArrow(
        _compare, "word string, form string, form_n long")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    return near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Each word of `words` (word, n) with its `form`: the most frequent near word, if it occurs at
    least `dominance` times as often. `root` is where following the forms ends, the word itself
    without a form.

    Counts grow at each step by that factor, so chains are short; each round of joins doubles
    the distance that a word has covered."""
    words = pin(words)
    near = words.join(near_words(words), "word", "left")
    valid = F.col("form_n") >= F.col("n") * dominance
    rows = pin(near.select("word", F.when(valid, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(valid, F.col("form_n")).alias("form_n")))
    steps = rows.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = pin(steps.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return rows.join(steps, "word").select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with their spelling variants, after misspelling about one word in
    199: word, form, root, n, n_near, form_n."""
    return group_variants(count_words(table(spark, folder, "documents"), noise=199))
