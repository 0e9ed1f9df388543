"""Benchmark decontamination by spaced-seed hashing.

Test items and training texts are cut into tokens. A seed is a fixed mask over consecutive
tokens that looks at some positions and ignores the others, so two passages with a few replaced
tokens still agree on a seed between the replacements. Seeds of the test items and of the
texts are joined by hash, and around each hit the two passages are compared token by token: a
text is contaminated if some stretch of `OVERLAP` tokens (or the whole item, if it is shorter)
agrees in at least `SIMILARITY` of its positions.

The two default masks look at six of nine and six of ten tokens. For stretches of 13 tokens with
up to two replacements, wherever they are, at least one mask hits somewhere in the stretch, so
no such overlap can be missed. Items shorter than a stretch have masks of their own length, which
leave out every choice of parts that the replacements can lie in.

Everything runs as DataFrame functions. Texts are read once (twice if there are short items): a
bit table of the test items' seeds travels to the readers, and only positions whose seed is in it leave the row,
together with the few tokens around them that the comparison needs. The table also holds the
hashes of the positions that all masks share, so most positions are ruled out by one short hash.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import table

MASKS = ((0, 1, 2, 3, 7, 8), (0, 4, 6, 7, 8, 9))
OVERLAP = 13
SIMILARITY = 0.8
# The bit table has at least 16 bits for each seed. Beyond the largest size (128 MB) more positions
# pass it and are compared; none is lost.
SEED_TABLE_BITS = range(20, 31)


def token_hashes(text: Column) -> Column:
    """Hashes of a text's tokens: runs of letters and digits in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed(tokens: Column, at: Column, number: int, mask: tuple[int, ...]) -> Column:
    """Hash of the masked tokens from the 0-based position `at`, different for each mask."""
    return F.xxhash64(F.lit(number), *[F.get(tokens, at + i) for i in mask])


def _positions(tokens: Column, mask: tuple[int, ...]) -> Column:
    """0-based positions at which the mask fits into the tokens."""
    last = F.size(tokens) - 1 - max(mask)
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _around(tokens: Column, at: Column, reach: int) -> Column:
    """The tokens from `at - reach` to `at + reach`; NULL beyond the ends of the text."""
    return F.transform(F.sequence(at - reach, at + reach), lambda i: F.when(i >= 0, F.get(tokens, i)))


def table_bits(seeds: int) -> int:
    """Size of the bit table for so many seeds, as a power of two."""
    return min(max(math.ceil(math.log2(max(seeds, 1) * 16)), SEED_TABLE_BITS[0]), SEED_TABLE_BITS[-1])


def _seed_table(seeds: DataFrame, size: int) -> Column:
    """Bit table of seed hashes, as one array of longs of fixed length, for use in expressions."""
    slots = seeds.select(F.col("seed").bitwiseAND((1 << size) - 1).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits"))
    every = seeds.sparkSession.range(1 << (size - 6)).withColumnRenamed("id", "slot")
    rows = every.join(slots, "slot", "left").select("slot", F.coalesce("bits", F.lit(0)).alias("bits"))
    return rows.agg(F.array_sort(F.collect_list(F.struct("slot", "bits")))["bits"]).scalar()


def _is_listed(seed: Column, size: int) -> Column:
    slot = F.shiftright(seed.bitwiseAND((1 << size) - 1), 6).cast("int")
    return F.getbit(F.get("listed", slot), seed.bitwiseAND(63).cast("int")) == 1


def whole_masks(length: int, similarity: float) -> list[tuple[int, ...]]:
    """Masks for items of `length` tokens that must agree as a whole: one for each choice of parts
    that all replaced tokens can lie in, so that one mask always sees equal tokens only."""
    spare = length - math.ceil(length * similarity)
    parts = spare + 2 if spare else 1
    cuts = [length * i // parts for i in range(parts + 1)]
    return [tuple(i for k in range(parts) if k not in out for i in range(cuts[k], cuts[k + 1]))
            for out in itertools.combinations(range(parts), spare)]


def _whole_items(texts: DataFrame, items: DataFrame, lengths: list[int], similarity: float) -> DataFrame:
    """Matches of short items, each as a whole: `id`, `item_id`, `matched`."""
    masks = [(length, 100 * length + i, mask) for length in lengths for i, mask in enumerate(whole_masks(length, similarity))]
    seeds = items.select("item_id", F.col("tokens").alias("item"), F.explode(F.filter(F.array(*[
        F.when(F.size("tokens") == length, _seed(F.col("tokens"), F.lit(0), number, mask)) for length, number, mask in masks]),
        lambda seed: seed.isNotNull())).alias("seed"))
    size = table_bits(seeds.count())

    def hits(length: int, number: int, mask: tuple[int, ...]) -> Column:
        places = F.filter(_positions(F.col("tokens"), (length - 1,)), lambda at: _is_listed(_seed(F.col("tokens"), at, number, mask), size))
        return F.transform(places, lambda at: F.struct(_seed(F.col("tokens"), at, number, mask).alias("seed"),
                                                       F.slice("tokens", at + 1, length).alias("text")))

    found = texts.select("id", "tokens", _seed_table(seeds.select("seed"), size).alias("listed")).select(
        "id", F.array_distinct(F.concat(*[hits(*m) for m in masks])).alias("hits"))
    equal = F.zip_with("text", "item", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    return (found.select("id", F.explode_outer("hits").alias("hit")).select("id", "hit.seed", "hit.text").join(seeds, "seed")
            .where(F.size("text") == F.size("item"))
            .select("id", "item_id", F.size("item").alias("needed"), F.aggregate(equal, F.lit(0), lambda total, one: total + one).alias("matched"))
            .where(F.col("matched") >= F.ceil(F.col("needed") * F.lit(similarity)))
            .groupBy("id", "item_id").agg(F.max("matched").alias("matched")))


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", masks=MASKS,
                 overlap: int = OVERLAP, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs `id`, `item_id` of a text and a test item that it overlaps, with `matched`: the most
    equal tokens in a stretch. Each pair occurs once.

    NULL and empty texts or items match nothing. Rows with a NULL id are ignored, repeated rows
    count once; other columns are not used. An item of one word is found in every text with it."""
    reach = overlap + max(max(m) for m in masks)
    own = items.select(F.col(item_id_col).alias("item_id"), token_hashes(F.col(item_text_col)).alias("tokens"))
    own = own.where(F.col("item_id").isNotNull() & (F.size("tokens") > 0))
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), token_hashes(F.col(text_col)).alias("tokens"))
    # Fewer lengths than `overlap`, however many items.
    short = [r[0] for r in own.where(F.size("tokens") < overlap).select(F.size("tokens")).distinct().collect()]
    whole = _whole_items(texts, own.where(F.size("tokens") < overlap), sorted(short), similarity) if short else None
    own = own.where(F.size("tokens") >= overlap)
    shared = tuple(sorted(set(masks[0]).intersection(*masks)))
    seeds, listed = None, None
    for k, mask in [*enumerate(masks), (-1, shared)]:
        part = own.select("item_id", "tokens", F.explode_outer(_positions(F.col("tokens"), mask)).alias("at")).where("at IS NOT NULL").select(
            "item_id", _seed(F.col("tokens"), F.col("at"), k, mask).alias("seed"),
            _around(F.col("tokens"), F.col("at"), reach).alias("item"))
        listed = part.select("seed") if listed is None else listed.unionByName(part.select("seed"))
        if k >= 0:
            seeds = part if seeds is None else seeds.unionByName(part)

    tokens, size = F.col("tokens"), table_bits(listed.count())
    # Each column is used more than once by the next step, so it is computed once and not merged into it.
    texts = texts.select("id", "tokens", _seed_table(listed, size).alias("listed"), F.transform(
        _positions(tokens, shared), lambda at: _seed(tokens, at, -1, shared)).alias("short"))

    places = F.filter(_positions(F.col("short"), (0,)), lambda at: _is_listed(F.get("short", at), size))
    texts = texts.select("id", "tokens", "listed", places.alias("places"))

    def hits(k: int, mask: tuple[int, ...]) -> Column:
        found = F.filter("places", lambda at: (at < F.size(tokens) - max(mask)) & _is_listed(_seed(tokens, at, k, mask), size))
        return F.transform(found, lambda at: F.struct(_seed(tokens, at, k, mask).alias("seed"),
                                                      _around(tokens, at, reach).alias("text")))

    found = texts.select("id", F.concat(*[hits(k, m) for k, m in enumerate(masks)]).alias("hits"))
    # An inner explode would add a filter on the hits that is pushed below the tokens and then
    # cuts the text anew for each position; the outer one leaves NULL rows that the join drops.
    found = found.select("id", F.explode_outer("hits").alias("hit")).select("id", "hit.seed", "hit.text")
    equal = F.zip_with("text", "item", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    width = F.lit(overlap)
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.lit(2 * reach + 2) - width),
        lambda start: F.aggregate(F.slice("equal", start, width), F.lit(0), lambda total, one: total + one)))
    matches = (found.join(seeds, "seed").select("id", "item_id", equal.alias("equal")).select("id", "item_id", best.alias("matched"))
               .where(F.col("matched") >= math.ceil(overlap * similarity))
               .groupBy("id", "item_id").agg(F.max("matched").alias("matched")))
    return matches if whole is None else matches.unionByName(whole)


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """`docs` without the rows whose text overlaps a test item; see `contaminated`."""
    id_col = options.get("id_col", "doc_id")
    bad = contaminated(docs, items, **options).select(F.col("id").alias(id_col)).distinct()
    return docs.join(bad, id_col, "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a passage of a benchmark item, with the item and the number
    of equal tokens in the best stretch: doc_id, item_id, matched."""
    found = contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")

