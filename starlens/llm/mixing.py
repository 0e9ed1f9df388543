"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix has as many words as all documents together. Each source is due a share by its weight,
but at most `MAX_REPEATS` times what it has; what it cannot fill is shared out again by weight
among the others. The mix is then dealt out in blocks of equal numbers of words: sources get
blocks by highest quotients (words due over 1, 3, 5, ...), and each source's blocks go to its
shards in the same way, by the shards' sizes. So every shard has a whole number of blocks to
deliver, and sources and shards can work on their own.

In a shard the documents lie in an order drawn by a seeded hash. A shard delivers all its words
as often as they fit into its quota, and the rest as one run of blocks from a seeded place
onwards, which starts again at the front when it reaches the end. At most two documents of a
shard are cut by the ends of that run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.common import sized, table
from starlens.session import pin

BLOCK_WORDS = 32
SHARD_WORDS = 1 << 18
MAX_REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)
SEED = 11

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, ended by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add `target` to one row per source (`source`, `source_size`): the words it is due.

    Weights are dealt to the sources in the order of their names, NULL last, and repeat. With a
    level such that each source gets level times weight, but no more than its limit, all targets
    add up to all words. In the order in which the sources reach their limits, each row gives the
    level that holds if those before it are at their limits and it and the rest are not. The
    highest level at which its own row keeps below the limit is the right one. One row per source
    is few enough for windows without a partition."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    rows = rows.withColumn("level", F.coalesce(F.max(fits).over(everything), F.lit(0.0)))
    return rows.withColumn("target", F.least("limit", F.col("level") * F.col("weight"))).drop("weight", "limit", "level")


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str], key: list[str], name: str) -> DataFrame:
    """Sainte-Laguë: give the `seats` of each group `within` to its parties by the highest
    quotients votes / 1, 3, 5, ..., as the new column `name`. Ties go by `key`, which names a
    party within its group.

    Most seats follow from a division: votes over the mean votes per seat, taken a little low so
    that no party gets too many, are rounded. Only the quotients that can win one of the last
    seats, at most two for each party and one for each such seat, are ranked."""
    group = Window.partitionBy(*[F.col(c) for c in within]) if within else Window.partitionBy(F.lit(0))
    total, n = F.sum(votes).over(group), F.count("*").over(group)
    rows = parties.withColumn("__total", total).withColumn("__n", n)
    share = F.when(F.col("__total") > 0, F.col(votes) / F.col("__total")).otherwise(F.lit(0.0))
    sure = F.floor(share * F.greatest(F.col(seats) - F.col("__n") / 2 - 1, F.lit(0.0)) + 0.5).cast("long")
    rows = rows.withColumn("__sure", F.when(F.col(votes) > 0, sure).otherwise(F.lit(0)))
    rows = rows.withColumn("__open", F.col(seats) - F.sum("__sure").over(group))
    more = F.floor(share * (F.col("__open") + F.col("__n"))).cast("int") + 1
    quotients = rows.withColumn("__step", F.explode(F.sequence(F.lit(0), more)))
    quotient = F.col(votes) / (2 * (F.col("__sure") + F.col("__step")) + 1)
    ranked = quotients.withColumn("__rank", F.row_number().over(
        group.orderBy(quotient.desc(), *[F.col(c).asc_nulls_last() for c in key], "__step")))
    won = ((F.col("__rank") <= F.col("__open")) & (F.col(votes) > 0)).cast("long")
    return ranked.groupBy(*parties.columns).agg((F.first("__sure") + F.sum(won)).alias(name))


def mix_plan(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
             weights=WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
             shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """Each row of `docs` as `id`, `source`, `text` and `row` (all its columns), with what the mix
    takes of it:

    `size` words of the text, `source_size` and `target` words of its source, `rounds` whole
    copies, and of one more copy the words from `cut_from` to before `cut_to`, or those before
    `cut_to` and from `cut_from` on if `cut_to` is smaller; `taken` words in all.

    NULL sources are a source of their own. NULL and empty texts have size 0 and nothing is taken
    of them. Repeated rows are separate documents. The same rows and seed give the same mix."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"),
                       word_count(F.col(text_col)).alias("size"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    # A key that is never NULL, so that joins and windows share one partitioning.
    rows = rows.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    sizes = rows.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    everything = Window.partitionBy(F.lit(0))
    targets = targets.withColumn("all_blocks", F.round(F.sum("target").over(everything) / block_words).cast("long"))
    # One row per source, read by the steps below.
    targets = sized(pin(apportion(targets, "target", "all_blocks", [], ["key"], "source_blocks").drop("source", "all_blocks")))

    order = F.xxhash64(F.lit(seed), F.col("id"))
    shards = F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words)
    placed = rows.join(targets, "key").withColumn("shard", F.pmod(F.xxhash64(order), shards))
    cells = placed.groupBy("key", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    cells = apportion(cells, "shard_size", "source_blocks", ["key"], ["shard"], "blocks")
    quota = F.least(F.col("blocks") * block_words, F.col("shard_size") * max_repeats)
    cells = cells.select("key", "shard", "shard_size", quota.alias("quota"))

    in_shard = Window.partitionBy("key", "shard").orderBy(order, "id", "size")
    placed = placed.withColumn("start", F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = placed.join(cells, ["key", "shard"])
    full = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(F.lit(0)).cast("long")
    placed = placed.withColumn("rounds", full).withColumn("rest", F.col("quota") - F.col("rounds") * F.col("shard_size"))
    # The run starts at a block drawn for the shard and may go on at the front.
    places = F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1))
    run_from = F.pmod(F.xxhash64(F.lit(seed), "key", "shard"), places) * block_words
    placed = placed.withColumn("run_from", run_from).withColumn("run_to", F.col("run_from") + F.col("rest"))

    def inside(position: Column) -> Column:
        """A position in the shard as a word of this document, at its ends if it is outside."""
        return F.least(F.greatest(position - F.col("start"), F.lit(0)), F.col("size"))

    wraps = F.col("run_to") > F.col("shard_size")
    placed = placed.withColumn("cut_from", inside(F.col("run_from"))).withColumn(
        "cut_to", F.when(wraps, inside(F.col("run_to") - F.col("shard_size"))).otherwise(inside(F.col("run_to"))))
    part = F.when(wraps, F.col("size") - F.col("cut_from") + F.col("cut_to")).otherwise(F.col("cut_to") - F.col("cut_from"))
    return placed.select("id", "source", "text", "row", "size", "source_size", "target", "rounds", "cut_from", "cut_to",
                         part.alias("part"), (F.col("rounds") * F.col("size") + part).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mixed corpus, with the columns of `docs`: whole documents as often as the mix takes
    them, and cut ones with the words that it takes. Options are those of `mix_plan`."""
    plan = mix_plan(docs, text_col=text_col, **options).where("taken > 0")
    # Each piece is one word with the white space before it, so joined pieces give the text back.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")

    def words(first: Column, last: Column) -> Column:
        return F.array_join(F.slice(pieces, first.cast("int") + 1, F.greatest(last - first, F.lit(0)).cast("int")), "")

    start, end, size = F.col("cut_from"), F.col("cut_to"), F.col("size")
    cut = (F.when(F.col("part") == 0, F.array().cast("array<string>")).when(F.col("part") == size, F.array("text"))
           .when(F.col("part") == end - start, F.array(words(start, end)))
           .otherwise(F.array(words(F.lit(0), end), words(start, size))))
    copies = F.concat(F.array_repeat("text", F.col("rounds").cast("int")), cut)
    rows = plan.select("row", F.explode_outer(copies).alias("copy")).where("copy != ''")
    return rows.select(*[F.col("copy" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes of each: doc_id, size, source_size, target and taken."""
    plan = mix_plan(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
