"""Near-duplicate embeddings by random orders and NN-descent.

Vectors are sorted by the signs of random projections, so that similar ones come to lie close
together, and runs of the order are compared. The number of such orders follows from the number of
vectors and the threshold: a pair just at the threshold meets in one of them with a chance of
`MEETS`. Of every run enough pairs that reach the threshold are kept to join all that are linked in it.

A dense group has more links than a neighbour list has places, and would fill whole runs and
lists. So each group found is then thinned to a few representatives, and among those, and all vectors
without a group, neighbours are searched by NN-descent: neighbours of a vector, and those that have it as
a neighbour, are compared with each other, since neighbours of neighbours are likely to be
neighbours. Links are counted within whole groups, which are compared in blocks, without listing
them. An audit compares a fixed number of vectors with all others; as long as too many of their links join
different groups, new random orders are searched.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.common import table
from starlens.llm.components import connected_components
from starlens.session import pin

logger = logging.getLogger(__name__)

THRESHOLD = 0.95
NEIGHBOURS = 8
REPRESENTATIVES = 4
LEAF = 256
SIGNS = 62
MEETS = 0.99
BLOCK = 1024
AUDITED = 2048
AUDITS = 8
LEAST_LINKED = 30  # vectors with links that an audit needs to judge recall
LEAST_RECALL = 0.98
MAX_ATTEMPTS = 8
SLACK = 0.002  # searches use half precision, which is off by less; links are checked exactly


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    """One row for each vector; shorter ones are filled up with zeros."""
    rows = column.to_pylist()
    width = max(map(len, rows))
    return np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), dtype).reshape(len(rows), -1).astype("f8" if dtype == "<f8" else "f4")


def distinct_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, DataFrame]:
    """All rows as (id, unit), where `unit` holds the unit vector as doubles or is NULL if there
    is none, and one row for each different unit vector: `node` (its smallest id), `copies`,
    `unit` and `half`, the same in half precision."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for row in batch["vector"].to_pylist():
                v = np.array([np.nan if x is None else x for x in row or []], float)
                length = np.sqrt(v @ v) if np.isfinite(v).all() else 0.0
                units.append((v / length).astype("<f8").tobytes() if len(v) and 0 < length < np.inf else None)
            yield pa.record_batch([batch["id"], pa.array(units, pa.binary())], ["id", "unit"])

    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows = pin(rows.mapInArrow(run, "id long, unit binary"))

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = [np.frombuffer(u, "<f8").astype("<f2").tobytes() for u in batch["unit"].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(halves, pa.binary())], [*batch.schema.names, "half"])

    nodes = rows.where("unit IS NOT NULL").groupBy("unit").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    return rows, pin(nodes.select("node", "copies", "unit").mapInArrow(halve, "node long, copies long, unit binary, half binary"))


def orders_needed(vectors: int, threshold: float, leaf: int = LEAF, meets: float = MEETS) -> int:
    """Number of random orders in which a pair with a cosine of `threshold` is in one run of `leaf`
    vectors at least once, with a chance of `meets`. Two vectors are in one run if they agree in
    about as many signs as it takes to cut all vectors into runs."""
    same_sign = 1 - acos(max(-1.0, min(threshold, 1.0))) / pi
    chance = same_sign ** (1 + log2(max(vectors / leaf, 1)))
    return 1 if chance >= meets else ceil(log(1 - meets) / log(1 - chance))


def joining_pairs(near: np.ndarray, threshold: float) -> np.ndarray:
    """Positions (i, j) of pairs that join everything that pairs with a cosine of `threshold` join.
    Pairs too close to the threshold to be sure of are all given, unless others join them."""
    sure = near >= threshold + SLACK
    label, left, pairs = np.arange(len(near)), sure.any(1), []
    for top in np.flatnonzero(left).tolist():
        reached = [top] if left[top] else []
        left[top] = False
        for at in reached:
            new = np.flatnonzero(sure[at] & left)
            left[new], label[new] = False, top
            reached += new.tolist()
            pairs += [(at, n) for n in new.tolist()]
    unsure = np.argwhere(np.triu((near >= threshold - SLACK) & (label[:, None] != label)))
    return np.concatenate([np.array(pairs, int).reshape(-1, 2), unsure])


def _nearest(ids: np.ndarray, vectors: np.ndarray, most: int, threshold: float) -> tuple[np.ndarray, ...]:
    """For each of a small group its `most` nearest others, and the pairs that join the linked ones,
    as (from, to, cosine, whether it is such a pair)."""
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    most = min(most, len(ids) - 1)
    best = np.argpartition(-near, most - 1, axis=1)[:, :most]
    joining = joining_pairs(near, threshold)
    a = np.concatenate([np.repeat(np.arange(len(ids)), most), joining[:, 0]])
    b = np.concatenate([best.ravel(), joining[:, 1]])
    return ids[a], ids[b], near[a, b], np.arange(len(a)) >= best.size


def _compare_groups(most: int, threshold: float, leaf: int = sys.maxsize):
    """A function over sorted rows (group, node, half) that compares each group's members, in runs
    of at most `leaf` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            part = part if kept is None else pa.concat_tables([kept, part])
            group = part["group"].to_numpy()
            ends = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
            cuts = [at for a, b in zip(ends, ends[1:]) for at in range(a, b, leaf)] or [0]
            kept = part.slice(cuts[-1])
            yield from _compared(part.slice(0, cuts[-1]), cuts, most, threshold)
        if kept is not None:
            yield from _compared(kept, [0, kept.num_rows], most, threshold)
    return run


def _compared(rows: pa.Table, cuts: list[int], most: int, threshold: float) -> Iterator[pa.RecordBatch]:
    if not rows.num_rows:
        return
    ids, vectors = rows["node"].to_numpy(), _matrix(rows["half"], "<f2")
    parts = [_nearest(ids[a:b], vectors[a:b], most, threshold) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
    if parts:
        a, b, cosine, joins = (np.concatenate(x) for x in zip(*parts))
        yield pa.record_batch({"a": a, "b": b, "cosine": cosine.astype("f4"), "joins": joins})


PAIRS = "a long, b long, cosine float, joins boolean"


def first_neighbours(nodes: DataFrame, threshold: float, orders: int, leaf: int = LEAF, most: int = 3, seed: int = 0) -> DataFrame:
    """Pairs (a, b, cosine, joins) of vectors that lie close to each other in one of the random
    `orders`: the nearest of each vector, and with `joins` those that join the linked ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for width, rows in _by_width(batch):
                vectors = _matrix(rows["half"], "<f2")
                random = np.random.default_rng([seed, width])
                for k in range(orders):
                    place = (vectors @ random.standard_normal((width, SIGNS)).astype("f4") > 0) @ (1 << np.arange(SIGNS))
                    group = np.full(len(place), width * orders + k)
                    yield pa.record_batch({"group": group, "place": place, "node": rows["node"], "half": rows["half"]})

    placed = nodes.select("node", "half").mapInArrow(run, "group long, place long, node long, half binary")
    placed = placed.repartitionByRange("group", "place", "node").sortWithinPartitions("group", "place", "node")
    return pin(placed.drop("place").mapInArrow(_compare_groups(most, threshold, leaf), PAIRS))


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    widths = np.array([len(h) // 2 for h in batch["half"].to_pylist()])
    for width in np.unique(widths):
        yield int(width), batch.filter(pa.array(widths == width))


def _best(neighbours: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("a").orderBy(F.col("cosine").desc(), "b")
    once = neighbours.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def descend(neighbours: DataFrame, nodes: DataFrame, threshold: float, turn: int = 0) -> DataFrame:
    """Pairs as of `first_neighbours` from comparing the neighbours of each vector, and as many of
    those that list it, with each other. Which of the latter take part changes with `turn`."""
    chance = Window.partitionBy("b").orderBy(F.xxhash64(F.lit(turn), "a"))
    listing = neighbours.withColumn("place", F.row_number().over(chance)).where(F.col("place") <= NEIGHBOURS)
    members = (neighbours.select(F.col("a").alias("group"), F.col("b").alias("node"))
               .unionByName(listing.select(F.col("b").alias("group"), F.col("a").alias("node")))
               .unionByName(nodes.select(F.col("node").alias("group"), "node")).distinct())
    rows = members.join(nodes.select("node", "half"), "node").select("group", "node", "half")
    return pin(rows.repartition("group").sortWithinPartitions("group").mapInArrow(_compare_groups(3, threshold), PAIRS))


def exact_links(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The joining pairs (a, b) whose cosine in double precision reaches the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pairs = zip(batch["u"].to_pylist(), batch["v"].to_pylist())
                near = [len(u) == len(v) and np.frombuffer(u, "<f8") @ np.frombuffer(v, "<f8") >= threshold for u, v in pairs]
                yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    pairs = pairs.where("joins").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = pairs.join(nodes.select(F.col("node").alias("a"), F.col("unit").alias("u")), "a")
    pairs = pairs.join(nodes.select(F.col("node").alias("b"), F.col("unit").alias("v")), "b")
    return pairs.select("a", "b", "u", "v").mapInArrow(run, "a long, b long")


def representatives(nodes: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """All vectors without a group and a few of each group; which ones changes with `turn`."""
    chance = Window.partitionBy("component").orderBy(F.xxhash64(F.lit(turn), "node"), "node")
    few = groups.withColumn("place", F.row_number().over(chance)).where(F.col("place") <= REPRESENTATIVES)
    return pin(nodes.join(groups, "node", "left_anti").unionByName(nodes.join(few, "node", "left_semi")))


def linked_groups(nodes: DataFrame, threshold: float) -> DataFrame:
    """`node` and `component` of all vectors with links; see the module's description. Fails if the
    audit still misses too many links after `MAX_ATTEMPTS` searches."""
    orders = orders_needed(nodes.count(), threshold)
    groups = nodes.select("node", F.col("node").alias("component")).limit(0)

    def joined(*found: DataFrame) -> DataFrame:
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        for pairs in found:
            links = links.unionByName(exact_links(pairs, nodes, threshold))
        return connected_components(links, "a", "b")

    for attempt in range(MAX_ATTEMPTS):
        groups = joined(first_neighbours(nodes, threshold, orders, seed=2 * attempt))
        few = representatives(nodes, groups, attempt)
        near = first_neighbours(few, threshold, orders, seed=2 * attempt + 1)
        groups = joined(near, descend(pin(_best(near, NEIGHBOURS)), few, threshold, attempt))
        recall = audit(nodes, groups, threshold)
        if recall is None or recall >= LEAST_RECALL:
            return groups
    raise RuntimeError(f"only {recall:.1%} of the links of audited vectors were found in {MAX_ATTEMPTS} searches")


def audit(nodes: DataFrame, groups: DataFrame, threshold: float, audited: int = AUDITED, audits: int = AUDITS) -> float | None:
    """Share of links found, averaged over vectors, so that large groups don't hide missed pairs.

    `audited` vectors, chosen by a hash, are compared with all, and a link counts as found if both ends
    are in one group. Where links are rare, further vectors are drawn, up to `audits` times as many. If
    still too few of them have links, the result is None and a warning is logged, unless all vectors were
    compared."""
    labelled = nodes.join(groups, "node", "left").select("node", "unit", F.coalesce("component", "node").alias("component"))
    labelled = pin(labelled)
    everything = labelled.count() <= audited
    linked, found = 0, 0.0
    for turn in range(1 if everything else audits):
        more, share = _audited(labelled, threshold, audited, turn)
        linked, found = linked + more, found + share
        if linked >= LEAST_LINKED:
            break
    if linked >= LEAST_LINKED or everything:
        return found / linked if linked else 1.0
    logger.warning("recall could not be measured: only %d of %d audited vectors have links", linked, audits * audited)
    return None


def _audited(labelled: DataFrame, threshold: float, audited: int, turn: int) -> tuple[int, float]:
    """How many of the vectors drawn in this `turn` have links, and the sum of the shares found."""
    sample = labelled.orderBy(F.xxhash64(F.lit(turn), "node"), "node").limit(audited).toArrow()
    by_width = {w: (r["node"].to_numpy(), r["component"].to_numpy(), _matrix(r["unit"], "<f8"))
                for w in {len(u) for u in sample["unit"].to_pylist()}
                for r in [sample.filter(pa.array([len(u) == w for u in sample["unit"].to_pylist()]))]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {w: np.zeros((2, len(ids)), int) for w, (ids, _, _) in by_width.items()}
        for batch in batches:
            for width, rows in ((w, batch.filter(pa.array([len(u) == w for u in batch["unit"].to_pylist()], pa.bool_()))) for w in by_width):
                ids, component, vectors = by_width[width]
                for at in range(0, rows.num_rows, BLOCK):
                    part = rows.slice(at, BLOCK)
                    near = _matrix(part["unit"], "<f8") @ vectors.T >= threshold
                    near &= part["node"].to_numpy()[:, None] != ids
                    counts[width] += near.sum(0), (near & (part["component"].to_numpy()[:, None] == component)).sum(0)
        for width, (links, found) in counts.items():
            yield pa.record_batch({"node": by_width[width][0], "links": links, "found": found})

    counted = labelled.mapInArrow(run, "node long, links long, found long").groupBy("node").agg(F.sum("links").alias("links"), F.sum("found").alias("found"))
    linked, found = counted.where("links > 0").agg(F.count("*"), F.sum(F.col("found") / F.col("links"))).first()
    return linked, found or 0.0


def count_links(nodes: DataFrame, groups: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """`node` and `n_links` for each vector with a group: the vectors, copies included, that reach
    the threshold with it. A group is cut into blocks, and every block meets every other, so no
    task holds more than two blocks of a group at a time and no links are listed."""
    members = nodes.join(groups, "node").select("node", "copies", "unit", "component")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # Each row is a target in its own block's row of meetings, and a partner in every meeting of its column.
    target = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.col("own").alias("row"), F.col("other").alias("col"), F.lit(True).alias("target"), "node", "copies", "unit")
    partner = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.col("other").alias("row"), F.col("own").alias("col"), F.lit(False).alias("target"), "node", "copies", "unit")
    keys = ("component", "row", "col")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            part = part if kept is None else pa.concat_tables([kept, part])
            group = np.stack([part[c].to_numpy() for c in keys], 1)
            cuts = [0, *(np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                yield counted(part.slice(a, b - a))
            kept = part.slice(cuts[-1])
        if kept is not None and kept.num_rows:
            yield counted(kept)

    def counted(rows: pa.Table) -> pa.RecordBatch:
        target = rows["target"].to_numpy()
        ids, copies, vectors = rows["node"].to_numpy(), rows["copies"].to_numpy(), _matrix(rows["unit"], "<f8")
        near = vectors[target] @ vectors[~target].T >= threshold
        near &= ids[target][:, None] != ids[~target]
        return pa.record_batch({"node": ids[target], "n": near @ copies[~target]})

    met = target.unionByName(partner).repartition(*keys).sortWithinPartitions(*keys)
    return met.mapInArrow(run, "node long, n long").groupBy("node").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = THRESHOLD) -> DataFrame:
    """`id`, `n_links` (other vectors with a cosine of `threshold` or more) and `component`
    (smallest id reachable over links, itself included) of every vector.

    Vectors that are NULL, empty, zero or have NULL or non-finite components link with nothing, nor
    do vectors of different lengths. Equal vectors are one while neighbours are searched and
    count as links of each other. Rows with a NULL id are left out."""
    rows, nodes = distinct_vectors(vectors, id_col, vector_col)
    groups = linked_groups(nodes, threshold)
    labelled = nodes.select("node", "copies", "unit").join(groups, "node", "left").join(count_links(nodes, groups, threshold), "node", "left")
    labelled = labelled.select("unit", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                               F.coalesce("component", "node").alias("component"))
    return rows.join(labelled, "unit", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                      F.coalesce("component", "id").alias("component"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings: vec_id, n_links, component_id, and kept for the first
    vector of each group."""
    found = near_duplicate_vectors(table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
