"""SimHash near-duplicates, found through the anchors of a covering code.

Each text gets a 64-bit fingerprint: a bit is set if it is set in more than half of the hashes
of the text's word shingles. Two texts are linked if their fingerprints differ in few bits.

If two fingerprints differ in at most three bits, one of their halves differs in at most one.
For each half of 32 bits the anchors are the words of a Hamming code on 31 bits, combined with
both values of the last bit. The code covers the space with radius 1: every half lies within
one bit of exactly one anchor, its home. A second half within one bit of the first then lies
within two bits of that home. So each fingerprint is sent to all anchors within radius plus
threshold (two bits: 17 at most), and at each anchor those at home there are compared with all
that were sent. No pair within the threshold can be missed, and each half has 2^27 anchors, so
unrelated fingerprints rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import table
from starlens.llm.components import connected_components
from starlens.session import pin

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
MAX_HOME = 4096  # fingerprints at home at one anchor that one group compares; more are split


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text. A-Z are lower-cased, words end at ASCII white space, a text with
    fewer words than a shingle counts as one shingle, and one without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1:]
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 14):
        hashes = b"".join([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + (1 << 14)], ends[at:at + (1 << 14)])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`id` and `fingerprint` (a signed long) of each text; NULL counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint((t.as_py() or "").encode(), shingle_words) for t in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "fingerprint": np.array(prints, np.uint64).view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _syndrome_table() -> np.ndarray:
    """XOR of the positions (1 to 31) of the set bits of every 16-bit word, for the low half;
    the high half follows by adding 16 for each set bit."""
    words, out = np.arange(1 << 16), np.zeros(1 << 16, np.int64)
    for bit in range(16):
        out ^= np.where(words >> bit & 1, bit + 1, 0)
    return out


_LOW = _syndrome_table()
_ODD = np.bitwise_count(np.arange(1 << 16)) & 1


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors within two bits of each 32-bit value, as (anchors, which are real), one row
    for each value; the first column is the value's home. Bits 0 to 30 belong to the code."""
    half = half.astype(np.int64)
    low, high = half & 0xFFFF, half >> 16 & 0x7FFF
    # Bit i of the upper part is position i + 17 = (i + 1) + 16, and i + 1 < 16 adds no carry.
    syndrome = _LOW[low] ^ _LOW[high] ^ np.where(_ODD[high], 16, 0)
    flip = np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
    home = half ^ flip
    out, real = [home, home ^ (1 << 31)], [np.ones(len(half), bool)] * 2
    for i in range(1, 32):
        other = syndrome ^ i
        out.append(half ^ (1 << (i - 1)) ^ (1 << np.maximum(other - 1, 0)))
        real.append((syndrome > 0) & (other > i))
    return np.stack(out, 1), np.stack(real, 1)


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each fingerprint and anchor that it is sent to."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            prints = part["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            ids = part["id"].to_numpy(zero_copy_only=False)
            for k in (0, 1):
                found, real = anchors(prints >> np.uint64(32 * k) & np.uint64(0xFFFFFFFF))
                row, col = np.nonzero(real)
                yield pa.record_batch({"anchor": found[row, col] * 2 + k, "guest": col > 0, "id": ids[row],
                                       "fingerprint": prints[row].view(np.int64)})


class AnchorGroups:
    """Compares the fingerprints of each anchor, given in order with those at home first.

    Of the links at an anchor only a spanning forest is returned, so a large group of near
    copies yields about as many links as it has members. Only the fingerprints at home are
    kept from one batch to the next."""

    def __init__(self, max_bits: int) -> None:
        self.max_bits = max_bits
        self.kept = {"group": np.empty((0, 2), np.int64), "guest": np.empty(0, bool), "id": np.empty(0, np.int64),
                     "print": np.empty(0, np.uint64), "tree": np.empty(0, np.int64)}

    def links(self, group: np.ndarray, guest: np.ndarray, ids: np.ndarray, prints: np.ndarray) -> list[np.ndarray]:
        old, new = self.kept, len(self.kept["id"])
        group = np.concatenate([old["group"], group])
        guest, ids = np.concatenate([old["guest"], guest]), np.concatenate([old["id"], ids])
        prints = np.concatenate([old["print"], prints])
        tree = np.concatenate([old["tree"], np.arange(new, len(ids))])
        first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(1)]) if len(ids) else np.empty(0, int)
        sizes = np.diff(np.r_[first, len(ids)])
        start = np.repeat(first, sizes)
        hosts = np.repeat(np.add.reduceat(~guest, first), sizes) if len(ids) else start
        row = np.arange(len(ids))
        out, active, step = [], row[(row >= new) & (hosts > 0)], 0
        while len(active := active[(step < hosts[active]) & (start[active] + step < active)]):
            host = start[active] + step
            near = np.bitwise_count(prints[active] ^ prints[host]) <= self.max_bits
            a, b = active[near], host[near]
            apart = tree[a] != tree[b]
            if apart.any():
                a, b = a[apart], b[apart]
                roots, one = np.unique(tree[a], return_index=True)
                out.append(np.stack([ids[a[one]], ids[b[one]]], 1))
                merged = row.copy()
                merged[roots] = tree[b[one]]
                tree = merged[tree]
            step += 1
        if len(ids):
            last = slice(first[-1], first[-1] + hosts[-1])
            _, one, back = np.unique(tree[last], return_index=True, return_inverse=True)
            self.kept = {"group": group[last], "guest": guest[last], "id": ids[last], "print": prints[last], "tree": one[back]}
        return out


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, max_home: int = MAX_HOME) -> DataFrame:
    """Links `a`, `b` between the ids of distinct fingerprints (`id`, `fingerprint`) such that
    the components are those of all pairs within `max_bits` (3 at most) of each other.

    An anchor with more than `max_home` fingerprints at home is split: its home fingerprints
    are dealt to several groups, and everything sent to the anchor goes to each of them."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover differences of up to three bits")
    visits = prints.mapInArrow(_visits, "anchor long, guest boolean, id long, fingerprint long")
    crowded = (visits.where("NOT guest").groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > max_home)
               .select("anchor", F.ceil(F.col("n") / max_home).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = visits.join(crowded, "anchor", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn(
        "guest", F.col("guest") | (F.pmod(F.xxhash64("id"), parts) != F.col("part"))).drop("parts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = AnchorGroups(max_bits)
        for batch in batches:
            a, p, g, i, f = (batch[c].to_numpy(zero_copy_only=False) for c in ("anchor", "part", "guest", "id", "fingerprint"))
            for link in groups.links(np.stack([a, p.astype(np.int64)], 1), g, i, f.view(np.uint64)):
                yield pa.record_batch({"a": link[:, 0], "b": link[:, 1]})

    return (dealt.select("anchor", "part", "guest", "id", "fingerprint").repartition("anchor", "part")
            .sortWithinPartitions("anchor", "part", "guest").mapInArrow(compare, "a long, b long"))


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`id`, `fingerprint` and `component` (smallest id reachable over links, itself included)
    of every row of `docs`.

    Exact copies share a fingerprint and count as one while links are searched. Texts without
    words (NULL, empty, white space) have fingerprint 0 and are linked like any other. Rows with
    a NULL id keep their row: their component is that of their fingerprint, NULL if only such
    rows have it. Repeated ids give one row each."""
    prints = pin(add_fingerprints(docs, id_col, text_col, shingle_words))
    distinct = pin(prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    labelled = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component"))
    return prints.join(labelled, "fingerprint", "left").select("id", "fingerprint", "component")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: doc_id, fingerprint (16 hex
    digits) and component_id (smallest doc_id of the group)."""
    found = simhash_components(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
