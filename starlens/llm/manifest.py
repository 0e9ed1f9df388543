"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf: the SHA-256 digest of its columns. Within each group (a source, say) the
leaves stand in order, and every `FAN_OUT` consecutive ones are hashed into a node, these again,
and so on until one digest is left. The groups' digests are hashed in the same way into the root.

`DEPTH` levels are built at once. They are stored as rows of nodes: each node with a link to its
ancestor that many levels up, and the digests beside its way there, level by level. A recursive
query climbs from each leaf along these links. It hashes the digest it has come up with together
with its neighbours, level by level, and keeps the neighbours as the leaf's proof. A row is
verified if this ends at the stored root, so a changed row is found without reading other rows.

Leaves are numbered by range partitions and built in runs of `FAN_OUT ** DEPTH`, so a group with a
large share of all rows is never gathered in one task. The links lead to few rows, one for each run.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.common import sized, table
from starlens.session import job_dir, new_run_id, pin

FAN_OUT = 3
DEPTH = 6
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "struct<tree: bigint, round: int, position: bigint>"
PATH = "array<struct<before: binary, after: binary>>"  # for each level the digests on both sides
GROWN = pa.schema([("tree", pa.int64()), ("size", pa.int64()), ("run", pa.int64()), ("position", pa.int64()), ("digest", pa.binary()),
                   ("leaf", pa.int64()), ("offered", pa.binary()),
                   ("path", pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())])))])
TOP = -1  # number of the tree above the groups' trees


def digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values in a row, 32 bytes. A value is written as its length in bytes, a
    colon and its text, and NULL as a dash, so different rows never look alike."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[written(v) for v in values]), 256))


def hex_text(value: Column) -> Column:
    return F.lower(F.hex(value))


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """`rows` with `leaf` (a unique number), `position` (from 0, by `order` within the group) and
    `size` (rows of the group).

    Rows are sorted in range partitions, and each partition's share of a group is shifted by
    the group's rows in the partitions before it."""
    ranged = pin(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                 .withColumn("leaf", F.monotonically_increasing_id()))
    part = F.shiftright("leaf", 33)
    shares = ranged.groupBy(F.col(group).alias("__group"), part.alias("__part")).agg(
        F.min("leaf").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("__group")
    earlier = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shares = pin(shares.select("__group", "__part", F.sum("n").over(whole).alias("size"), (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    same = (part == F.col("__part")) & F.col(group).eqNullSafe(F.col("__group"))
    return (ranged.join(sized(shares), same).withColumn("position", F.col("leaf") + F.col("shift"))
            .drop("__group", "__part", "shift"))


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: `rows` (one for each row of the data), the tree's `leaves` and `nodes`,
    `subroots` (one digest for each group) and the root digest, None without rows."""

    folder: str
    root: str | None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(self.folder, name))


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each row's run of digests, `DEPTH` levels up or to the tree's last node. Returns the
    run's nodes with their paths, and the digest at the top (without a path)."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            level, size = [n["digest"] for n in row["nodes"]], row["size"]
            paths, at = [[] for _ in level], list(range(len(level)))
            for _ in range(DEPTH):
                if size == 1:
                    break
                for k, (path, i) in enumerate(zip(paths, at)):
                    first = i - i % FAN_OUT
                    path.append({"before": b"".join(level[first:i]), "after": b"".join(level[i + 1:first + FAN_OUT])})
                    at[k] = i // FAN_OUT
                level = [hashlib.sha256(b"".join(level[i:i + FAN_OUT]).hex().encode()).digest() for i in range(0, len(level), FAN_OUT)]
                size = -(-size // FAN_OUT)
            out += [n | {"tree": row["tree"], "size": size, "run": row["run"], "path": path} for n, path in zip(row["nodes"], paths)]
            out.append({"tree": row["tree"], "size": size, "run": row["run"], "digest": level[0]})
        yield pa.RecordBatch.from_pylist(out, GROWN)


def _store_trees(level: DataFrame, most: int, first: str, folder: str) -> DataFrame:
    """Build the trees on `level` (tree, position, size, digest, leaf, offered) and store their
    nodes, those of the first round as table `first`; return the last digest of each tree.
    `most` is the size of the largest one."""
    spark, last, number = level.sparkSession, None, 0
    while True:
        runs = level.groupBy("tree", "size", F.floor(F.col("position") / FAN_OUT ** DEPTH).alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("position", "digest", "leaf", "offered"))).alias("nodes"))
        built = os.path.join(folder, f"built-{first}-{number}")
        runs.mapInArrow(_grow, f"tree long, size long, run long, position long, digest binary, leaf long, offered binary, path {PATH}"
                        ).write.parquet(built)
        rows = spark.read.parquet(built)
        own = F.struct("tree", F.lit(number).alias("round"), "position").cast(NODE)
        # The last node of a group's tree is a leaf of the tree above the groups.
        up = F.when(F.col("size") > 1, F.struct("tree", F.lit(number + 1).alias("round"), F.col("run").alias("position"))).when(
            F.col("tree") != TOP, F.struct(F.lit(TOP).alias("tree"), F.lit(0).alias("round"), F.col("tree").alias("position"))).cast(NODE)
        rows.where("path IS NOT NULL").select("leaf", "offered", own.alias("node"), up.alias("parent"), "path").write.mode("append").parquet(
            os.path.join(folder, "nodes" if number else first))
        tops = rows.where("path IS NULL").withColumn("position", F.col("run")).select(*level.columns)
        done = tops.where("size = 1")
        last, level = done if last is None else last.unionByName(done), tops.where("size > 1")
        number, most = number + 1, -(-most // FAN_OUT ** DEPTH)
        if most <= 1:
            return last


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, group_col: str = "source",
                   order_col: str = "doc_id", offered: Mapping[str, Column] | None = None) -> Manifest:
    """Store the manifest of `docs`, groups in ascending order (NULL first), rows of a group by
    `order_col`; equal places are ordered by digest, so the root doesn't depend on row order.

    `offered` gives other values for some columns: the version of the data that `prove` holds
    against the manifest, by default the same. Repeated rows are leaves of their own; columns
    that aren't listed don't count."""
    spark = docs.sparkSession
    folder = job_dir(spark, "manifest", new_run_id())
    own = {c: docs[c] for c in columns}
    leaves = numbered(pin(docs.select(
        docs[group_col].alias("group"), docs[order_col].alias("id"), digest(list(own.values())).alias("digest"),
        digest(list((own | dict(offered or {})).values())).alias("offered"))), "group", ("id", "digest"))
    # One row for each group, numbered in the same way.
    groups = numbered(leaves.groupBy(F.col("group").alias("name")).agg(F.max("size").alias("rows")).withColumn(
        "all", F.lit(0)), "all", ("name",)).select("name", "rows", F.col("position").alias("tree"))
    groups = pin(groups)
    n_groups, most = groups.agg(F.count("*"), F.max("rows")).first()
    known = F.col("group").eqNullSafe(F.col("name"))
    leaves.join(sized(groups.drop("rows")), known).select("leaf", "id", "tree", "position", "size", "digest", "offered").write.parquet(
        os.path.join(folder, "rows"))
    columns = ["tree", "position", "size", "digest", "leaf", "offered"]
    last = _store_trees(spark.read.parquet(os.path.join(folder, "rows")).select(*columns), most or 0, "leaves", folder)
    last.select("tree", "digest").write.parquet(os.path.join(folder, "subroots"))
    above = spark.read.parquet(os.path.join(folder, "subroots")).select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(n_groups).cast("long").alias("size"), "digest",
        F.lit(None).cast("long").alias("leaf"), F.lit(None).cast("binary").alias("offered"))
    root = _store_trees(above, n_groups, "nodes", folder).select(hex_text(F.col("digest"))).first()
    return Manifest(folder, root and root[0])


# Climbs from every leaf to the root, along one link a step: the digest is hashed with those on both
# sides at each level passed, which become the step's part of the proof.
CLIMB_SQL = """
WITH RECURSIVE climb (leaf, step, parent, folded, siblings) AS (
  SELECT leaf, 0, parent, {folded}, {siblings} FROM (SELECT *, offered AS reached FROM leaves)
  UNION ALL
  SELECT leaf, step + 1, parent, {folded}, {siblings}
  FROM (SELECT c.leaf, c.step, c.folded AS reached, n.parent, n.path FROM climb c JOIN nodes n ON c.parent = n.node))
SELECT leaf, max_by(folded, step) AS folded,
       sha2(array_join(transform(array_sort(collect_list(struct(step, siblings))), s -> lower(hex(s.siblings))), ''), 256) AS proof
FROM climb GROUP BY leaf
""".format(folded="aggregate(path, reached, (d, s) -> unhex(sha2(lower(hex(concat(s.before, d, s.after))), 256)))",
           siblings="aggregate(path, X'', (part, s) -> concat(part, s.before, s.after))")


def prove(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """For each leaf its `id`, `digest` and `subroot`, the `proof` (SHA-256 of the siblings'
    digests from the leaf up) and `folded` (the root that the offered version leads to)."""
    # A session of its own, since Spark's limit on the rows of a recursive query is a session's
    # setting; here the rows grow with the data.
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    for name in ("leaves", "nodes"):
        manifest.read(session, name).createOrReplaceTempView(name)
    climbed = os.path.join(manifest.folder, f"climbed-{new_run_id()}")
    session.sql(CLIMB_SQL).write.parquet(climbed)
    subroots = manifest.read(spark, "subroots").withColumnRenamed("digest", "subroot")
    return (manifest.read(spark, "rows").join(spark.read.parquet(climbed), "leaf")
            .join(sized(subroots), "tree").select("id", "digest", "subroot", "proof", "folded"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which every second document (by a
    checksum of its id) has lost its line breaks.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and verified, which is false
    for the documents that the copy has changed."""
    docs = table(spark, folder, "documents")
    chosen = F.coalesce(F.crc32(docs.doc_id.cast("string").cast("binary")) % 2 == 0, F.lit(False))
    manifest = build_manifest(docs, offered={
        "text": F.when(chosen, F.replace(docs.text, F.lit("\n"), F.lit(""))).otherwise(docs.text)})
    root = F.lit(manifest.root)
    return prove(spark, manifest).select(
        F.col("id").alias("doc_id"), hex_text(F.col("digest")).alias("leaf"), hex_text(F.col("subroot")).alias("subroot"),
        root.alias("root"), F.col("proof").alias("proof_sha256"), hex_text(F.col("folded")).alias("folded_root"),
        (hex_text(F.col("folded")) == root).alias("verified"))
