"""The Merkle manifest against a plain version of the same tree, over rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

from starlens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, size int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = row.doc_id, row.source, row.lang, row.n_chars, text
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(level):
    """Root digest, and for each leaf its slots and siblings from the bottom up."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for path, a in zip(paths, at):
            path.append((a % 3, [x for i, x in enumerate(runs[a // 3]) if i != a % 3]))
        level, at = [sha("".join(run)) for run in runs], [a // 3 for a in at]
    return "".join(level), paths


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row.source, []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(by_source[s], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text))) for s in names]
    trees = [tree([leaf(r, r.text) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    for group, (subroot, paths), top in zip(groups, trees, above):
        for row, path in zip(group, paths):
            changed = row.text is not None and row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 2 == 0
            folded = leaf(row, row.text.replace("\n", "") if changed else row.text)
            for slot, siblings in path + top:
                folded = sha("".join(siblings[:slot] + [folded] + siblings[slot:]))
            proof = sha("".join("".join(siblings) for _, siblings in path + top))
            yield row.doc_id, leaf(row, row.text), subroot, root, proof, folded, folded == root


def documents(sizes):
    rows = []
    for source, n in sizes.items():
        rows += [(len(rows) + i, f"line {i}\nnext é" if i % 3 else f"one line {i}", "en" if i % 4 else None, source, i, "x", 1)
                 for i in range(n)]
    return rows


CASES = {
    "many groups": documents({None: 2, "": 1, "b": 31, "a": 9, "é": 10, "z": 3, "Z": 4}),
    "odd rows": [(7, None, None, None, None, "x", 1)] * 3 + [(None, "a\nb", "en", "s", 3, "x", 1), (8, "", "", "s", 0, "x", 1),
                                                         (8, "other", "", "s", 0, "x", 1), (9, "long \n" * 200_000, "en", "s", 0, "x", 1)],
    "one row": documents({"a": 1}),
    "one group": documents({"a": 10}),
    "no rows": [],
}


@pytest.mark.parametrize("case", CASES)
def test_every_row_is_proved(spark, tmp_path, case):
    docs = spark.createDataFrame(CASES[case], SCHEMA)
    docs.repartition(5).write.parquet(os.path.join(str(tmp_path), "documents.parquet"))
    found = manifest.document_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(docs.collect())))


def test_copy_of_the_data_is_verified(spark):
    docs = spark.createDataFrame(documents({"a": 5, "b": 40}), SCHEMA)
    built = manifest.build_manifest(docs, columns=("doc_id", "text"), group_col="lang")
    assert {r.folded.hex() for r in manifest.prove(spark, built).collect()} == {built.root}
    assert built.root == manifest.build_manifest(docs.orderBy("text"), columns=("doc_id", "text"), group_col="lang").root
