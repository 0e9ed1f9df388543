"""Spelling variants against a plain search for single edits, over words made up for the test."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest

from starlens.llm import spelling


def one_edit(a, b):
    """Edit distance 1, by trying every edit of the longer word."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts, dominance=5):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= dominance * counts[word] else None
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


def edited(rng, word):
    i, letter = rng.randrange(len(word)), rng.choice("abcé")
    return rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])


@pytest.mark.parametrize("block", [4, 512])
def test_all_single_edits_are_found(spark, block):
    rng = random.Random(6)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 9))) for _ in range(150)} | {"aaaaaa", "aaaaaaa", "x" * 3000, "x" * 3001}
    for _ in range(3):
        words |= {edited(rng, w) for w in rng.sample(sorted(words), 60) if len(w) > 1}
    counts = {w: rng.choice([5, 30, 200, 200, 1500]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: (r.n_near, r.form, r.form_n) for r in spelling.near_words(table, block).collect()}
    want = {}
    for w in counts:
        near = [o for o in counts if one_edit(w, o)]
        if near:
            best = min(near, key=lambda o: (-counts[o], o))
            want[w] = len(near), best, counts[best]
    assert found == want
    assert set(map(tuple, spelling.group_variants(table).collect())) == set(variants(counts))


def test_words_of_whole_texts(spark, tmp_path):
    rng = random.Random(7)
    base = ["".join(rng.choice("abdeorst") for _ in range(rng.randint(5, 9))) for _ in range(12)] + ["Größere", "ÉTOILES", "straße", "naïveté"]
    docs = [(i, " ".join(rng.choices(base, k=120)) + "-x9 日本 " + rng.choice(base).upper()) for i in range(60)]
    docs += [(900, None), (901, ""), (None, " ".join(base)), (902, " ".join(base * 20_000)), docs[3], docs[3]]
    spark.createDataFrame([(*d, 1, "w") for d in docs], "doc_id long, text string, n int, word string").write.parquet(
        os.path.join(str(tmp_path), "documents.parquet"))
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            number = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if number % 199 == 0:
                word = word[:number % len(word)] + word[number % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = spelling.spelling_variants(spark, str(tmp_path))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, found.collect())) == set(variants(counts))


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a few short ones")], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(docs)).collect() == []
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).collect() == []
