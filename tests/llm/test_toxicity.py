"""The toxicity classifier on held-out rows. All words, insults included, are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa

from starlens.llm import toxicity

PLAIN = [a + b for a in ("ka", "lo", "mi", "ren", "tu", "so", "ve") for b in ("da", "vel", "nor", "pi", "xa", "gum", "te")]
INSULTS = ["grobbo", "snurf", "blékk", "wozzle"]


def text(rng, toxic, n=60):
    words = [rng.choice(PLAIN) for _ in range(n)]
    if toxic:
        for insult in rng.sample(INSULTS, 2):
            words[rng.randrange(n)] = insult.upper() if rng.random() < .3 else insult + ","
    return " ".join(words)


def test_features_are_the_words_and_pairs_of_each_text():
    # The same words give the same buckets in any company; case and marks don't matter.
    texts = ["One two-three", "", "...", "one  TWO three", "x" * 200 + " é"]
    owner, bucket = toxicity.features([t.encode() for t in texts])
    found = [sorted(bucket[owner == i]) for i in range(len(texts))]
    assert [len(f) for f in found] == [6, 0, 0, 6, 3]  # three words, two neighbours, one pair further apart
    assert found[0] == found[3]
    for i, t in enumerate(texts):
        assert sorted(toxicity.features([t.encode()])[1]) == found[i]


def test_held_out_texts(spark, tmp_path):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(1200):
        toxic = rng.random() < .3
        docs.append((i, text(rng, toxic), 1.5))
        labels.append((i, int(toxic), 1))
    odd = [(2001, None, None), (2002, "", None), (2003, " \n", None), (2004, text(rng, False, 200_000), None), (2004, None, None),
           (None, text(rng, True), None)]
    labels += [(2001, None, None), (5, labels[5][1], 0), (None, 1, 1)]
    spark.createDataFrame(docs + odd, "doc_id long, text string, toxicity double").write.parquet(os.path.join(str(tmp_path), "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(os.path.join(str(tmp_path), "labels.parquet"))
    scored = toxicity.toxicity_scores(spark, str(tmp_path))
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scored.collect()
    assert len(rows) == len(docs) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= .3) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    truth = {i: label for i, label, _ in labels[:1200]}
    judged = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    assert len(judged) > 200 and np.mean(judged) > .97
    assert [r.predicted for r in rows if r.doc_id is None] == [1]


def test_few_words_carry_weight():
    rng = random.Random(5)
    rows = [(text(rng, i % 3 == 0), i % 3 == 0) for i in range(600)]
    model = toxicity.fit([np.unique(toxicity.features([t.encode()])[1]) for t, _ in rows], np.array([float(y) for _, y in rows]))
    assert 0 < len(model.weights) < 100
    insults = set(toxicity.features([" . ".join(INSULTS).encode()])[1][:len(INSULTS)].tolist())
    assert insults <= set(model.buckets.tolist())


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "word"), (2, None)], "doc_id long, text string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxicity for r in toxicity.score_toxicity(docs, model).collect()] == [.5, .5]
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []
    assert len(model.scores(pa.array([], pa.string()))) == 0
