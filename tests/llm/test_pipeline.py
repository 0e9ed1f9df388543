"""All stages of the corpus pipeline on rows with odd ids and texts. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ren", "tu", "so", "ve", "bra") for b in ("da", "vel", "nor", "pi", "xa", "gum", "te", "shi")]


@pytest.fixture()
def tokenizer(tmp_path, monkeypatch):
    """A tokenizer whose tokens are single bytes."""
    vocab = {c: i + 3 for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    plain = Tokenizer(models.BPE(vocab=vocab, merges=[]))
    plain.pre_tokenizer, plain.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    plain.save(str(tmp_path / "byte_bpe_50k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))


def write(spark, folder, docs, items):
    spark.createDataFrame(docs, DOCS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_no_unique_text_is_lost(spark, tmp_path, tokenizer):
    rng = random.Random(8)

    def prose(n=120):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    folder, unique, copied, item = str(tmp_path / "in"), [prose() for _ in range(12)], prose(), prose(30)
    texts = [(1, copied), (2, copied), (2, unique[0]), (None, copied), (None, unique[1]), (2, unique[2]), (7, None), (8, ""), (7, unique[3]),
             (None, prose(40) + " " + item), (9, item + " " + prose(40)), (9, unique[4])] + [(20 + i, t) for i, t in enumerate(unique[5:])]
    write(spark, folder, [(i, t, "en", "s", len(t or "")) for i, t in texts], [(1, item)])
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, folder)
        docs.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if number == 2:
            kept = [r.text for r in docs.collect()]
            assert sorted(t for t in kept if t) == sorted([copied, *unique]) and len(kept) == 14
        if number < 4:
            assert [c.split(":")[0] for c in docs.columns] == ["doc_id", "text", "lang", "source", "n_chars"]
    # The empty text holds no words for the mix, which may take a part of another one twice.
    assert docs.count() in (13, 14)


def test_empty_tables(spark, tmp_path, tokenizer):
    write(spark, str(tmp_path / "in"), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path / "in")).collect() == []
