"""Benchmark items of every length, with every allowed replacement. All words are made up."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from starlens.llm import decontaminate


def test_one_mask_sees_equal_tokens_only():
    for length in range(1, 13):
        spare = length - math.ceil(length * .8)
        for bad in itertools.combinations(range(length), spare):
            assert any(mask and not set(bad) & set(mask) for mask in decontaminate.whole_masks(length, .8))


@pytest.mark.parametrize("lengths", [range(1, 13), range(13, 41)])
def test_no_replacement_hides_an_item(spark, lengths):
    rng = random.Random(3)
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in lengths}
    docs, want = [], set()

    def add(words, item=None):
        if item is not None:
            want.add((len(docs), item))
        docs.append((len(docs), " ".join([f"x{rng.randrange(99)}" for _ in range(rng.randrange(9))] + words + ["end"]), "clash", 1))

    for n, words in items.items():
        needed = min(n, decontaminate.OVERLAP)
        spare = needed - math.ceil(needed * .8)
        choices = list(itertools.combinations(range(needed), spare))
        for bad in choices if n <= 13 else rng.sample(choices, 12):
            start = rng.randrange(n - needed + 1)
            part = words[start:start + needed]
            add(["other" if i in bad else w for i, w in enumerate(part)], n)
        for _ in range(3):  # one replacement too many
            bad = rng.sample(range(needed), spare + 1)
            add(["other" if i in bad else w for i, w in enumerate(words[:needed])])
    found = decontaminate.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string, tokens string, seed int"),
        spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()] + [(99, None), (98, "...")], "item_id long, text string"))
    assert {(r.id, r.item_id) for r in found.collect()} == want


def test_table_grows_with_the_benchmark():
    sizes = [decontaminate.table_bits(n) for n in (0, 1000, 10**6, 10**8, 10**12)]
    assert sizes == [20, 20, 24, 30, 30]
