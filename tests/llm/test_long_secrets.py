"""The secret scan on a text full of keys. All keys are made up for the test."""

from __future__ import annotations

import random
import time

from starlens.llm import secrets


def keys(rng, n):
    for _ in range(n):
        key = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=40))
        yield rng.choice([f'password = "{key}"', key, "f0e1d2c3b4a59687" * 2 + key, "word and word"])


def test_parts_of_known_secrets_are_not_reported_twice():
    text = "\n".join(keys(random.Random(9), 200))
    found = secrets.find_secrets(text)
    known, parts = ([s for s in found if (s[0] == "entropy") == own] for own in (False, True))
    assert len(known) > 50 and len(parts) > 20
    assert not any(s < b and a < e for _, s, e in known for _, a, b in parts)


def test_time_grows_with_the_length():
    rng, times = random.Random(10), []
    for n in (4_000, 32_000):
        text = "\n".join(keys(rng, n))
        start = time.process_time()
        secrets.find_secrets(text)
        times.append(time.process_time() - start)
    assert times[1] < 24 * times[0]  # eight times the text; it was 64 times with a comparison of all pairs
