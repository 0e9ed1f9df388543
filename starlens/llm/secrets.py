"""Secret scan: known token formats, and strings that look random.

Three patterns find assignments such as `password=...`, access keys and long hexadecimal keys.
Beyond them, every long run of key characters is searched with a sliding window: the Shannon
entropy of the window's characters is kept current by the counts of the one character that enters
and the one that leaves, and where it reaches the threshold of the window's character class, the
covered part is reported. Runs on the allow-list (identifiers and names) and parts with a placeholder
are left out.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import table

ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")  # runs are taken whole, so this equals all runs of 32 or more
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Least entropy in bits per character of a window, by its character class. Of random strings of 20
#: characters, about 1 in 20 or fewer have less: hexadecimal ones of one case have about 3.4 bits,
#: letters of one case with digits 3.8, letters of both cases 4.0 with or without digits. Words
#: have less than 3.9.
THRESHOLDS = {"hex": 3.0, "one-case": 3.4, "letters": 3.6, "mixed": 3.8}
#: Least number of places in a window where a letter and a digit meet for the class "one-case".
#: Random strings have about 8, names with numbers in them few.
MEETINGS = 4

#: Strings that look random but are no secrets.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUID
    # paths and names of words without digits, also of words joined by capitals
    re.compile(r"(?:[A-Z]+|[a-z]*(?:[A-Z][a-z]{2,})*)(?:[/_=+-]++(?:[A-Z]+|[a-z]*(?:[A-Z][a-z]{2,})*))*"),
)

#: Marks of placeholders. One that stands alone, as a folder's name does, says nothing about the rest.
PLACEHOLDER = re.compile(r"EXAMPLE|example|XXXX|xxxx|0123456789|abcdefgh")
ALONE = re.compile(rf"(?<![A-Za-z0-9])(?:{PLACEHOLDER.pattern})[Ss]?(?![A-Za-z0-9])")

_TERM = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def window_class(digits: int, hexes: int, letters: int, capitals: int = 1, meetings: int = 0) -> str | None:
    """Character class of a window by its numbers of digits, hexadecimal characters (the larger one
    of both cases), letters, capitals, and places where a letter and a digit meet; None for numbers
    and for words, which have no digits and one case."""
    one_case = capitals in (0, letters)
    if not letters or not digits and one_case:
        return None
    if not digits:
        return "letters" if 1 < capitals < letters - 1 else None
    if hexes == WINDOW:
        return "hex"
    return "one-case" if one_case and meetings >= MEETINGS else "mixed"


def random_parts(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of a candidate whose windows reach their class's threshold."""
    counts: dict[str, int] = {}
    spread = 0.0  # sum of n log n over the counts of the window's characters
    digits = hexes = upper_hexes = letters = capitals = meetings = 0
    meets = [False, *(a.isdigit() and b.isalpha() or a.isalpha() and b.isdigit() for a, b in zip(text, text[1:]))]
    start = end = -1
    for i, new in enumerate(text):
        n = counts.get(new, 0)
        counts[new] = n + 1
        digits += new.isdigit()
        hexes += new in "0123456789abcdef"
        upper_hexes += new in "0123456789ABCDEF"
        letters += new.isalpha()
        capitals += new.isupper()
        meetings += meets[i]
        if i >= WINDOW:
            old = text[i - WINDOW]
            m = counts[old]
            counts[old] = m - 1
            digits -= old.isdigit()
            hexes -= old in "0123456789abcdef"
            upper_hexes -= old in "0123456789ABCDEF"
            letters -= old.isalpha()
            capitals -= old.isupper()
            meetings -= meets[i - WINDOW + 1]
            if new != old:
                spread += _TERM[n + 1] - _TERM[n] + _TERM[m - 1] - _TERM[m]
        else:
            spread += _TERM[n + 1] - _TERM[n]
        kind = window_class(digits, max(hexes, upper_hexes), letters, capitals, meetings) if i >= WINDOW - 1 else None
        if kind and log2(WINDOW) - spread / WINDOW >= THRESHOLDS[kind]:
            if i - WINDOW + 1 > end:
                if end > 0:
                    yield start, end
                start = i - WINDOW + 1
            end = i + 1
    if end > 0:
        yield start, end


def unknown_keys(run: str) -> Iterator[tuple[int, int]]:
    """Start and end of the random parts of a candidate whose words hold no placeholder."""
    cuts = [0, *(at for m in ALONE.finditer(run) for at in m.span()), len(run)]
    for start, end in zip(cuts[::2], cuts[1::2]):
        for a, b in random_parts(run[start:end]):
            a, b = a + start, b + start
            first, last = a, b
            while first > start and run[first - 1].isalnum():
                first -= 1
            while last < end and run[last].isalnum():
                last += 1
            if not PLACEHOLDER.search(run, first, last):
                yield a, b


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in code points, by start and then by kind. High-entropy
    parts that overlap a secret of a known format are not reported again."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    # Up to each known secret, in order of their starts, the furthest end: one look tells whether a
    # part overlaps any of them, however many a text has.
    starts = sorted(s for _, s, _ in found)
    ends = list(accumulate((e for _, _, e in sorted(found, key=lambda f: f[1])), max))
    for m in CANDIDATE.finditer(text):
        if not any(a.fullmatch(m[0]) for a in ALLOWED):
            for a, b in unknown_keys(m[0]):
                a, b = a + m.start(), b + m.start()
                before = bisect_left(starts, b)
                if not before or ends[before - 1] <= a:
                    found.append(("entropy", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id` and `secrets` (array of kind, start, end) of every row; an empty array if there are
    none, as for NULL and empty texts. Repeated rows and NULL ids keep their rows."""
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "")] for t in batch["text"]]
            yield pa.record_batch([batch["id"], pa.array(rows, kind)], ["id", "secrets"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, secrets array<struct<kind:string,start:long,end:long>>")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: doc_id, numbers by known format (n_assign, n_access, n_hex), a
    checksum of their places (base_sha256), and all places with the high-entropy ones (spans)."""
    found = scan_secrets(table(spark, folder, "documents"))

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = places(F.filter("secrets", lambda s: s["kind"] != "entropy"))
    return found.select(F.col("id").alias("doc_id"), number("assign"), number("access"), number("hex"),
                        F.sha2(base, 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
