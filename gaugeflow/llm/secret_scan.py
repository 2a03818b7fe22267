"""Find credentials in texts: known forms, and strings that look random.

Three forms are matched by pattern: assignments to secret-like names, access key ids and long hex
strings. Besides, each long run of letters, digits and signs is tested for randomness in the smallest
encoding that has all its characters, after names and other parts are split off: a chi-squared test that all parts of the alphabet are used alike,
a runs test, and a test of serial correlation. Words and paths fail these tests, keys pass them.

How strong the tests are depends on the length, so runs are compared within their encoding and length
class. In each class, over the whole corpus, the Benjamini-Hochberg rule decides which runs are proven
not to be random, so that random strings are at most ``false_share`` of those. The rest is reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: Any match of ASSIGN has one of these in its lower-cased text.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")  # holds all access key ids and long hex strings too
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Letters from the most to the least frequent in European text, so that words crowd the first ones.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": LETTERS.upper() + "234567",
    "base36": LETTERS + "0123456789",
    "base62": LETTERS + LETTERS.upper() + "0123456789",
    "base64": LETTERS + LETTERS.upper() + "0123456789+/",
    "base64url": LETTERS + LETTERS.upper() + "0123456789-_",
}
SIGNS = [set(ALPHABETS[n]) for n in ("base64", "base64url")]
#: Parts of a run between "=", with the padding at its end, and long parts between other signs.
VALUE = re.compile(r"[^=]+(?:=+\Z)?")
DIVIDED = [re.compile(p) for p in (r"[A-Za-z0-9]{20,}", r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9_-]{20,}")]
#: Histogram bins per power of ten of a p-value, and the smallest power told apart.
BINS, SMALLEST = 10, 40


def _both_tails(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(run: str) -> tuple[str, float] | None:
    """(class, p) of a run: its encoding and length class, and how likely a random string is as uneven."""
    run = run.strip("=-_/+")
    size = len(run)
    name = next((n for n, a in ALPHABETS.items() if set(run) <= set(a)), None)
    if size < 20 or name is None:
        return None
    alphabet = ALPHABETS[name]
    places = np.array([alphabet.index(c) for c in run], float)
    parts = min(len(alphabet), max(2, size // 5))
    part = (places * parts // len(alphabet)).astype(int)
    share = np.bincount(np.arange(len(alphabet)) * parts // len(alphabet), minlength=parts) / len(alphabet)
    chi = float(((np.bincount(part, minlength=parts) - size * share) ** 2 / (size * share)).sum())
    free = parts - 1
    uneven = math.erfc((((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))) / math.sqrt(2)) / 2
    high = places >= len(alphabet) / 2
    runs, expected = 1 + int((high[1:] != high[:-1]).sum()), 1 + (size - 1) / 2
    # Words change sides too seldom; a key may well change often.
    changes = math.erfc((expected - runs) / math.sqrt((size - 1) / 2)) / 2
    around = places - (len(alphabet) - 1) / 2
    spread = (len(alphabet) ** 2 - 1) / 12
    serial = _both_tails(float((around[1:] * around[:-1]).sum()) / (spread * math.sqrt(size - 1)))
    return f"{name}:{int(2 * math.log2(size))}", max(min(1.0, 3 * min(uneven, changes, serial)), 10.0**-SMALLEST)


def pieces(run: str) -> list[tuple[int, int]]:
    """Where the parts of a run are that may be a key: what "=" divides, and if no alphabet fits, what other signs divide."""
    found = []
    for part in VALUE.finditer(run):
        if any(set(part[0].rstrip("=")) <= a for a in SIGNS):
            found.append(part.span())
            continue
        # Between all signs first; a key may itself have the signs of one alphabet.
        for signs in DIVIDED:
            if long := [m.span() for m in signs.finditer(run, *part.span())]:
                found += long
                break
    return found


def spans(text: str) -> list[tuple]:
    """(start, kind number, end, class, p) in order; class and p only for runs that may be random."""
    known: tuple[list, list, list] = [], [], []  # (start, end) by kind, in order and apart
    random = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        known[0].extend(m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6)

    def is_known(low: int, high: int) -> bool:
        before = [(found, bisect_left(found, (high,))) for found in known]
        return any(k and found[k - 1][1] > low for found, k in before)

    for run in LONG_RUN.finditer(text):
        start, end = run.span()
        known[1].extend(m.span() for m in ACCESS.finditer(text, start, end))
        known[2].extend(m.span() for m in HEX.finditer(text, start, end))
        for a, b in pieces(run[0]):
            low, high = start + a, start + b
            if not is_known(low, high) and (tested := randomness(text[low:high])):
                random.append((low, 3, high, *tested))
    return sorted([(low, kind, high, None, None) for kind, found in enumerate(known) for low, high in found] + random, key=lambda s: s[:3])


SPANS = "array<struct<start:long,kind:int,end:long,class:string,p:double>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("class", pa.string()), ("p", pa.float64())]))


def _spans(texts: pa.Array) -> pa.Array:
    names = [f.name for f in SPAN_TYPE.value_type]
    return pa.array([[dict(zip(names, s)) for s in spans(t.as_py() or "")] for t in texts], SPAN_TYPE)


def not_random(counts: dict[int, int], false_share: float) -> float:
    """The largest p-value in a class that proves a run not to be random, given its histogram of p-values."""
    total, so_far, cut = sum(counts.values()), 0, 0.0
    for bin_ in sorted(counts, reverse=True):
        so_far += counts[bin_]
        upper = 10.0 ** (-bin_ / BINS)
        if upper * total <= false_share * so_far:
            cut = upper
    return cut


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """One row per document: doc_id, spans (array of start, kind, end; code points, end exclusive).

    Kinds: assign, access, hex, random. Spans come by start, then by kind in that order. Random runs do
    not overlap other spans. Null and empty texts have no spans; repeated rows stay repeated.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(_spans, SPANS)(F.coalesce(F.col(text_col), F.lit(""))).alias("spans")).checkpoint()
    bins = F.floor(-F.log10("span.p") * BINS).cast("int")
    tested = found.select(F.explode("spans").alias("span")).where("span.p is not null")
    classes: dict[str, dict[int, int]] = defaultdict(dict)
    # A few hundred classes with at most 401 bins each, whatever the size of the corpus.
    for row in tested.groupBy(F.col("span.class").alias("class"), bins.alias("bin")).count().collect():
        classes[row["class"]][row["bin"]] = row["count"]
    cuts = F.create_map(*[F.lit(x) for name, counts in sorted(classes.items()) for x in (name, not_random(counts, false_share))]) if classes else None

    def stays(span: Column) -> Column:
        return span["p"].isNull() | (span["p"] > cuts[span["class"]]) if classes else F.lit(True)

    kind = F.array(*map(F.lit, KINDS))
    plain = F.transform(F.filter("spans", stays), lambda s: F.struct(s["start"].alias("start"), F.get(kind, s["kind"]).alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", plain.alias("spans"))
