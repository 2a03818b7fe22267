"""Text quality from learned subword embeddings.

Every word, word pair and byte n-gram of a text is hashed to a row of an embedding table. The rows are
averaged over the document and a softmax layer turns the average into a class. Table and layer are
trained together by stochastic gradient descent on a bounded sample of labelled documents.

Averaging and the layer before the softmax are both linear, so for scoring each row is multiplied by
the layer once, and a text costs one lookup for each of its n-grams.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Rows of the table (a power of two), their length, and the byte n-grams that are hashed.
ROWS, DIMENSIONS, BYTE_GRAMS = 1 << 16, 12, (2, 3, 4)
#: Bytes hashed at a time, so that a very long text needs no more memory than others.
PART_BYTES = 1 << 20
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _rows(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * FACTORS[0]
    return (mixed >> np.uint64(48)).astype(np.int64) & (ROWS - 1)


def ngram_rows(text: bytes) -> np.ndarray:
    """The table row of each n-gram of a part of a text; empty for texts without words."""
    raw = np.frombuffer(text, np.uint8)
    inside = ~SPACE[raw]
    first = inside & ~np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.int64)
    codes = raw.astype(np.uint64) + np.uint64(1)
    found, rolling = [], codes
    for n in range(2, max(BYTE_GRAMS) + 1):
        rolling = rolling[:-1] * FACTORS[1] + codes[n - 1 :]
        if n in BYTE_GRAMS:
            found.append(_rows(rolling, n))
    # A word's hash sums its bytes, each times a factor for its place in the word.
    here = np.arange(len(raw))
    place = (here - np.maximum.accumulate(first * here)).astype(np.uint64)
    weighted = np.where(inside, codes * ((place * np.uint64(2) + np.uint64(1)) * FACTORS[2] ^ FACTORS[3]), np.uint64(0))
    words = np.add.reduceat(weighted, starts)
    pairs = words[:-1] * FACTORS[1] + words[1:]
    pairs[words[:-1] == words[1:]] = 0  # any word twice in a row is the same pair
    return np.concatenate([*found, _rows(words, 101), _rows(pairs, 102)])


def parts(text: bytes) -> list[bytes]:
    return [text[k : k + PART_BYTES] for k in range(0, len(text), PART_BYTES)] or [b""]


def train(texts: list[bytes], labels: list[int], epochs: int = 8, rate: float = 0.5, seed: int = 0) -> np.ndarray:
    """For each table row, its part in the log-odds of label 1; the last entry is the constant part.

    Without texts every part is zero.
    """
    if not texts:
        return np.zeros(ROWS + 1)
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (ROWS, DIMENSIONS))
    layer, constant = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    # The average over a text's n-grams is a weighted sum over its distinct rows.
    counted = [np.unique(np.concatenate([ngram_rows(p) for p in parts(t)]), return_counts=True) for t in texts]
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for k in rng.permutation(len(texts)):
            rows, counts = counted[k]
            now = rate * (1 - step / steps)
            step += 1
            share = counts / max(1, counts.sum())
            average = share @ table[rows]
            odds = average @ layer + constant
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[labels[k]] -= 1
            table[rows] -= now * len(rows) ** 0.5 * np.outer(share, layer @ error)
            layer -= now * np.outer(average, error)
            constant -= 0.1 * now * error
    return np.append(table @ (layer[:, 1] - layer[:, 0]), constant[1] - constant[0])


def sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", most: int = 2000, chars: int = 20_000) -> tuple[list[bytes], list[int]]:
    """At most ``most`` labelled texts, of at most ``chars`` characters, picked by a hash of their id."""
    order = F.xxhash64(F.col(id_col))
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("__label"))
    wanted = docs.select(id_col).join(known, id_col)
    picks = [r["pick"] for r in wanted.groupBy(F.pmod(order, F.lit(most))).agg(F.min(order).alias("pick")).select("pick").collect()]
    texts = docs.where(order.isin(picks)).select(id_col, F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, chars).alias("__text"))
    rows = sorted(texts.join(known.where(order.isin(picks)), id_col).select(id_col, "__text", "__label").collect())
    return [r["__text"].encode() for r in rows], [r["__label"] for r in rows]


def scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[Column], Column]:
    """A function from a text column to the probability of label 1. Null and empty texts get the constant part's."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table, odds = shared.value, []
        for text in texts:
            total = count = 0
            for part in parts(text.as_py() or b""):
                rows = ngram_rows(part)
                total, count = total + table[rows].sum(), count + len(rows)
            odds.append(total / max(1, count) + table[-1])
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500))), pa.float64())

    return lambda text: score(text.cast("binary"))


def quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 if the score is at least 0.5).

    Whole texts are scored. Repeated rows stay repeated; an empty table gives an empty result.
    """
    score = scorer(docs.sparkSession, weights)(F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
