"""Near-duplicate groups by SimHash fingerprints, matched in BK-trees.

A document's fingerprint has a bit set when more than half of its shingles' hashes have it set.
Documents link when their fingerprints differ in few bits.

Two fingerprints that differ in at most two bits agree in at least six of their eight bytes. So each
distinct fingerprint goes to 28 shards, one for each choice of six bytes and their value, and any
linked pair meets in at least one. The 16 free bits bound a shard at 65,536 fingerprints. The task
that owns a shard builds its BK-tree and looks up the shard's own fingerprints in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from gaugeflow.llm.components import components

SEED = 42
#: Shingles hashed at a time, so that a very long text needs no more memory than others.
HASHES_AT_ONCE = 100_000
#: For each byte value, its bits from the lowest.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    counts = np.zeros((8, 256), np.int64)
    for start in range(0, last, HASHES_AT_ONCE):
        part = words[start : min(last, start + HASHES_AT_ONCE) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    set_bits = (counts @ BITS).ravel() * 2 > last
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: doc_id, bits (the fingerprint as a signed long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary")).mapInArrow(run, "doc_id long, bits long")


class BkTree:
    """Fingerprints in a tree whose children are keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def match_and_add(self, bits: int, radius: int) -> list[int]:
        """The stored fingerprints within ``radius`` bits of this one, which is then stored too."""
        if self.root is None:
            self.root = (bits, {})
            return []
        found, waiting = [], [self.root]
        while waiting:
            other, children = waiting.pop()
            apart = (bits ^ other).bit_count()
            if apart <= radius:
                found.append(other)
            # The distances obey the triangle inequality: nothing within the radius lies on other edges.
            if children:
                waiting += [children[d] for d in range(apart - radius, apart + radius + 1) if d in children]
        at = self.root
        while (apart := (bits ^ at[0]).bit_count()) in at[1]:
            at = at[1][apart]
        if apart:
            at[1][apart] = (bits, {})
        return found


def shard_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the members of a shard as far as they lie within ``radius`` bits."""
    tree, above, links = BkTree(), {}, []

    def top(x: int) -> int:
        while above.get(x, x) != x:
            above[x] = x = above.get(above[x], above[x])
        return x

    for bits in members.view(np.uint64).tolist():
        for other in tree.match_and_add(bits, radius):
            if (a := top(bits)) != (b := top(other)):
                above[a] = b
                links.append((bits, other))
    return links


def fingerprint_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect the fingerprints in column bits that differ in ``radius`` bits or fewer."""
    if not 0 <= radius <= 2:
        raise ValueError("shards of six equal bytes hold all pairs only up to 2 differing bits")
    masks = [sum(0xFF << (8 * k) for k in kept) for kept in combinations(range(8), 6)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, bits = np.empty(0, np.int64), np.empty(0, np.int64)
        links: list[tuple[int, int]] = []
        for batch in _with_end(batches):
            more = batch is not None
            if more:
                shard = np.concatenate([shard, batch.column(0).to_numpy()])
                bits = np.concatenate([bits, batch.column(1).to_numpy()])
            starts = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1)) if len(shard) else np.empty(0, np.int64)
            ends = np.append(starts[1:], len(shard)) if len(starts) else starts
            if more and len(starts):  # the last shard may go on in the next batch
                rest, starts, ends = starts[-1], starts[:-1], ends[:-1]
            else:
                rest = len(shard)
            for k in np.flatnonzero(ends - starts > 1).tolist():
                links += shard_links(bits[starts[k] : ends[k]], radius)
            shard, bits = shard[rest:], bits[rest:]
            if links:
                pairs = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
                links = []

    sharded = distinct.select(shards.alias("shard"), "bits").repartition("shard").sortWithinPartitions("shard", "bits")
    return sharded.mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (smallest id reachable by links).

    Fingerprints of null and empty texts are zero and link like any other. Texts with fewer words
    than a shingle are one shingle. Repeated rows stay repeated. Rows without an id get the component
    of their fingerprint. An empty table gives an empty result.
    """
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("lowest")).checkpoint()
    roots = components(fingerprint_links(distinct, radius))
    linked = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    lowest = linked.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = linked.join(lowest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
