"""Exact de-duplication through an extendible-hash index on shared files.

Texts are equal when they are identical after each run of white space is replaced by one space. The
directory of the index maps the leading bits of a text's hash to a bucket and doubles until no bucket is
overfull, so a bucket is a range of hash values. The task that owns a bucket reads its texts by ascending
hash, chains those whose hashes collide, and compares their bytes. What it finds is one entry per distinct text.

Copies that one task reads together are combined before they are shuffled, so a large group of copies
sends few of its texts to its bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from gaugeflow.session import fresh_folder, remove_folder

#: Most bits of a hash that the directory looks at, so it never has more than 65,536 slots.
MAX_DEPTH = 16
#: Texts of a bucket, about, unless the directory is at its full depth.
BUCKET_TEXTS = 4096
#: Distinct texts in a batch that goes back to Spark.
BATCH_TEXTS = 1000
ENTRY_SCHEMA = "bucket int, key long, text_sha256 string, keep_id long, group_size long"


def normalised(text: bytes | None) -> bytes:
    """The text with each run of white space as one space; null is the empty text."""
    if not text:
        return b""
    # For bytes, white space is exactly the space and 0x09 to 0x0D.
    inside = b" ".join(text.split())
    return (b" " if text[:1].isspace() else b"") + inside + (b" " if inside and text[-1:].isspace() else b"")


def gathered(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", hash_bits: int = 64) -> DataFrame:
    """Write the distinct texts of each part of the table to a new folder: key (hash), body, text_sha256, ids.

    A key has the leading ``hash_bits`` of the text's hash.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list[int | None]] = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(normalised(text.as_py()), []).append(doc_id)
            for some in batched(found.items(), BATCH_TEXTS):
                bodies, ids = zip(*some)
                keys = np.array([xxhash.xxh64_intdigest(t) >> (64 - hash_bits) << (64 - hash_bits) for t in bodies], np.uint64)
                columns = [pa.array(keys.view(np.int64)), pa.array(bodies, pa.binary()), pa.array([hashlib.sha256(t).hexdigest() for t in bodies], pa.string()), pa.array(ids, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "body", "text_sha256", "ids"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    rows.mapInArrow(combine, "key long, body binary, text_sha256 string, ids array<long>").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def split_buckets(counts: dict[int, int], bucket_texts: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """The directory as (slot, bucket) for each of its slots.

    ``counts`` has the texts for each value of the leading ``max_depth`` bits. A bucket with too
    many texts is split by one more bit, which doubles the directory when the bucket already used
    all bits of it. Buckets are numbered in the order of their hash ranges.
    """
    width = 1 << max_depth
    before = [0] * (width + 1)
    for slot in range(width):
        before[slot + 1] = before[slot] + counts.get(slot, 0)
    ranges, waiting = [], [(0, width)]
    while waiting:
        low, high = waiting.pop()
        if before[high] - before[low] > bucket_texts and high - low > 1:
            middle = (low + high) // 2
            waiting += [(middle, high), (low, middle)]
        else:
            ranges.append((low, high))
    return [(slot, bucket) for bucket, (low, high) in enumerate(ranges) for slot in range(low, high)]


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per distinct text, from rows by bucket and key; only texts with one key are held at a time."""
    at, chain = None, {}
    entries: list[tuple] = []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["bucket", "key", "text_sha256", "keep_id", "group_size"])

    for batch in batches:
        buckets, keys, digests, lowest, copies = (batch.column(k).to_pylist() for k in (0, 1, 3, 4, 5))
        for place, body in zip(zip(buckets, keys), enumerate(batch.column(2))):
            k, body = body
            if place != at:
                entries += [(*at, *entry) for entry in chain.values()] if at else []
                at, chain = place, {}
            body = body.as_py()
            digest, keep, size = chain.get(body, (digests[k], None, 0))
            keep = min((i for i in (keep, lowest[k]) if i is not None), default=None)
            chain[body] = digest, keep, size + copies[k]
        if entries:
            yield batch_of(entries)
            entries = []
    if at:
        yield batch_of([(*at, *entry) for entry in chain.values()])


def build_index(texts: DataFrame, folder: str, bucket_texts: int = BUCKET_TEXTS) -> tuple[DataFrame, DataFrame]:
    """Write the index of ``gathered`` texts to a new folder; return it and its directory.

    Index rows: bucket, key, text_sha256, keep_id (smallest id), group_size. Directory rows: slot, bucket.
    """
    spark = texts.sparkSession
    # At most 65,536 counters reach the driver, whatever the size of the corpus.
    counts = {r["slot"]: r["count"] for r in texts.groupBy(_slot(F.col("key")).alias("slot")).count().collect()}
    slots = split_buckets(counts, bucket_texts)
    directory = spark.createDataFrame(slots, "slot int, bucket int").coalesce(1)
    dealt = (
        texts.select(_slot(F.col("key")).alias("slot"), "key", "body", "text_sha256", F.array_min("ids").alias("lowest"), F.size("ids").cast("long").alias("copies"))
        .join(F.broadcast(directory), "slot")
        .select("bucket", "key", "body", "text_sha256", "lowest", "copies")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key")
    )
    dealt.mapInArrow(_chained, ENTRY_SCHEMA).write.partitionBy("bucket").parquet(folder)
    return spark.read.schema(ENTRY_SCHEMA).parquet(folder), directory


def look_up(texts: DataFrame, index: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per document of ``gathered`` texts, with the index entry of its text."""
    wanted = texts.select(_slot(F.col("key")).alias("slot"), "key", "text_sha256", F.explode("ids").alias("doc_id"))
    return wanted.join(F.broadcast(directory), "slot").drop("slot").join(index, ["bucket", "key", "text_sha256"])


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_texts: int = BUCKET_TEXTS, hash_bits: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays. Null texts count as empty. Rows that repeat an
    id share its fate. A row without an id stays only when no equal text has one. An empty table
    gives an empty result; other columns of ``docs`` are not read.
    """
    texts = gathered(docs, fresh_folder(docs.sparkSession, "exact-texts"), id_col, text_col, hash_bits)
    return look_up(texts, *build_index(texts, fresh_folder(docs.sparkSession, "exact-index"), bucket_texts)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def write_repeated(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids (doc_id) of the rows whose text another row keeps to a new folder; the index is removed."""
    spark = docs.sparkSession
    made = [fresh_folder(spark, "exact-texts"), fresh_folder(spark, "exact-index")]
    texts = gathered(docs, made[0], id_col, text_col)
    look_up(texts, *build_index(texts, made[1])).where("doc_id <> keep_id").select("doc_id").write.parquet(folder)
    for used in made:
        remove_folder(spark, used)
    return spark.read.parquet(folder)
