"""Ranked search for words, with Block-Max MaxScore over an inverted index in segments.

A segment indexes some thousand documents for the words of the queries. A word's entries are cut into
blocks, each compressed by itself and listed with its most occurrences and its shortest document, which
bound the score of every entry in it whatever the rest of the corpus holds.

Each segment is searched by itself. A query's words are taken by their highest possible score. As long as
the words that are left could lift a new document into the k best, they are essential and their lists are
read whole. After that only documents already met count, and a block of a remaining list is unpacked only
if its bound leaves one of them a chance. Scores are integers, so ties are exact. The k best of the
segments are merged by Spark, which cuts them to k before they are shuffled too.

Queries are taken in blocks, so that the words sent to the tasks are bounded.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from gaugeflow.llm.words import words

#: Documents and bytes of text in a segment, at most, and entries in a block.
SEGMENT_DOCS, SEGMENT_BYTES, BLOCK = 8192, 32 << 20, 128
#: Words of the queries searched for together, about.
QUERY_WORDS = 200_000
WORD_TYPE = pa.struct([("word", pa.binary()), ("documents", pa.int64()), ("last", pa.list_(pa.int32())), ("most", pa.list_(pa.int64())),
                       ("shortest", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("packed", pa.binary())])
SEGMENT = pa.schema([("doc_ids", pa.list_(pa.int64())), ("n_docs", pa.int64()), ("n_words", pa.int64()), ("words", pa.list_(WORD_TYPE))])
SEGMENT_SCHEMA = ("doc_ids array<long>, n_docs long, n_words long, words array<struct<word:binary,documents:long,"
                  "last:array<int>,most:array<long>,shortest:array<long>,ends:array<int>,packed:binary>>")


def _word_entry(word: bytes, entries: np.ndarray) -> dict:
    """The blocks of one word from its rows of (document, occurrences, words of the document)."""
    starts = np.arange(0, len(entries), BLOCK)
    packed = [zlib.compress(entries[s : s + BLOCK].T.astype("<u4").tobytes(), 1) for s in starts]
    return {
        "word": word, "documents": len(entries), "last": entries[np.minimum(starts + BLOCK, len(entries)) - 1, 0],
        "most": np.maximum.reduceat(entries[:, 1], starts), "shortest": np.minimum.reduceat(entries[:, 2], starts),
        "ends": np.cumsum([len(p) for p in packed]), "packed": b"".join(packed),
    }


def index(docs: DataFrame, vocabulary: frozenset[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Segments of the documents with their entries for the words of ``vocabulary``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lists, size, filled, total = [], {}, 0, 0, 0

        def segment() -> pa.RecordBatch:
            listed = [_word_entry(w, np.array(e, np.int64)) for w, e in sorted(lists.items())]
            return pa.RecordBatch.from_pylist([{"doc_ids": ids, "n_docs": filled, "n_words": total, "words": listed}], SEGMENT)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                found = words(text)
                if not found:
                    continue
                for word, times in Counter(filter(vocabulary.__contains__, found)).items():
                    lists.setdefault(word, []).append((len(ids), times, len(found)))
                ids.append(doc_id)
                filled, total, size = filled + 1, total + len(found), size + len(text)
                if len(ids) == SEGMENT_DOCS or size >= SEGMENT_BYTES:
                    yield segment()
                    ids, lists, size, filled, total = [], {}, 0, 0, 0
        if ids:
            yield segment()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(build, SEGMENT_SCHEMA)


class Corpus:
    """What scores need to know of the whole corpus."""

    def __init__(self, n_docs: int, n_words: int, documents: dict[bytes, int]):
        self.n_docs, self.n_words = n_docs, n_words
        self.weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for w, d in documents.items()}

    def score(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What one occurring word adds for its weight 1; more occurrences and shorter documents never add less."""
        return 1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * length * self.n_docs // self.n_words))


class Segment:
    """One segment as it is searched; unpacked blocks are kept for further queries."""

    def __init__(self, row: dict, corpus: Corpus):
        self.corpus, self.words, self.unpacked = corpus, {e["word"]: e for e in row["words"]}, {}
        self.doc_ids = row["doc_ids"]
        for word, e in self.words.items():
            weight = corpus.weight[word]
            e["bounds"] = weight * corpus.score(np.array(e["most"], np.int64), np.array(e["shortest"], np.int64))
            e["last"] = np.array(e["last"], np.int64)

    def entries(self, word: bytes, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of a block."""
        if (word, block) not in self.unpacked:
            e = self.words[word]
            packed = e["packed"][e["ends"][block - 1] if block else 0 : e["ends"][block]]
            docs, times, lengths = np.frombuffer(zlib.decompress(packed), "<u4").reshape(3, -1).astype(np.int64)
            self.unpacked[word, block] = docs, self.corpus.weight[word] * self.corpus.score(times, lengths)
        return self.unpacked[word, block]

    def best(self, query: list[bytes], k: int) -> list[tuple[int, int]]:
        """(doc id, score) of the k highest scores above 0; equal scores by ascending id."""
        lists = sorted(((int(self.words[w]["bounds"].max()), w) for w in query if w in self.words), reverse=True)
        left = np.append(np.cumsum([b for b, _ in lists][::-1])[::-1], 0)
        scores, least, at = np.zeros(len(self.doc_ids), np.int64), 1, 0
        while at < len(lists) and left[at] >= least:
            word = lists[at][1]
            for block in range(len(self.words[word]["last"])):
                docs, added = self.entries(word, block)
                scores[docs] += added
            at += 1
            if len(scores) > k:
                least = max(1, int(np.partition(scores, -k)[-k]))
        met = np.flatnonzero(scores)
        for j in range(at, len(lists)):
            met = met[scores[met] + left[j] >= least]
            e = self.words[lists[j][1]]
            block = np.searchsorted(e["last"], met)
            bounds = np.append(e["bounds"], 0)[block]
            hopeful = (scores[met] + bounds + left[j + 1] >= least) & (block < len(e["last"]))
            for b in np.unique(block[hopeful]):
                docs, added = self.entries(lists[j][1], b)
                here = met[hopeful & (block == b)]
                spot = np.searchsorted(docs, here)
                hit = docs[np.minimum(spot, len(docs) - 1)] == here
                scores[here[hit]] += added[spot[hit]]
            # Documents that were passed over have too low a score to be among the best, with or without this word.
            met = met[hopeful | (scores[met] + left[j + 1] >= least)]
            if len(met) > k:
                least = max(least, int(np.partition(scores[met], -k)[-k]))
        return sorted(((self.doc_ids[d], int(scores[d])) for d in met if self.doc_ids[d] is not None), key=lambda r: (-r[1], r[0]))[:k]


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[dict[int | None, set[bytes]]]:
    """Queries with their distinct words, in blocks of about QUERY_WORDS; rows that share an id are one query."""
    block, size, last = {}, 0, object()
    for row in queries.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).orderBy(id_col).toLocalIterator():
        if row[0] != last and size >= QUERY_WORDS:
            yield block
            block, size = {}, 0
        last, found = row[0], set(words(row[1]))
        block.setdefault(last, set()).update(found)
        size += len(found)
    yield block


def _search_block(docs: DataFrame, queries: dict[int | None, set[bytes]], k: int, id_col: str, text_col: str) -> DataFrame:
    segments = index(docs, frozenset().union(*queries.values()), id_col, text_col).checkpoint()
    n_docs, n_words = segments.agg(F.sum("n_docs"), F.sum("n_words")).first()
    counts = segments.select(F.explode("words").alias("w")).groupBy("w.word").agg(F.sum("w.documents").alias("documents")).collect()
    corpus = Corpus(n_docs or 0, n_words or 0, {bytes(r["word"]): r["documents"] for r in counts})
    asked = docs.sparkSession.sparkContext.broadcast(([(name, sorted(w)) for name, w in queries.items()], corpus))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, corpus = asked.value
        for batch in batches:
            for k_row in range(batch.num_rows):
                segment = Segment(batch.slice(k_row, 1).to_pylist()[0], corpus)
                rows = [(name, doc, score) for name, query in listed for doc, score in segment.best(query, k)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item_id", "doc_id", "score"])

    return segments.mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The k best documents of each query with a score above 0: item_id, rank, doc_id, score.

    Equal scores come by ascending doc_id. Null texts have no words. Documents without an id count for
    the weights of words but are not returned; rows that share an id are documents of their own. Queries that
    share an id count as one with the words of all. No documents or no queries give an empty result.
    """
    found = [_search_block(docs, block, k, id_col, text_col) for block in _query_blocks(queries, query_id, query_text)]
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
