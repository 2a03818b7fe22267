"""Byte-pair encoding and decoding with a public tokenizer's vocabulary and merges.

The symbols of a word form a doubly linked list, and every adjacent pair that can merge waits in a
priority queue of merge ranks. The lowest rank merges first; entries whose symbols have meanwhile
merged otherwise are stale and skipped.

Tokenizer files are of the ``tokenizers`` library's JSON format, with the steps of
``word_bpe_49k.json``: canonical composition, lower case, a split into letter runs, single digits and
runs of other signs, and an end-of-word mark.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import zip_longest
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from gaugeflow.llm.word_ids import WordEncoder

#: Bytes of ids or decoded text in a batch that goes back to Spark.
BATCH_BYTES = 2_000_000
#: The pieces of a lower-case word.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+").findall


def lower_case(word: str) -> str:
    """The word composed canonically and in lower case; a final sigma is lower-cased like any other."""
    return word.lower() if word.isascii() else normalize("NFC", word).replace("Σ", "σ").lower()


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


ID_BITS, PLACE_BITS, GONE = 24, 40, -1
PLACES = (1 << PLACE_BITS) - 1


class Bpe(WordEncoder):
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    together = 500_000

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        vocab, model = spec["model"]["vocab"], spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        super().__init__(self.special)
        self.tokens = {i: t.encode() for t, i in [*vocab.items(), *self.special.items()]}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # Two ids in one integer, and ranks above the place in a word, keep the merge loop short.
        self.rank = {vocab[a] << ID_BITS | vocab[b]: k << PLACE_BITS for k, (a, b) in enumerate(pairs)}
        self.pairs = list(self.rank)
        self.merged = [vocab[a + b] for a, b in pairs]
        letters = byte_letters()
        self.inner, self.final = [vocab[c] for c in letters], [vocab[c + self.end] for c in letters]
        self.around = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece of a word."""
        inner, rank, pairs, merged = self.inner, self.rank.get, self.pairs, self.merged
        symbols = [inner[b] for b in piece]
        symbols[-1] = self.final[piece[-1]]
        size = len(symbols)
        queue = [r | i for i in range(size - 1) if (r := rank(symbols[i] << ID_BITS | symbols[i + 1])) is not None]
        heapify(queue)
        symbols.append(GONE)  # what the last symbol points to
        after, before = list(range(1, size + 2)), list(range(-1, size))
        while queue:
            entry = heappop(queue)
            r, i = entry >> PLACE_BITS, entry & PLACES
            j = after[i]
            if symbols[i] < 0 or symbols[i] << ID_BITS | symbols[j] != pairs[r]:
                continue  # stale
            symbols[i], symbols[j] = merged[r], GONE
            after[i] = k = after[j]
            before[k] = i
            if symbols[k] >= 0 and (r := rank(symbols[i] << ID_BITS | symbols[k])) is not None:
                heappush(queue, r | i)
            if (h := before[i]) >= 0 and (r := rank(symbols[h] << ID_BITS | symbols[i])) is not None:
                heappush(queue, r | h)
        return [s for s in symbols if s >= 0]

    def word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word without white space of the ASCII range."""
        return [np.array([i for piece in PIECES(lower_case(w.decode())) for i in self.merge(piece.encode())], "<u4").tobytes() for w in words]

    def marked_ids(self, text: bytes) -> bytes:
        texts = self.around.split(text.decode())
        between = self.plain_ids([t.encode() for t in texts[::2]])
        marks = [np.array([self.special[t]], "<u4").tobytes() for t in texts[1::2]]
        return b"".join(ids for pair in zip_longest(between, marks, fillvalue=b"") for ids in pair)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian 32-bit integers."""
        return next(self.encode_all([text]))

    def decode(self, ids: bytes) -> bytes:
        """The vocabulary strings of the ids, joined by spaces as for a tokenizer without a decoder."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(tokenizer: str) -> Bpe:
    """The encoder of a tokenizer file's text, kept with its remembered words while the worker lives."""
    return Bpe(tokenizer)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, sized: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches that end once column ``sized`` has BATCH_BYTES bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[sized]) + 100
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids (little-endian unsigned 32-bit integers).

    With ``decoded``, also the text that the ids decode to, found in the same pass. Null and empty texts
    have no ids. Texts are encoded whole. Repeated rows stay repeated.
    """
    return _run(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")), tokenizer_file, Bpe.encode_all, decoded)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows of ``encode`` with the column decoded: the text that their ids stand for."""
    return _run(encoded.select("doc_id", "ids"), tokenizer_file, lambda _, ids: ids, True)


def _run(rows: DataFrame, tokenizer_file: str, to_ids: Callable[[Bpe, Iterator[bytes]], Iterator[bytes]], decoded: bool) -> DataFrame:
    tokenizer = rows.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())]
    schema = pa.schema(fields if decoded else fields[:3])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer.value)
        ids = (row for b in batches for row in zip(b.column(0).to_pylist(), to_ids(bpe, (x.as_py() or b"" for x in b.column(1)))))
        return in_batches(((i, len(x) // 4, x, *([bpe.decode(x)] if decoded else ())) for i, x in ids), schema, len(schema) - 1)

    found = rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary" + ", decoded binary" * decoded)
    return found.withColumn("decoded", F.col("decoded").cast("string")) if decoded else found
