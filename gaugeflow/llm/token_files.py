"""Token files: documents as token ids, compressed by a grammar and readable one document at a time.

Documents are range-sorted by id and encoded with the ``tokenizers`` library; each ends with an end id.
Blocks of consecutive documents are compressed by Re-Pair: frequent pairs of neighbouring ids are
replaced by new symbols, and so on with the result. No pair reaches over the end of a document, so each
one can be decoded by itself.

A file is Parquet with one row per block:

- part, block: the place of the block; both ascend with the document ids
- doc_ids, n_tokens: for each document its id and its number of ids, the end id included
- ends: for each document, where its symbols end in ``symbols``
- symbols: little-endian unsigned 32-bit integers; those below ``first_rule`` are ids
- rules: for each further symbol the two symbols that it stands for
- lengths: for each of these symbols, the number of ids that it expands to
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from gaugeflow.llm.bpe import PIECES, lower_case, read_tokenizer
from gaugeflow.llm.word_ids import WordEncoder

BLOCK_TOKENS = 1_000_000
#: Passes over a block, new symbols per pass, and how often a pair must occur to become one.
PASSES, RULES_PER_PASS, LEAST_COUNT = 6, 4096, 24
#: Slots for frequent pairs by hash, a power of two.
SLOTS = 1 << 20
BLOCK_SCHEMA = "part int, block int, tokens long, doc_ids array<long>, n_tokens array<int>, ends array<int>, first_rule int, symbols binary, rules binary, lengths binary"


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left * np.uint32(0x9E3779B1)) ^ right) & np.uint32(SLOTS - 1)


def _frequent_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The frequent pairs as codes, most frequent first, and for each place its pair's position among them.

    Places of other pairs have -1, or ``len(pairs)`` where the pair may be frequent too.
    """
    codes = (left.astype(np.int64) << 32) | right
    ordered = np.sort(codes)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
    counts = np.diff(first, append=len(ordered))
    often = np.flatnonzero(counts >= LEAST_COUNT)
    pairs = ordered[first[often[np.argsort(-counts[often], kind="stable")]]]
    # Places find their pair through its slot; of pairs that share one, the most frequent stays for this pass.
    slots = _slots((pairs >> 32).astype(np.uint32), pairs.astype(np.uint32))
    kept = np.sort(np.unique(slots, return_index=True)[1])
    pairs, number = pairs[kept], np.full(SLOTS, -1, np.int32)
    number[slots[kept]] = np.arange(len(pairs))
    place = number[_slots(left, right)]
    return pairs, np.where((np.append(pairs, -1)[place] == codes) | (place < 0), place, np.int32(len(pairs)))


def compress(ids: np.ndarray, end_id: int, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, rules) of a block; rules has two symbols for each new one, from ``first_rule`` on."""
    symbols, rules = ids.astype(np.uint32), np.empty((0, 2), np.int64)
    # Only at these places a pair may be frequent: rare pairs stay rare, so after a pass they are few.
    open_ = np.ones(len(symbols), bool)
    for _ in range(PASSES):
        inner = symbols != end_id
        at = np.flatnonzero(open_[:-1] & inner[:-1] & inner[1:])
        pairs, place = _frequent_pairs(symbols[at], symbols[at + 1])
        if not len(pairs):
            break
        pairs = pairs[:RULES_PER_PASS]
        open_[:] = False
        open_[at[np.flatnonzero(place >= 0)]] = True
        new = np.flatnonzero((place >= 0) & (place < len(pairs)))
        at, place = at[new], place[new]
        # Where pairs overlap, every other one is replaced, from the left.
        here = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, here, 0))
        taken = np.flatnonzero(((here - run_start) & 1) == 0)
        at = at[taken]
        symbols[at] = first_rule + len(rules) + place[taken]
        open_[at - 1] = True
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        stays = np.flatnonzero(stays)
        symbols, open_ = symbols[stays], open_[stays]
        rules = np.concatenate([rules, np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)])
    return symbols.astype("<u4"), rules.astype("<u4")


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The number of ids that each rule's symbol expands to. A rule only uses symbols of earlier passes."""
    lengths = np.zeros(len(rules), np.int64)
    while (open_ := lengths == 0).any():
        sides = [np.where(s < first_rule, 1, lengths[np.where(s < first_rule, 0, s - first_rule)]) for s in rules.astype(np.int64).T]
        lengths = np.where(open_ & (sides[0] > 0) & (sides[1] > 0), sides[0] + sides[1], lengths)
    return lengths.astype("<u4")


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for; for one document or for many in a row."""
    symbols, pairs = symbols.astype(np.int64), rules.astype(np.int64)
    while len(at := np.flatnonzero(symbols >= first_rule)):
        both = pairs[symbols[at] - first_rule]
        symbols = np.repeat(symbols, 1 + (symbols >= first_rule))
        at += np.arange(len(at))
        symbols[at], symbols[at + 1] = both[:, 0], both[:, 1]
    return symbols.astype("<u4")


class LibraryEncoder(WordEncoder):
    """Ids of whole texts by the tokenizers library, which is asked for words not met before, many at a time.

    The tokenizer must lower-case texts, split them at white space and between letters and signs, and mark the
    end of each piece of a word, as ``word_bpe_49k.json`` does.
    """

    together, remembered = 4_000_000, 800_000

    def __init__(self, tokenizer: str) -> None:
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_truncation(), self.library.no_padding()
        suffix, vocab = json.loads(tokenizer)["model"]["end_of_word_suffix"], self.library.get_vocab()
        self.ends_piece = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_piece[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        # The same model without the steps that leave the letters a to z as they are.
        self.letters = Tokenizer(self.library.model)
        self.letters.pre_tokenizer = WhitespaceSplit()
        super().__init__(t.content for t in self.library.get_added_tokens_decoder().values())

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def piece_ends(self, ids: np.ndarray) -> np.ndarray:
        """Where the pieces of words start and end among the ids."""
        return np.concatenate([[0], np.flatnonzero(self.ends_piece[ids]) + 1])

    def word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, found in one call for those of letters a to z and one for the others."""
        plain = [w.isalpha() for w in words]  # of bytes: only A to Z and a to z
        letters = iter(self.letter_ids([w for w, p in zip(words, plain) if p]))
        others = iter(self.other_ids([w for w, p in zip(words, plain) if not p]))
        return [next(letters if p else others) for p in plain]

    def letter_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of letters a to z, each of which is one piece."""
        ids = np.array(self.letters.encode_batch_fast([b" ".join(words).lower().decode()], add_special_tokens=False)[0].ids, "<u4")
        raw, cuts = ids.tobytes(), (4 * self.piece_ends(ids)).tolist()
        return [raw[a:b] for a, b in pairwise(cuts)]

    def other_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of any words, divided where the words' pieces end."""
        texts = [w.decode() for w in words]
        ids = self.ids(" ".join(texts))
        if len(words) == 1:
            return [ids.tobytes()]
        ends = self.piece_ends(ids)
        last = np.cumsum([0, *(len(PIECES(lower_case(t))) for t in texts)])
        if last[-1] != len(ends) - 1:  # the library sees some rare letter in another way
            half = len(words) // 2
            return self.other_ids(words[:half]) + self.other_ids(words[half:])
        raw, cuts = ids.tobytes(), (4 * ends[last]).tolist()
        return [raw[a:b] for a, b in pairwise(cuts)]

    def marked_ids(self, text: bytes) -> bytes:
        return self.ids(text.decode()).tobytes()


@lru_cache(maxsize=2)
def library_encoder(tokenizer: str) -> LibraryEncoder:
    """The encoder of a tokenizer file's text, kept with its remembered words while the worker lives."""
    return LibraryEncoder(tokenizer)


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token files of ``docs`` to a new folder, in ascending order of id (null ids first).

    Null and empty texts have only the end id. Rows that share an id follow each other.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    first_rule = Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True)

    def block(part: int, number: int, doc_ids: list, texts: list[bytes]) -> dict:
        ids = np.frombuffer(b"".join(texts), "<u4")
        symbols, rules = compress(ids, end_id, first_rule)
        # The end id may also occur within a text, so documents are found by their lengths.
        lengths = rule_lengths(rules, first_rule)
        sizes = np.array([len(t) // 4 for t in texts])
        expanded = np.cumsum(np.where(symbols < first_rule, 1, lengths[np.where(symbols < first_rule, 0, symbols.astype(np.int64) - first_rule)] if len(lengths) else 1))
        ends = np.searchsorted(expanded, np.cumsum(sizes)) + 1
        return {"part": part, "block": number, "tokens": len(ids), "doc_ids": doc_ids, "n_tokens": sizes.tolist(), "ends": ends.tolist(), "first_rule": first_rule,
                "symbols": symbols.tobytes(), "rules": rules.tobytes(), "lengths": lengths.tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer.value).encode_all
        end, part, number = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(t.as_py() or b"" for t in batch.column(1))):
                doc_ids.append(doc_id), texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([block(part, number, doc_ids, texts)], schema)
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield pa.RecordBatch.from_pylist([block(part, number, doc_ids, texts)], schema)

    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("tokens", pa.int64()), ("doc_ids", longs), ("n_tokens", ints), ("ends", ints), ("first_rule", pa.int32()), ("symbols", pa.binary()), ("rules", pa.binary()), ("lengths", pa.binary())])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, BLOCK_SCHEMA).write.parquet(folder)


def document_tokens(block: dict, k: int) -> np.ndarray:
    """The ids of the k-th document of a block, decoded without the others."""
    symbols = np.frombuffer(block["symbols"], "<u4")[block["ends"][k - 1] if k else 0 : block["ends"][k]]
    return expand(symbols, np.frombuffer(block["rules"], "<u4").reshape(-1, 2), block["first_rule"])


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {n: c[row].as_py() for n, c in zip(batch.schema.names, batch.columns)}
                symbols, rules = np.frombuffer(block["symbols"], "<u4"), np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
                ids = expand(symbols, rules, block["first_rule"]).tobytes()
                sizes = np.array(block["n_tokens"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                same = [np.full(len(sizes), block[n], np.int32) for n in ("part", "block")]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in same] + [pa.array(block["doc_ids"], pa.int64()), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())], ["part", "block", "doc_id", "within", "n_tokens", "ids_crc32"])

    docs = blocks.select("part", "block", "doc_ids", "n_tokens", "first_rule", "symbols", "rules").mapInArrow(run, "part int, block int, doc_id long, within long, n_tokens long, ids_crc32 long")
    # Where parts and blocks start: one row per part for the first window, the blocks of one part for the second.
    before = (Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(*before)), F.lit(0)).alias("part_start"))
    own = blocks.select("part", "block", F.coalesce(F.sum("tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(*before)), F.lit(0)).alias("block_start"))
    starts = own.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("block_start"))
    return docs.join(starts, ["part", "block"]).select("doc_id", (F.col("block_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
