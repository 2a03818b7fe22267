"""Language identification by compression.

Text compresses best with a dictionary of its own language. From each language a bounded sample of
labelled documents becomes a raw-content dictionary for zstandard; a text gets the language whose
dictionary makes it smallest. It is rejected when another one comes close, as for junk and languages
without a dictionary, and when another one is clearly better for a part of it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

UNDETERMINED = "und"
LEVEL = 6
#: Bytes compressed at a time: a dictionary helps only text close to it.
BLOCK_BYTES = 1024
#: What the best dictionary must save over the next, as a share of the compressed size: texts in a learned
#: language mostly reach 0.1 and a few only 0.03, random letters and other languages stay below 0.02.
CLEAR = 0.03
#: What another dictionary must save for a block to be in another language, and the share of such blocks
#: from which a text counts as mixed; a quoted passage leaves a text clean.
OTHER, MIXED = 0.05, 0.4
#: Everything of the ASCII range that is no lower-case letter becomes a space.
LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
#: Shorter texts are repeated up to this size: zstandard leaves blocks as they are when they save it little.
SHORT_BYTES = 200
HAS_LETTER = regex.compile(r"\p{L}").search


def prepared(text: str) -> bytes:
    """Lower-case words without digits and signs, which tell nothing about the language."""
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", docs_per_lang: int = 256, chars_per_doc: int = 2048) -> dict[str, bytes]:
    """A dictionary for each language, of at most ``docs_per_lang`` x ``chars_per_doc`` characters.

    The documents are picked by a hash of their id, so the pick is the same in each run and its size
    does not depend on that of the corpus.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    order = F.xxhash64(F.col(id_col))
    picks = labelled.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col), F.pmod(order, F.lit(docs_per_lang))).agg(F.min(order).alias("pick"))
    wanted = [r["pick"] for r in picks.select("pick").collect()]
    pieces = known.where(order.isin(wanted)).select(F.col(lang_col).alias("lang"), order.alias("at"), F.substring(F.col(text_col), 1, chars_per_doc).alias("piece"))
    found: dict[str, list[str]] = {}
    for row in sorted(pieces.collect()):
        found.setdefault(row["lang"], []).append(row["piece"])
    return {lang: b" ".join(map(prepared, texts)) for lang, texts in sorted(found.items())}


@lru_cache(maxsize=2)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, content in dictionaries:
        # A raw dictionary needs eight bytes; a language without letters gets spaces.
        one = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        one.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=one, write_content_size=False, write_dict_id=False))
    return made


def sizes(text: bytes, dictionaries: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """Compressed bytes of each block of a prepared text with each dictionary."""
    if len(text) < SHORT_BYTES:
        text = (text + b" ") * (SHORT_BYTES // (len(text) + 1) + 1)
    # A short rest stays with the block before it.
    starts = range(0, max(1, len(text) - BLOCK_BYTES // 2), BLOCK_BYTES)
    blocks = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
    return np.array([[len(c.compress(b)) for c in compressors(dictionaries)] for b in blocks], float)


def is_clear(blocks: np.ndarray, min_bytes: int) -> bool:
    """Whether one language is clearly the best for a text, and no other one for much of it."""
    size = blocks.sum(0)
    best = int(size.argmin())
    others, parts = np.delete(size, best), np.delete(blocks, best, 1)
    if not len(others):
        return True
    nearest = parts.min(1)
    foreign = blocks[:, best] - nearest >= OTHER * nearest
    return bool(others.min() - size[best] >= max(min_bytes, CLEAR * size[best]) and foreign.mean() < MIXED)


def classifier(spark: SparkSession, dictionaries: dict[str, bytes], min_bytes: int = 1) -> Callable[[Column], Column]:
    """A function from a text column to (lang_pred, score, accepted).

    ``score`` is near 1 when the best dictionary saves many bytes over the others and 1 / n when n of
    them tie. ``accepted`` is false when the best saves less than ``min_bytes`` or CLEAR over the next,
    when much of the text is in another language, and for ``und``: null texts and texts without a letter. Ties go to the first language in code-point order.
    Without any dictionary every text is ``und``. Whole texts count.
    """
    shared = spark.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def classify(texts: pa.Array) -> pa.Array:
        known, found = shared.value, []
        for text in texts:
            text = text.as_py()
            if not known or text is None or not HAS_LETTER(text):
                found.append((UNDETERMINED, 0.0, False))
                continue
            blocks = sizes(prepared(text), known)
            size = blocks.sum(0)
            best = int(size.argmin())
            over = size - size[best]
            score = float(1 / np.exp2(-np.minimum(over, 1000)).sum())
            found.append((known[best][0], score, is_clear(blocks, min_bytes)))
        langs, scores, accepted = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], ["lang_pred", "score", "accepted"])

    return classify


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 1) -> DataFrame:
    """One row per document, repeated rows included: doc_id and what ``classifier`` finds."""
    found = classifier(docs.sparkSession, dictionaries, min_bytes)(F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
