"""Find license notices in texts: an exact set-similarity join between text blocks and templates.

A template is a phrase or the opening of a license notice. For a template of n words a text is cut into
blocks of 2n words, one every n words, so any n words in a row lie whole in some block. A block matches when
it has at least ``threshold`` of the template's distinct words (all of them for a phrase).

The words of all templates are ordered by how many documents of the corpus have them, rarest first.
A matching block must then have one of the first words of its template (the prefix filter), have enough
template words at all (length) and enough of them after the first common one (position). Blocks that
pass are compared exactly. The templates are a fixed list, so their index goes to every task.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gaugeflow.llm.words import words

#: Phrases whose words must stand side by side, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Openings of common license notices, and their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This work is licensed under a Creative Commons Attribution International License": "cc",
    "Licensed under CC BY-NC 4.0": "cc",
}
MATCHES = "struct<n_words:long,blocks:array<struct<label:string,first_word:long,last_word:long,containment:double,phrase:boolean>>>"
BLOCK_TYPE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("containment", pa.float64()), ("phrase", pa.bool_())])
MATCH_TYPE = pa.struct([("n_words", pa.int64()), ("blocks", pa.list_(BLOCK_TYPE))])


class Template(NamedTuple):
    label: str
    words: list[bytes]
    phrase: bool
    needed: int  # distinct words that a matching block has at least
    place: dict[int, int]  # word ranks from the rarest on, each with its place in that order


class Index:
    """Templates by the rare words of which a matching block must have one."""

    def __init__(self, documents: dict[bytes, int], threshold: float, phrases: dict[str, str], notices: dict[str, str]):
        listed = [(label, words(text.encode()), phrase) for texts, phrase in ((phrases, True), (notices, False)) for text, label in texts.items()]
        vocabulary = {w for _, template, _ in listed for w in template}
        self.rank = {w: r for r, w in enumerate(sorted(vocabulary, key=lambda w: (documents.get(w, 0), w)))}
        self.templates, self.first = [], {}
        for label, template, phrase in listed:
            ranks = sorted({self.rank[w] for w in template})
            needed = len(ranks) if phrase else max(1, math.ceil(threshold * len(ranks) - 1e-9))
            for r in ranks[: len(ranks) - needed + 1]:
                self.first.setdefault(r, []).append(len(self.templates))
            self.templates.append(Template(label, template, phrase, needed, {r: p for p, r in enumerate(ranks)}))
        self.rare = frozenset(w for w, r in self.rank.items() if r in self.first)

    def matches(self, text: list[bytes]) -> list[tuple]:
        """(label, first word, last word, containment, phrase) of each matching block; for phrases, of each place."""
        if self.rare.isdisjoint(text):
            return []
        known = [(i, r) for i, w in enumerate(text) if (r := self.rank.get(w)) is not None]
        places, ranks = [i for i, _ in known], [r for _, r in known]
        candidates = set()
        for i, r in known:
            for t in self.first.get(r, ()):
                block = i // len(self.templates[t].words)
                candidates.update((t, b) for b in (block - 1, block) if b >= 0)
        found = []
        for t, b in sorted(candidates):
            template = self.templates[t]
            size = len(template.words)
            start, end = b * size, min((b + 2) * size, len(text))
            inside = sorted(set(ranks[bisect_left(places, start) : bisect_left(places, end)]))
            if len(inside) < template.needed:
                continue
            # A candidate has a common word; after the first one, both sides must still hold enough words.
            at = next(q for q, r in enumerate(inside) if r in template.place)
            if min(len(template.place) - template.place[inside[at]], len(inside) - at) < template.needed:
                continue
            common = sum(r in template.place for r in inside)
            if common < template.needed:
                continue
            if template.phrase:
                starts = [s for s in range(start, min(start + size, len(text))) if text[s : s + size] == template.words]
                found += [(template.label, s, s + size - 1, 1.0, True) for s in starts]
            else:
                found.append((template.label, start, end - 1, common / len(template.place), False))
        return found


def template_documents(docs: DataFrame, vocabulary: frozenset[bytes], text_col: str = "text") -> dict[bytes, int]:
    """For each word of the templates, how many documents have it. Only these few counters reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(vocabulary.intersection(words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "documents"])

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word binary, documents long")
    return {bytes(r["word"]): r["documents"] for r in counted.groupBy("word").agg(F.sum("documents").alias("documents")).collect()}


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
         phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, blocks (label, first_word, last_word, containment, phrase).

    Words count from 0. A phrase has an entry for each place where it stands, a notice one for each
    matching block. Null and empty texts have no words and no blocks; repeated rows stay repeated, rows
    without an id are kept, an empty table gives an empty result, and other columns are not read.
    """
    vocabulary = frozenset(w for text in (*phrases, *notices) for w in words(text.encode()))
    index = Index(template_documents(docs, vocabulary, text_col), threshold, phrases, notices)

    def match(texts: pa.Array) -> pa.Array:
        rows, names = [], [f.name for f in BLOCK_TYPE]
        for text in texts:
            found = words(text.as_py())
            rows.append({"n_words": len(found), "blocks": [dict(zip(names, m)) for m in index.matches(found)]})
        return pa.array(rows, MATCH_TYPE)

    matched = docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(match, MATCHES)(F.col(text_col).cast("binary")).alias("found"))
    return matched.select("doc_id", "found.n_words", "found.blocks")
