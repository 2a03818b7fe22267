import math
import random
import re

from gaugeflow.llm import lexical_search
from gaugeflow.llm.lexical_search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k=10):
    """Every document scored for every query by the formula."""
    texts = [(r["doc_id"], terms(r["text"])) for r in docs if terms(r["text"])]
    total, found = sum(len(t) for _, t in texts), {}
    asked = {}
    for q in queries:
        asked.setdefault(q["item_id"], set()).update(terms(q["text"]))
    holding = {w: sum(w in t for t in map(set, (t for _, t in texts))) for w in set().union(*asked.values())}
    for item, query in asked.items():
        rows = []
        for doc_id, text in texts:
            m = 100 - 90 + 90 * len(text) * len(texts) // total
            score = sum(math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * holding[w] + 1))) * (10**9 * text.count(w) // (1000 * text.count(w) + 8 * m)) for w in query if w in text)
            if score > 0 and doc_id is not None:
                rows.append((-score, doc_id))
        found |= {(item, n + 1): (doc, -score) for n, (score, doc) in enumerate(sorted(rows)[:k])}
    return found


def results(found):
    rows = found.collect()
    by_rank = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rows}
    assert len(by_rank) == len(rows)
    return by_rank


def test_as_brute_force(spark, data_dir, odd_docs, no_docs, monkeypatch):
    stored, items = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("documents", "benchmark"))
    assert results(search(stored, items)) == brute_force(stored.collect(), items.collect())
    asked = spark.createDataFrame([(1, "the CAT a b"), (2, None), (2, "École été"), (3, "word x"), (3, "ok"), (None, "z")], "item_id long, text string")
    assert results(search(odd_docs, asked)) == brute_force(odd_docs.collect(), asked.collect())
    monkeypatch.setattr(lexical_search, "QUERY_WORDS", 3)
    assert results(search(odd_docs, asked)) == brute_force(odd_docs.collect(), asked.collect())
    assert search(no_docs, asked).count() == 0 and search(odd_docs, asked.where("false")).count() == 0


def test_blocks_are_left_packed_without_losing_results(spark):
    rng = random.Random(5)
    rare = [f"rare{k}" for k in range(40)]
    # Frequent words, and rare ones in few documents, so that most blocks of the frequent words cannot matter.
    rows = [(k, " ".join(rng.choices(["the", "of", "and", "so"], k=rng.randrange(1, 40)) + rng.choices(rare, k=rng.random() < 0.05))) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(k, f"the of and {rare[k]} {rare[k + 1]}") for k in range(20)], "item_id long, text string")
    assert results(search(docs, items)) == brute_force(docs.collect(), items.collect())
    vocabulary = frozenset(w.encode() for w in ("the", rare[0]))
    row = lexical_search.index(docs, vocabulary).toArrow().to_pylist()[0]
    segment = lexical_search.Segment(row, lexical_search.Corpus(row["n_docs"], row["n_words"], {e["word"]: e["documents"] for e in row["words"]}))
    segment.best(sorted(vocabulary), 3)
    assert len([b for w, b in segment.unpacked if w == b"the"]) < len(segment.words[b"the"]["last"]) / 2
