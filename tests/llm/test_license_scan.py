import random
import re

from gaugeflow.llm.license_scan import NOTICES, PHRASES, scan

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(text, threshold=0.8):
    """(label, first word, last word, phrase), with every template against every block."""
    found, text = [], words(text)
    for phrase, label in PHRASES.items():
        size = len(phrase.split())
        found += [(label, k, k + size - 1, True) for k in range(len(text)) if text[k : k + size] == phrase.split()]
    for notice, label in NOTICES.items():
        template = words(notice)
        for start in range(0, len(text), len(template)):
            end = min(start + 2 * len(template), len(text))
            if len(set(template) & set(text[start:end])) >= threshold * len(set(template)) - 1e-9:
                found.append((label, start, end - 1, False))
    return sorted(found)


def listed(row):
    return sorted((b["label"], b["first_word"], b["last_word"], b["phrase"]) for b in row["blocks"])


def test_as_brute_force(spark, stored_docs, odd_docs, no_docs):
    rng = random.Random(2)
    notices = [*NOTICES, *PHRASES, "MIT  License\nmit license", "apache-license general public", "é mit license é"]
    mixed = []
    for k in range(200):
        text = rng.choice(notices).split()
        for _ in range(rng.randrange(8)):  # some words changed, so that texts lie on both sides of the threshold
            text[rng.randrange(len(text))] = rng.choice(["the", "software", "x", "license"])
        mixed.append((k, " ".join(["word"] * rng.randrange(60) + text + rng.choice(notices).split()[:9])))
    for docs in (spark.createDataFrame(mixed, "doc_id long, text string"), stored_docs, odd_docs):
        texts, found = {r["doc_id"]: r["text"] for r in docs.collect()}, scan(docs).collect()
        assert len(found) == docs.count()
        for r in found:
            assert r["n_words"] == len(words(texts[r["doc_id"]])) and listed(r) == brute_force(texts[r["doc_id"]])
    assert scan(no_docs).count() == 0
