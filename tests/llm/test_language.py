import random
import string

from pyspark.sql import functions as F

from gaugeflow.llm.language import identify, learn


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    kept = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, learn(docs.where(~kept))).join(docs.where(kept), "doc_id").collect()
    right = [r["lang"] == r["lang_pred"] for r in found]
    assert len(right) > 250 and sum(right) / len(right) > 0.98
    assert sum(r["accepted"] for r in found) / len(found) > 0.99


def test_odd_texts(odd_docs, no_docs, stored_docs):
    known = learn(stored_docs)
    rows = identify(odd_docs, known).collect()
    assert len(rows) == odd_docs.count()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    for r in rows:
        letters = any(c.isalpha() for c in texts[r["doc_id"]] or "")
        assert r["lang_pred"] in known if letters else (r["lang_pred"], r["accepted"]) == ("und", False)
        assert 0 <= r["score"] <= 1
    assert identify(no_docs, known).count() == 0 and learn(no_docs) == {}
    assert {r["lang_pred"] for r in identify(odd_docs, {}).collect()} == {"und"}


def test_junk_mixed_and_unlearned_texts_are_rejected(spark, data_dir):
    """Junk of random letters and texts of two halves are made up for the test; the Finnish one is from the Declaration of Human Rights."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null and text is not null")
    rng, texts = random.Random(3), {}
    for r in docs.orderBy("doc_id").collect():
        texts.setdefault(r["lang"], []).append(r["text"])
    whole = {lang: " ".join(t)[:20_000] for lang, t in texts.items()}
    bad = [" ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 10))) for _ in range(n)) for n in (20, 200, 2000) for _ in range(10)]
    bad += [a[:9000] + " " + b[:9000] for a in whole.values() for b in whole.values() if a != b]
    bad.append("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.")
    rows = list(enumerate(bad + list(whole.values())))
    found = {r["doc_id"]: r["accepted"] for r in identify(spark.createDataFrame(rows, "doc_id long, text string"), learn(docs)).collect()}
    assert [k for k, _ in rows if found[k]] == list(range(len(bad), len(rows)))
