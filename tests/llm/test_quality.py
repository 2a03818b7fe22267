import numpy as np
from pyspark.sql import functions as F

from gaugeflow.llm.quality import ngram_rows, quality, sample, train


def test_held_out_accuracy_and_odd_texts(spark, data_dir, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    kept = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    texts, marks = sample(docs.where(~kept), labels, "quality")
    known = docs.where(~kept).join(labels, "doc_id").where("quality is not null").count()
    assert 0.8 * known <= len(texts) <= known  # one for each value of the hash
    weights = train(texts, marks)
    found = quality(docs.where(kept), weights).join(labels.where("quality is not null"), "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in found) / len(found) > 0.95
    odd = quality(odd_docs, weights).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in odd)
    assert quality(no_docs, weights).count() == 0
    assert {r["score"] for r in quality(odd_docs, train(*sample(no_docs, labels, "quality"))).collect()} == {0.5}


def test_rows_follow_words_not_their_place():
    counts = lambda text: np.bincount(ngram_rows(text), minlength=1 << 16)
    assert (counts(b"one two") != counts(b"  one two")).sum() <= 6  # only the byte n-grams with the added space
    assert len(ngram_rows(b"one one one")) == len(ngram_rows(b"abc def ghi"))
    assert len(ngram_rows(b" \n ")) == 0
