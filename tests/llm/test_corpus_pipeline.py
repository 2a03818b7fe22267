import random
import re
from collections import Counter

import corpus_pipeline
from gaugeflow.llm.simhash import fingerprint


def test_stages_keep_the_columns_and_drop_copies(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs_after = stage(spark, docs, root).checkpoint()
        assert docs_after.columns == docs.columns, name
        docs, _ = docs_after, sizes.append(docs_after.count())
    assert sizes[0] >= sizes[1] > sizes[2] >= sizes[3]
    assert corpus_pipeline.run(spark, root).count() == sizes[4]


def test_odd_documents(spark, odd_docs, no_docs):
    for start in (odd_docs, no_docs):
        docs = start
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "").checkpoint()
        assert (docs.count() == 0) == (start is no_docs)


def test_every_distinct_text_stays_once(spark):
    """Rows with repeated, shared and missing ids; copies go, different texts stay."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["sun", "rain", "wind", "snow", "fog", "hail", "dew", "ice"], k=40)) for _ in range(60)] + ["", None]
    rows = [(rng.choice([None, k, k // 2, 7]), t and t.replace(" ", rng.choice([" ", "  ", "\n"])), "x") for k, t in enumerate(texts * 3)]
    rows += rows[:40]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    exact = corpus_pipeline.distinct_texts(spark, docs, "").collect()
    assert Counter(re.sub(r"\s+", " ", r["text"] or "") for r in exact) == Counter({t or "" for t in texts})
    assert {tuple(r) for r in exact} <= {tuple(r) for r in rows}
    near = corpus_pipeline.distinct_contents(spark, docs, "").collect()
    prints = {fingerprint((t or "").encode(), 3) for t in texts}
    apart = min((a ^ b).bit_count() for a in prints for b in prints if a != b)
    assert apart > 2 and Counter(fingerprint((r["text"] or "").encode(), 3) for r in near) == Counter(prints)
