import re
from collections import defaultdict

import pytest

from gaugeflow.llm.mixing import in_training_order, mix, moment


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share by weight, cut what is over the limits and share it again, until none is over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    total, target, free = sum(sizes.values()), dict.fromkeys(names, 0.0), set(names)
    while True:
        left = total - sum(target[s] for s in names if s not in free)
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in over}
        free -= over


def test_targets_and_taken_words(stored_docs, odd_docs):
    for docs in (stored_docs, odd_docs):
        rows = docs.collect()
        source = {r["doc_id"]: r["source"] for r in rows}
        sizes = defaultdict(int)
        for r in rows:
            sizes[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        target, taken = plain_targets(sizes), defaultdict(int)
        found = mix(docs, slice_rows=7).collect()
        assert len(found) == len(rows)
        for r in found:
            name = source[r["doc_id"]]
            assert r["source_size"] == sizes[name] and r["target"] == pytest.approx(target[name])
            assert 0 <= r["taken"] <= 3 * r["size"] and (r["reads"] > 0) == (r["taken"] > 0) == (r["position"] is not None)
            assert r["position"] is None or 0 <= r["position"] <= 1
            taken[name] += r["taken"]
        assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
        assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, mix(docs.repartition(5), slice_rows=7).collect()), key=repr)


def test_empty_table_and_training_order(no_docs, stored_docs):
    assert mix(no_docs).count() == 0
    order = in_training_order(stored_docs)
    reads = {r["doc_id"]: r["reads"] for r in mix(stored_docs).collect() if r["reads"]}
    found = defaultdict(int)
    for r in order.collect():
        found[r["doc_id"]] += 1
    assert order.columns == stored_docs.columns and found == reads


def test_moment_inverts_the_demand(spark):
    from pyspark.sql import functions as F

    rows = spark.range(0, 101).select((F.col("id") / 100).alias("share"))
    for a, b in ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5)):
        for r in rows.select("share", moment(F.col("share"), F.lit(a), F.lit(b)).alias("t")).collect():
            assert a * r["t"] + (b - a) * r["t"] ** 2 / 2 == pytest.approx(r["share"] * (a + b) / 2)


def test_every_read_follows_the_weight(spark):
    """Source a is read three times, at a weight that rises from 0.5 to 1.5."""
    docs = spark.createDataFrame([(k, "a" if k < 200 else "b", "one two") for k in range(2000)], "doc_id long, source string, text string")
    rows = in_training_order(docs, weights=(3, 7), ramps=((0.5, 1.5), (1.5, 0.5))).collect()
    counts = [sum(r["source"] == "a" for r in rows[k * len(rows) // 4 : (k + 1) * len(rows) // 4]) for k in range(4)]
    assert sum(counts) == 600 and counts == sorted(counts) and counts[3] > 2 * counts[0] > 0


def test_documents_without_an_id_are_read(spark):
    docs = spark.createDataFrame([(None if k % 2 else k, "a", f"text {k}") for k in range(100)], "doc_id long, source string, text string")
    assert sorted(r["text"] for r in in_training_order(docs).collect()) == sorted(f"text {k}" for k in range(100))
