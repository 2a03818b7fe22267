import math
import random

import numpy as np

from gaugeflow.llm import vector_links as vl


def brute(rows):
    good = {}
    for i, v in rows:
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            good[i] = np.array(v, float) / np.linalg.norm(v)
    near = {i: {j for j in good if j != i and len(good[i]) == len(good[j]) and good[i] @ good[j] >= 0.95} for i in good}
    root = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i in near:
            low = min([root[i], *(root[j] for j in near[i])])
            changed |= low != root[i]
            root[i] = low
    return {i: (len(near.get(i, ())), root[i], root[i] == i) for i, _ in rows}


def test_groups_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vl, "BLOCK", 40)
    rng = random.Random(8)
    center = [rng.gauss(0, 1) for _ in range(16)]
    rows = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(300)]
    rows += [[x + rng.gauss(0, 0.05) for x in center] for _ in range(150)] + [center] * 5 + [[3 * x for x in center]]
    rows += [[x + rng.gauss(0, 0.05) for x in r] for r in rows[:40]]
    rows += [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1.0] * 15 + [None]]
    rows = [(7 * k - 50, r) for k, r in enumerate(rows)]
    frame = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], "vec_id long, embedding array<float>, vector string, root string")
    expected = brute([(r["vec_id"], r["embedding"]) for r in frame.collect()])
    found = {r["vec_id"]: tuple(r)[1:] for r in vl.link_vectors(frame).collect()}
    assert found == expected
    assert vl.link_vectors(frame.limit(0)).count() == 0
    monkeypatch.setattr(vl, "MOST_ROUNDS", 0)  # a search that finds too little is made up for by comparing all
    assert {r["vec_id"]: tuple(r)[1:] for r in vl.link_vectors(frame).collect()} == expected


def test_recall_on_stored_vectors(spark, data_dir):
    frame = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    expected = brute([(r["vec_id"], r["embedding"]) for r in frame.collect()])
    found = {r["vec_id"]: tuple(r)[1:] for r in vl.link_vectors(frame).collect()}
    assert len(found) == len(expected)
    links = sum(n for n, *_ in expected.values())
    assert sum(found[i][0] for i in found) >= 0.98 * links and all(found[i][0] <= expected[i][0] for i in found)
    assert sum(found[i][1] == expected[i][1] for i in found) >= 0.99 * len(found)


def unit(v):
    return v / np.linalg.norm(v, axis=-1, keepdims=True)


def beside(rng, rows, cosine):
    """For each unit vector another one at this cosine."""
    aside = rng.normal(size=rows.shape)
    return cosine * rows + (1 - cosine**2) ** 0.5 * unit(aside - (aside * rows).sum(-1, keepdims=True) * rows)


def test_links_between_tight_groups(spark):
    rng = np.random.default_rng(5)
    center = unit(rng.normal(size=(1, 64)))
    groups = [unit(c + rng.normal(scale=0.002, size=(50, 64))) for c in (center, beside(rng, center, 0.96))]
    rows = list(enumerate(np.concatenate([*groups, rng.normal(size=(500, 64))]).tolist()))
    found = {r["vec_id"]: tuple(r)[1:] for r in vl.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == brute(rows) and found[99] == (99, 0, False)


def test_rare_links_in_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(vl, "BESIDE", 8)  # as few beside each other as in a much larger table
    rng = np.random.default_rng(6)
    rows = unit(rng.normal(size=(20_000, 64)))
    rows = np.concatenate([rows, beside(rng, rows[:40], 0.955)])
    found = vl.link_vectors(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>"))
    assert found.where("n_links = 1").count() >= 78
