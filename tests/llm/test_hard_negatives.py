import math
import random

import numpy as np
from pyspark.sql import functions as F

from gaugeflow.llm.hard_negatives import Tree, mine, tiles

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, positives=5, negatives=10):
    whole = {}
    for r in rows:
        vector = r["embedding"]
        if r["vec_id"] is not None and r["label"] is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[r["vec_id"]] = (r["label"], [math.floor(256 * x) for x in vector])
    found = set()
    for a, (label, anchor) in whole.items():
        if a % 10:
            continue
        near = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other == label) for i, (other, v) in whole.items() if i != a and len(v) == len(anchor))
        for p, positive, _ in [n for n in near if n[2]][:positives]:
            fit = [n for n in near if not n[2] and 30 * -p <= 100 * -n[0] <= 90 * -p]
            found |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(fit[:negatives])}
    return found


def mined(table):
    rows = [tuple(r) for r in mine(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_as_brute_force(spark, data_dir, monkeypatch):
    stored = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    assert (expected := brute_force(stored.collect())) and mined(stored) == expected
    rng, inf, nan = random.Random(4), float("inf"), float("nan")
    odd = [None, [], [None, 1.0], [nan, 1.0], [inf, 0.0], [0.0, 0.0], [1.0], [1.0, 2.0, 3.0], [-1.0, -2.0]]
    # Many ties: few different vectors, and a third of all rows alike.
    rows = [(k, odd[k % len(odd)] if k % 3 == 0 else [1.0, 1.0] if k % 3 == 1 else [rng.randrange(-3, 9) / 4, rng.randrange(9) / 4], k % 4 or None, "x") for k in range(900)]
    made = spark.createDataFrame([*rows, (None, [1.0, 1.0], 1, "x")], SCHEMA)
    monkeypatch.setattr("gaugeflow.llm.hard_negatives.SHARD", 200)
    assert (expected := brute_force(made.collect())) and mined(made) == expected
    assert not mined(made.where("false"))


def test_boxes_outside_the_window_are_not_opened():
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(5000, 3)) * 100)
    assert sorted(np.concatenate(tiles(rows)).tolist()) == list(range(5000)) and max(map(len, tiles(rows))) <= 64
    ids, labels, anchor, opened = np.arange(5000), np.zeros(5000, np.int64), np.array([50.0, -20.0, 10.0]), []
    tree = Tree(ids, labels, rows)

    def score(box):
        opened.append(box)
        return tree.ids[box], tree.rows[box] @ anchor

    own = [(least[0], most[0]) for least, most in tree.intervals(anchor[None])]
    products = rows @ anchor
    expected = sorted(((int(p), i) for i, p in enumerate(products) if 2000 <= p <= 3000), key=lambda r: (-r[0], r[1]))[:7]
    assert tree.search(own, score, 7, 2000, 3000) == expected and len(opened) < len(tree.leaves) / 2
