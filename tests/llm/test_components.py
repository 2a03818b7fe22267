import random

from gaugeflow.llm.components import components


def test_chain_star_and_random_links(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, 7)]
    root = {n: n for pair in links for n in pair}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: r for n, r in root.items() if n in found} and {n for n, r in root.items() if n != r} <= set(found)
