import random
import re

import xxhash

from gaugeflow.llm.components import components
from gaugeflow.llm.simhash import BkTree, fingerprint, near_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def same(docs):
    rows = [r for r in docs.collect() if r["doc_id"] is not None]
    marks = {r["doc_id"]: plain_fingerprint(r["text"]) for r in rows}
    ids = sorted(marks)
    expected = roots(ids, [(a, b) for a in ids for b in ids if a < b and (marks[a] ^ marks[b]).bit_count() <= 2])
    found = near_groups(docs).where("doc_id is not null").collect()
    assert len(found) == len(rows)
    for r in found:
        assert (int(r["fingerprint"], 16), r["component_id"]) == (marks[r["doc_id"]], expected[r["doc_id"]])


def test_near_groups_match_all_pairs(stored_docs, odd_docs, no_docs):
    same(odd_docs)
    same(stored_docs)
    assert near_groups(no_docs).count() == 0


def test_links_up_to_two_bits_and_no_more(spark, monkeypatch):
    # Built texts cannot be steered to given fingerprints, so the link step is tested on its own.
    from gaugeflow.llm.simhash import fingerprint_links

    rng = random.Random(7)
    marks = {rng.getrandbits(64) for _ in range(50)}
    for m in list(marks)[:30]:
        near = m
        for _ in range(8):
            near ^= 1 << rng.randrange(64)
            marks.add(near)
    marks = [m - (1 << 64) if m >> 63 else m for m in sorted(marks)]
    links = components(fingerprint_links(spark.createDataFrame([(m,) for m in marks], "bits long")))
    found = {r["node"]: r["root"] for r in links.collect()}
    expected = roots(marks, [(a, b) for a in marks for b in marks if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2])
    assert {m: found.get(m, m) for m in marks} == expected


def test_long_text_in_parts(monkeypatch):
    text = " ".join(f"w{k % 97}" for k in range(1000)).encode()
    whole = fingerprint(text, 3)
    monkeypatch.setattr("gaugeflow.llm.simhash.HASHES_AT_ONCE", 64)
    assert fingerprint(text, 3) == whole == plain_fingerprint(text.decode())


def test_tree_finds_all_within_the_radius():
    rng = random.Random(1)
    tree, stored = BkTree(), []
    for _ in range(300):
        bits = rng.getrandbits(10)
        assert sorted(set(tree.match_and_add(bits, 2))) == sorted({s for s in stored if (s ^ bits).bit_count() <= 2})
        stored.append(bits)
