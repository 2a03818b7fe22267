import hashlib
import re
from collections import defaultdict

from gaugeflow.llm.exact_dedup import exact_groups, split_buckets


def brute(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")].append(r["doc_id"])
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def same(docs, **options):
    assert sorted(map(tuple, exact_groups(docs, **options).collect()), key=repr) == brute(docs.collect())


def test_groups_equal_texts(stored_docs, odd_docs, no_docs):
    same(odd_docs)
    same(no_docs)
    same(stored_docs, bucket_texts=20)


def test_colliding_hashes_are_told_apart(stored_docs, odd_docs):
    same(odd_docs, hash_bits=1)
    same(stored_docs, hash_bits=3, bucket_texts=20)


def test_directory_doubles_until_buckets_fit():
    directory = dict(split_buckets({0: 5, 1: 5, 2: 1, 7: 30}, 6, max_depth=3))
    assert sorted(directory) == list(range(8))
    sizes = defaultdict(int)
    for slot, rows in {0: 5, 1: 5, 2: 1, 7: 30}.items():
        sizes[directory[slot]] += rows
    assert sorted(sizes.values()) == [1, 5, 5, 30]  # one slot cannot be split further
    assert len({directory[4], directory[5]}) == 1
    assert [directory[s] for s in range(8)] == sorted(directory.values())
