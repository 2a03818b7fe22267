import zlib

import numpy as np
from tokenizers import Tokenizer

from gaugeflow.llm import token_files as tf
from gaugeflow.session import fresh_folder


def test_files_give_back_the_ids(spark, tokenizer_file, odd_docs, stored_docs, no_docs, monkeypatch):
    library = Tokenizer.from_file(tokenizer_file)
    library.no_truncation(), library.no_padding()
    for docs in (odd_docs, stored_docs, no_docs):
        folder = fresh_folder(spark, "token-files")
        tf.write(docs, folder, tokenizer_file)
        rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r))
        start, expected = 0, []
        for doc_id, text in rows:
            ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
            expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert sorted(map(tuple, tf.read(spark, folder).collect()), key=lambda r: r[1]) == expected


def test_grammar_round_trip_and_single_documents(monkeypatch):
    monkeypatch.setattr(tf, "LEAST_COUNT", 2)
    rng = np.random.default_rng(2)
    for size, kinds in ((0, 5), (1, 5), (5000, 3), (5000, 200)):
        ids = rng.integers(1, kinds + 1, size)
        symbols, rules = tf.compress(ids, 1, 1000)
        assert tf.expand(symbols, rules, 1000).tolist() == ids.tolist()
        assert size < 5000 or len(symbols) < size
        lengths = tf.rule_lengths(rules, 1000)
        assert [len(tf.expand(np.array([1000 + k]), rules, 1000)) for k in range(len(rules))] == lengths.tolist()


def test_later_passes_look_only_where_a_pair_may_be_frequent(monkeypatch):
    looked, find = [], tf._frequent_pairs
    monkeypatch.setattr(tf, "_frequent_pairs", lambda left, right: looked.append(len(left)) or find(left, right))
    rng = np.random.default_rng(5)
    # One phrase that comes back among ids that hardly ever meet twice.
    ids = np.concatenate([np.append(rng.integers(10, 40_000, 400), [2, 3, 4, 5]) for _ in range(100)])
    symbols, rules = tf.compress(ids, 1, 50_000)
    assert tf.expand(symbols, rules, 50_000).tolist() == ids.tolist()
    assert len(symbols) == len(ids) - 300
    assert looked[0] == len(ids) - 1 and max(looked[1:]) < 1000


def test_one_document_of_a_block(spark, tokenizer_file, stored_docs):
    folder = fresh_folder(spark, "token-files")
    tf.write(stored_docs, folder, tokenizer_file)
    for row in spark.read.parquet(folder).collect():
        block = row.asDict()
        symbols, rules = np.frombuffer(block["symbols"], "<u4"), np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
        whole = tf.expand(symbols, rules, block["first_rule"])
        at = 0
        for k, size in enumerate(block["n_tokens"]):
            assert tf.document_tokens(block, k).tolist() == whole[at : at + size].tolist()
            at += size
