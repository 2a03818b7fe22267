import random

import numpy as np
from tokenizers import Tokenizer

from gaugeflow.llm.bpe import Bpe, decode, encode, read_tokenizer


def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation(), tokenizer.no_padding()
    return tokenizer


def test_same_ids_and_text_as_the_library(spark, tokenizer_file, odd_docs, stored_docs, no_docs):
    tokenizer = library(tokenizer_file)
    for docs in (odd_docs, stored_docs.select("doc_id", "text")):
        texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
        found = decode(encode(docs, tokenizer_file), tokenizer_file).collect()
        assert sorted(found, key=repr) == sorted(encode(docs, tokenizer_file, decoded=True).collect(), key=repr)
        assert len(found) == docs.count()
        for r in found:
            ids = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids
            assert (np.frombuffer(r["ids"], "<u4").tolist(), r["n_tokens"]) == (ids, len(ids))
            assert r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert decode(encode(no_docs, tokenizer_file), tokenizer_file).count() == 0


def test_random_texts(tokenizer_file):
    tokenizer, bpe, rng = library(tokenizer_file), Bpe(read_tokenizer(tokenizer_file)), random.Random(5)
    signs = "abcdefghijklmnopqrstuvwxyzABCDSTM'''  \n.,!12éÉßñçÀ̧́İıſKΣσςяЖ字かハ한½²Ⅳ٣  ​­😀"
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randrange(30)))
        assert np.frombuffer(bpe.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
