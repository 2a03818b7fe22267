"""The columns that the queries over the stored tables add to what their operators return."""

import hashlib
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from gaugeflow.llm import queries


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r["doc_id"]: r["text"] or "" for r in queries.table(spark, root, "documents").collect()}


def _plain(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_digests_of_token_ids(spark, root, texts, tokenizer_file):
    tokenizer, start = _plain(tokenizer_file), 0
    encoded = {r["doc_id"]: r for r in queries.encoded_documents(spark, root).collect()}
    stored = {r["doc_id"]: r for r in queries.stored_tokens(spark, root).collect()}
    assert encoded.keys() == stored.keys() == texts.keys()
    for doc in sorted(texts):
        ids = tokenizer.encode(texts[doc], add_special_tokens=False).ids
        found = encoded[doc]
        assert found["n_tokens"] == len(ids) and found["ids_sha256"] == _sha(struct.pack(f"<{len(ids)}I", *ids))
        assert found["decoded_sha256"] == _sha(tokenizer.decode(ids, skip_special_tokens=False).encode())
        ids.append(1)
        found = stored[doc]
        assert (found["start"], found["n_tokens"], found["ids_crc32"]) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_places_of_credentials(spark, root, texts):
    found = {r["doc_id"]: r for r in queries.document_secrets(spark, root).collect()}
    patterns = {
        "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}
    for doc, text in texts.items():
        spans = [(m.start(), place, kind, m.end()) for place, (kind, (pattern, least)) in enumerate(patterns.items()) for m in re.finditer(pattern, text) if len(m[1]) >= least]
        assert found[doc]["base_sha256"] == _sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)).encode())
        assert [found[doc][f"n_{kind}"] for kind in patterns] == [sum(s[2] == kind for s in spans) for kind in patterns]
        assert {f"{kind}:{start}:{end}" for start, _, kind, end in spans} <= set(found[doc]["spans"].split(","))


def test_equal_texts_and_license_phrases(spark, root, texts):
    groups, licenses = ({r["doc_id"]: r for r in q(spark, root).collect()} for q in (queries.equal_documents, queries.document_licenses))
    by_text = {}
    for doc in sorted(texts):
        by_text.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", texts[doc]), []).append(doc)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for text, docs in by_text.items():
        for doc in docs:
            found = groups[doc]
            assert (found["keep_id"], found["group_size"], found["kept"], found["text_sha256"]) == (docs[0], len(docs), doc == docs[0], _sha(text.encode()))
    for doc, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(phrase)]) == phrase]
        found = licenses[doc]
        assert (found["n_words"], found["n_base"], found["base_labels"]) == (len(words), len(places), ",".join(sorted({p[1] for p in places})))
        assert (found["first_word"], found["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_learned_queries_name_the_documents_kept_from_learning(spark, root, texts):
    for query in (queries.document_languages, queries.document_quality):
        rows = query(spark, root).collect()
        assert {r["doc_id"]: r["held_out"] for r in rows} == {doc: zlib.crc32(str(doc).encode()) % 3 == 1 for doc in texts} and len(rows) == len(texts)
        assert all(0 <= r["score"] <= 1 for r in rows)
