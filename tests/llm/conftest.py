import os

import pytest
from pyspark.sql import types as T

DOCS = T.StructType([T.StructField(n, t) for n, t in (("doc_id", T.LongType()), ("text", T.StringType()), ("lang", T.StringType()), ("source", T.StringType()), ("key", T.StringType()), ("size", T.StringType()))])

#: Made up for the tests: nulls, empty texts, white space only, signs only, repeated rows, long words and texts.
ODD_TEXTS = [
    None, "", " \t\n", "a", "A b", "a  b", "a\tb", " a b", "the the the the", "The cat, it's 12 o'clock!!", "the cat, it's 12 o'clock!!",
    "x" * 3000, "<|endoftext|>", "so<|endoftext|> so", "ÉCOLE été École", "\x1c\x85   z", "日本語 テキスト", "ΑΣ Σ", "½ Ⅷ ٣", "🙂🙂 ok", "word " * 5000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts and two columns whose names the operators use themselves."""
    langs, sources = ["en", "fr", None], ["a", "b", None, "z"]
    rows = [(k, text, langs[k % 3], sources[k % 4], "key", "size") for k, text in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "a b", "en", "a", None, None)], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def stored_docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
