"""The operators of this package applied to the stored tables, whole, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gaugeflow.llm import bpe, exact_dedup, language, lexical_search, license_scan, main_text, mixing, quality, secret_scan, simhash, token_files, vector_links
from gaugeflow.session import fresh_folder, work_root


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    work_root(spark)  # the operators keep intermediate rows in the shared folder
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure models on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out third."""
    docs = table(spark, root, "documents")
    dictionaries = language.learn(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs, dictionaries).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    both = bpe.encode(table(spark, root, "documents"), tokenizer_file(), decoded=True)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by 3-word SimHash within 2 bits."""
    return simhash.near_groups(table(spark, root, "documents"), shingle_words=3, radius=2)


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return exact_dedup.exact_groups(table(spark, root, "documents"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document the training mix takes, and when."""
    return mixing.mix(table(spark, root, "documents")).orderBy("position", "doc_id")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = secret_scan.scan(table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = listed(F.filter("spans", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *[of(k).alias(f"n_{k}") for k in secret_scan.KINDS], F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labelled documents outside the held-out third."""
    docs = table(spark, root, "documents")
    weights = quality.train(*quality.sample(docs.where(~held_out(F.col("doc_id"))), table(spark, root, "labels"), "quality"))
    return quality.quality(docs, weights).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document written to token files, and its place, length and checksum as read back from them."""
    folder = fresh_folder(spark, "token-files")
    token_files.write(table(spark, root, "documents"), folder, tokenizer_file())
    return token_files.read(spark, folder)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    return table(spark, root, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored embeddings linked by a cosine of at least 0.95."""
    return vector_links.link_vectors(table(spark, root, "embeddings"), threshold=0.95)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Where every document names a license, and the labels of the licenses."""
    found = license_scan.scan(table(spark, root, "documents"))
    phrases = F.filter("blocks", lambda b: b["phrase"])

    def labels(blocks: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")

    starts = F.transform(phrases, lambda b: b["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["containment"])), F.lit(0.0)).alias("score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))
