"""From raw documents to token ids: language filter, exact and near de-duplication, source mix, encoding.

Each stage takes (spark, docs, tables_root) and returns a DataFrame. ``run`` writes each stage's result
as Parquet to the shared folder and gives it to the next. All stages but the last return the columns
of the documents table. Rows are told apart by themselves, not by their ids, which may be missing or
repeated: every distinct text stays once. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from gaugeflow.llm import bpe, exact_dedup, language, mixing, simhash
from gaugeflow.llm.queries import tokenizer_file
from gaugeflow.session import fresh_folder


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back."""
    folder = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and that column's name; ids may be missing or repeated.

    The number is made of the row's file and its place there, so it is the same whenever the row is read
    again, however the files are split. Rows that do not come straight from files are written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = _written(docs, "rows")
    number, file = max(docs.columns, key=len) + "_", max(docs.columns, key=len) + "__"
    # As many names as the driver has listed to read the files.
    names = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    files = docs.sparkSession.createDataFrame([(name, k << 33) for k, name in enumerate(names)], f"`{file}` string, `{number}` long")
    placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(f"{file}_"))
    joined = placed.join(F.broadcast(files), file)
    return joined.select(*docs.columns, (F.col(number) + F.col(f"{file}_")).alias(number)), number


def _without(docs: DataFrame, number: str, dropped: DataFrame) -> DataFrame:
    """The rows whose number is not in ``dropped``, which is written so that its size is known: few are broadcast."""
    return docs.join(dropped.select(F.col("doc_id").alias(number)), number, "left_anti").drop(number)


def known_language(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents whose language is clear; null and empty texts go."""
    classify = language.classifier(spark, language.learn(docs))
    return docs.where(classify(F.col("text"))["accepted"])


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """The first row of each group of equal texts; null counts as an empty text."""
    rows, number = _numbered(docs)
    return _without(rows, number, exact_dedup.write_repeated(rows, fresh_folder(spark, "repeated"), id_col=number))


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """The first row of each group of near duplicates."""
    rows, number = _numbered(docs)
    groups = simhash.near_groups(rows, id_col=number, shingle_words=3, radius=2)
    return _without(rows, number, _written(groups.where("doc_id != component_id").select("doc_id"), "near"))


def training_mix(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, in training order."""
    return mixing.in_training_order(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """The token ids of each document of the mix."""
    return bpe.encode(docs, tokenizer_file())


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("source_mix", training_mix),
    ("encode", token_ids),
]


def in_written_order(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a Parquet folder as they were written; a plain read takes large files first."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    return spark.read.parquet(folder).orderBy(part, "_metadata.file_name", "_metadata.row_index")


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """All stages over the whole documents table, in training order."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_root).write.parquet(f"{folder}/{name}")
        ordered = name in ("source_mix", "encode")
        docs = in_written_order(spark, f"{folder}/{name}") if ordered else spark.read.parquet(f"{folder}/{name}")
    return docs
