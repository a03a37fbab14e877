"""From raw documents to packed training sequences, one corpus operator a stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm import language, queries, secret_scan, simhash, substrings
from lapsekit.session import checkpoint_dir


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognisable language; texts that are null or have no letter go.

    Without a labelled text to learn from, no language is known and the letters
    alone decide.  ``_row_number`` is added: a number of its own for every row, since
    ids may be missing or repeated.
    """
    model = language.fit(docs.where(~queries.held_out(F.col("doc_id"))))
    if not model[0]:
        found = docs.where(F.col("text").rlike(r"\p{L}"))
    else:
        found = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)
    return found.withColumn("_row_number", F.monotonically_increasing_id())


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near duplicates; rows without an id come last.

    Rows are told apart by ``_row_number``, which goes.
    """
    keyed = docs.withColumn("key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row_number"))
    found = simhash.near_duplicates(keyed, queries.SIMHASH_WORDS, queries.SIMHASH_BITS, id_col="key")
    first = found.where(F.col("key._row_number") == F.col("component_id._row_number")).select("key._row_number")
    return docs.join(first, "_row_number", "left_semi").drop("_row_number")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur again."""
    cut = substrings.remove_repeated(docs, queries.REPEATED_WORDS)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return _with_text(docs, secret_scan.redacted(F.col("text"), secret_scan.known_words(docs))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is written to the shared checkpoint folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
