"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm import bpe, embeddings, language, lexical, merkle, packing, quality, sharding, simhash, substrings, url_filter
from lapsekit.llm.numbering import numbered
from lapsekit.llm.secret_scan import find_secrets, span_list
from lapsekit.session import written_copy

CAPACITY = 4096
END_OF_DOCUMENT = 1
SHARDS = 16
SIMHASH_WORDS, SIMHASH_BITS = 4, 4
REPEATED_WORDS = 35
MIN_COSINE = 0.95
BEST_DOCUMENTS = 10
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by id, from which no model learns."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded bytes."""
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    texts = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 4,096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of ``docs`` with a checksum of their ids, packed into sequences."""
    with open(_tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as f:
        pieces = packing.token_pieces(docs, f.read(), END_OF_DOCUMENT, CAPACITY)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), CAPACITY)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"), MIN_COSINE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; toxic ones are not kept."""
    docs = _table(spark, tables_dir, "documents")
    grades = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = _table(spark, tables_dir, "labels").select(F.col("doc_id"), grades.alias("grade"))
    return quality.grade(docs, quality.fit(docs.select("doc_id", "text").join(rated, "doc_id")), at_least=1)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash groups of documents, linked at four or fewer differing bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of near equal bytes; documents of like length and language lie together."""
    text = F.coalesce("text", F.lit(""))
    rows = written_copy(_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("n_bytes"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        (F.ascii(F.lower("lang")) * 128 + F.ascii(F.substring(F.lower("lang"), 2, 1))).alias("lang_place")), "sizes")
    placed = written_copy(sharding.shard(rows, [F.log2("n_bytes"), F.col("lang_place")], F.col("n_bytes"), SHARDS, F.col("text_hash"), F.col("doc_id")), "shards")
    return numbered(placed, "shard", ["doc_id"], "slot").select(
        "doc_id", F.col("n_bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and places by pattern, and the places that the compressor adds."""
    found = find_secrets(_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_list(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"), count("novel"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur again."""
    cut = substrings.remove_repeated(_table(spark, tables_dir, "documents").select("doc_id", "text"), REPEATED_WORDS)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    n_kept = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.replace("kept", F.lit(" "), F.lit(""))) + 1)
    return cut.select("doc_id", "n_removed", kept.alias("kept")).select(
        "doc_id", (n_kept + F.col("n_removed")).cast("long").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy whose second half comes from the next document."""
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), n_chars - half), F.col("next_text").substr(F.lit(1), half))
    texts = merkle.with_following(_table(spark, tables_dir, "documents")).withColumn("edited", edited)
    trees = texts.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[merkle.tree(F.col(c)).alias(f"{c}_tree") for c in ("text", "edited", "next_text")])
    own, other, following = F.col("text_tree"), F.col("edited_tree"), F.col("next_text_tree")
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", merkle.root(own).alias("fingerprint"), merkle.root(other).alias("edited_fingerprint"),
        merkle.likeness(own, other).alias("near_edited"), merkle.likeness(own, following).alias("near_next"),
        F.size(merkle.changed(own, other)).alias("changed_paragraphs"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item, to find leaked test items."""
    return lexical.search(lexical.build_index(_table(spark, tables_dir, "documents")), _table(spark, tables_dir, "benchmark"), BEST_DOCUMENTS)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page: by rule, else by the links of its host."""
    judged = url_filter.judge(_table(spark, tables_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict")
