"""Document fingerprints: the root of a Merkle tree over sections, paragraphs and their pieces.

Sections end at an empty line, paragraphs at a line's end, pieces at a
sentence's end or after 64 characters.  Equal texts have equal roots; where
roots differ, the branches that differ say where the texts do.  All of it is
made of SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.session import written_copy

PIECE = r"[^.!?\n]{1,64}[.!?]*|[.!?]+"
IDS_PER_BLOCK_BITS = 6
KEYS_PER_BLOCK_BITS = 10
KEYS_AT_ONCE = 1024
BEFORE_ALL_IDS = -(1 << 57) - 1


def tree(text: Column) -> Column:
    """Hashes of the pieces, in paragraphs, in sections; together they cover every character but line ends. Null: as empty."""
    def pieces(paragraph: Column) -> Column:
        return F.transform(F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda section: F.transform(F.split(section, "\n", -1), pieces))


def branches(nodes: Column) -> Column:
    """Hash of each paragraph of a tree, in sections."""
    return F.transform(nodes, lambda section: F.transform(section, lambda paragraph: F.md5(F.array_join(paragraph.cast("array<string>"), ","))))


def root(nodes: Column) -> Column:
    """The fingerprint: 64 hexadecimal digits."""
    return F.sha2(F.array_join(F.transform(branches(nodes), lambda section: F.md5(F.array_join(section, ","))), ","), 256)


def likeness(nodes: Column, others: Column) -> Column:
    """Share of pieces that two trees have in common (0 to 1; repeated pieces count once; two empty trees: 1)."""
    a, b = F.array_distinct(F.flatten(F.flatten(nodes))), F.array_distinct(F.flatten(F.flatten(others)))
    total = F.size(a) + F.size(b)
    return F.when(nodes == others, 1.0).when(total == 0, 0.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def changed(nodes: Column, others: Column) -> Column:
    """Places (from 0, counted through all sections) of the paragraphs that differ or that only one tree has."""
    pairs = F.arrays_zip(F.flatten(branches(nodes)).alias("a"), F.flatten(branches(others)).alias("b"))
    marks = F.transform(pairs, lambda pair, place: F.when(~pair["a"].eqNullSafe(pair["b"]), place))
    return F.array_compact(marks)


def following_keys(keys: DataFrame) -> DataFrame:
    """``key`` and ``next_key``, the next larger of the distinct whole numbers ``key``; after the last comes the first.

    Keys are ordered in blocks that span 1,024 numbers, and the blocks by the
    same rule until at most 1,024 are left, so no task orders more than that.
    """
    blocks = written_copy(keys.withColumn("block", F.shiftright("key", KEYS_PER_BLOCK_BITS)), "keys")
    firsts = blocks.groupBy("block").agg(F.min("key").alias("first"))
    inside = blocks.withColumn("next_key", F.lead("key").over(Window.partitionBy("block").orderBy("key")))
    if firsts.limit(KEYS_AT_ONCE + 1).count() <= KEYS_AT_ONCE:
        every = Window.partitionBy(F.lit(0)).orderBy("block")
        whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        after = firsts.select("block", F.coalesce(F.lead("first").over(every), F.first("first").over(whole)).alias("first"))
    else:
        order = following_keys(firsts.select(F.col("block").alias("key")))
        after = order.join(firsts, F.col("next_key") == F.col("block")).select(F.col("key").alias("block"), "first")
    return inside.join(after, "block").select("key", F.coalesce("next_key", "first").alias("next_key"))


def with_following(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text`` and ``next_text``: the text of the next larger id; after the last comes the first.

    Null texts count as empty.  Rows that share an id follow each other in the
    order of their texts.  Rows without an id come before all others, in an order that their texts give.  Documents are ordered in blocks that span 64 ids; only
    a block's first text travels to the block before.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("block", F.coalesce(
        F.shiftright(F.col("id").cast("long"), IDS_PER_BLOCK_BITS), F.lit(BEFORE_ALL_IDS) - F.pmod(F.xxhash64("text"), F.lit(1 << 30))))
    order = Window.partitionBy("block").orderBy("id", "text")
    inside = rows.withColumn("next_text", F.lead("text").over(order))
    firsts = rows.withColumn("place", F.row_number().over(order)).where("place = 1").select(F.col("block").alias("next_key"), F.col("text").alias("first_text"))
    after = following_keys(rows.select(F.col("block").alias("key")).distinct()).join(firsts, "next_key").select("key", "first_text")
    return inside.join(after, (F.col("block") == F.col("key")) & F.col("next_text").isNull(), "left").select(
        F.col("id").alias(id_col), "text", F.coalesce("next_text", "first_text").alias("next_text"))
