"""Shards of near equal bytes: a k-d tree over document metadata.

A node is cut at the weighted median of its widest dimension until its leaves
reach the target bytes.  The tree is grown level by level; each level costs a
few aggregations whatever the number of nodes, and the driver only sees one
sum per node and digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIM_BITS, TEXT_BITS, ID_BITS = 20, 21, 21
KEY_BITS = DIM_BITS + TEXT_BITS + ID_BITS
DIGIT = 10
BALANCE = 0.001


def _positions(rows: DataFrame, dims: list[Column], text: Column, row_id: Column) -> DataFrame:
    """``rows`` with ``keys``: the row's place along each dimension as one integer.

    The dimension's value leads.  Among equal values the text's hash decides, so
    copies of a text stay side by side, and the id's hash splits a group of
    copies too large for one shard.
    """
    values = rows.withColumn("_dims", F.array(*[F.coalesce(d.cast("double"), F.lit(0.0)) for d in dims]))
    ends = values.agg(*[f(F.col("_dims")[k]) for k in range(len(dims)) for f in (F.min, F.max)]).first()
    low = [ends[2 * k] or 0.0 for k in range(len(dims))]
    span = [(ends[2 * k + 1] or 0.0) - low[k] or 1.0 for k in range(len(dims))]
    tie = F.shiftleft(F.pmod(F.xxhash64(text), F.lit(1 << TEXT_BITS)), ID_BITS) + F.pmod(F.xxhash64(row_id), F.lit(1 << ID_BITS))
    scaled = [F.shiftleft(((F.col("_dims")[k] - low[k]) / span[k] * ((1 << DIM_BITS) - 1)).cast("long"), TEXT_BITS + ID_BITS) + tie for k in range(len(dims))]
    return values.withColumn("_keys", F.array(*scaled)).drop("_dims")


def _medians(rows: DataFrame, cuts: dict[int, dict]) -> None:
    """Find ``cut`` for each node: keys below it hold ``want`` bytes, as near as rows allow.

    The cut is read off digit by digit from the top, like a radix search: a pass
    sums the bytes of each next digit among rows that share the digits so far.
    """
    spark = rows.sparkSession
    for done in range(0, KEY_BITS + 1, DIGIT):
        going = [(n, c["dim"], c["cut"]) for n, c in cuts.items() if not c["found"]]
        if not going:
            return
        shift = max(KEY_BITS - done - DIGIT, 0)
        width = KEY_BITS - done - shift
        table = F.broadcast(spark.createDataFrame(going, "_node long, _dim int, _cut long"))
        key = F.element_at("_keys", F.col("_dim") + 1)
        digits = (
            rows.join(table, "_node").where(F.shiftright(key, shift + width) == F.shiftright("_cut", shift + width))
            .groupBy("_node", F.shiftright(key, shift).alias("digit")).agg(F.sum("_size").alias("bytes")).collect()
        )
        for node, _, _ in going:
            c = cuts[node]
            for r in sorted((r for r in digits if r["_node"] == node), key=lambda r: r["digit"]):
                if c["below"] + r["bytes"] < c["want"]:
                    c["below"] += r["bytes"]
                    continue
                before, after = c["want"] - c["below"], c["below"] + r["bytes"] - c["want"]
                c["found"] = shift == 0 or min(before, after) <= BALANCE * c["want"]
                c["cut"] = r["digit"] + (c["found"] and after < before) << shift
                break


def shard(docs: DataFrame, dims: list[Column], size: Column, shards: int, text: Column, row_id: Column) -> DataFrame:
    """``docs`` (a written table, read several times) with ``shard`` from 0 to ``shards - 1``.

    ``dims`` are numeric metadata (null: 0), ``size`` a row's bytes (null: 0).
    The target is the total size over ``shards``.  Shards differ by a few
    thousandths of it, or by the size of single rows where those are larger.
    An existing ``shard`` column is replaced, others are kept.  Repeated rows
    stay together; an empty table stays empty.
    """
    spark = docs.sparkSession
    rows = _positions(docs.drop("shard").withColumn("_size", F.coalesce(size, F.lit(0)).cast("long")), dims, text, row_id).withColumn("_node", F.lit(0).cast("long"))
    leaves = {0: (0, shards)}  # node -> first shard, number of shards
    while wide := {n: x for n, x in leaves.items() if x[1] > 1}:
        spread = [(F.max(k) - F.min(k)).alias(f"w{i}") for i in range(len(dims)) for k in [F.shiftright(F.element_at("_keys", i + 1), TEXT_BITS + ID_BITS)]]
        stats = {r["_node"]: r for r in rows.groupBy("_node").agg(F.sum("_size").alias("bytes"), *spread).collect()}
        cuts = {}
        for node, (_, n) in wide.items():
            r = stats.get(node)
            widths = [r[f"w{i}"] for i in range(len(dims))] if r else [0]
            cuts[node] = {"dim": widths.index(max(widths)), "cut": 0, "below": 0, "want": (r["bytes"] if r else 0) * (n // 2) / n, "found": r is None}
        _medians(rows, cuts)
        table = spark.createDataFrame([(n, c["dim"], c["cut"]) for n, c in cuts.items()] + [(n, 0, 0) for n in leaves if n not in cuts], "_node long, _dim int, _cut long")
        above = F.element_at("_keys", F.col("_dim") + 1) >= F.col("_cut")
        rows = rows.join(F.broadcast(table), "_node").withColumn("_node", 2 * F.col("_node") + 1 + above.cast("long")).drop("_dim", "_cut")
        grown = {}
        for node, (first, n) in leaves.items():
            grown |= {2 * node + 1: (first, n // 2), 2 * node + 2: (first + n // 2, n - n // 2)}
        leaves = grown
    names = spark.createDataFrame([(n, first) for n, (first, size_) in leaves.items() if size_], "_node long, shard int")
    return rows.join(F.broadcast(names), "_node").drop("_node", "_keys", "_size")
