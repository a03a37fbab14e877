"""Connected components of a links table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.session import written_copy


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with the fewest links: each node linked to the smallest one that it reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[:len(a)], places[len(a):]
    root = np.arange(len(nodes))
    while len(x):
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        open_ = low != high
        x, y = x[open_], y[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root != root[root]).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of a link ``a``-``b``.

    Large-star and small-star steps alternate until every node hangs on its
    smallest one.  Each step aggregates before it shuffles and is written to the
    shared checkpoint folder, so that its joins start from plain shuffles, which
    Spark splits where a node has very many links.  Links of a node to itself don't count; no link:
    no row.
    """

    def thinned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = star_links(batch["a"].to_numpy(), batch["b"].to_numpy())
            yield pd.DataFrame({"a": a, "b": b})

    def written(df: DataFrame) -> tuple[DataFrame, tuple]:
        table = written_copy(df, "links")
        return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    kind = links.schema["a"].dataType.simpleString()
    larger = links.where("a != b").mapInPandas(thinned, f"a {kind}, b {kind}").distinct()  # a > b from here on
    larger, mark = written(larger)
    while mark[0]:
        both = larger.unionByName(larger.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written_copy(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = written_copy(outer.groupBy("a").agg(F.min("b").alias("m")), "lowest")
        inner = outer.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following, new = written(inner.unionByName(lowest.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        if new == mark:
            break
        larger, mark = following, new
    return larger.select(F.col("a").alias("node"), F.col("b").alias("component"))
