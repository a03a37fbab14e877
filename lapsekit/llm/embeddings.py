"""Near-duplicate vectors: an exact all-against-all comparison that stops early.

Vectors are scaled to length one and turned onto their principal axes, so that
the leading dimensions tell most.  Two vectors' product is at most the product
of their leading dimensions plus the product of the lengths of their rests.
Tiles are compared by that bound.  Where it reaches the threshold, the next
dimensions are added and the bound is taken again, until it falls short or no
dimension is left.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.components import components, star_links
from lapsekit.session import written_copy

TILE = 4096
TILE_BYTES = 64_000_000
PAIRS_AT_ONCE = 4_000_000
CHUNK_BYTES = 8_000_000
LEADING = 16
ROUNDING = 1e-5  # of single-precision bounds


def unit_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``row`` (a number of its own for every row), ``id``, ``width`` and ``unit``: the vector scaled to length one, double, or null if it has no direction."""
    vector = F.col(vector_col).cast("array<double>")
    largest = F.array_max(F.transform(vector, F.abs))  # first, so that squares neither overflow nor vanish
    scaled = rows.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), vector.alias("v"), largest.alias("top"))
    directed = (F.col("top") > 0) & (F.col("top") < float("inf")) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x))
    near_one = scaled.withColumn("v", F.when(directed, F.transform("v", lambda x: x / F.col("top"))))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return near_one.withColumn("length", length).select("row", "id", F.size("v").alias("width"), F.transform("v", lambda x: x / F.col("length")).alias("unit"))


class _Side:
    """Vectors of a tile with the length of what lies beyond each ``LEADING`` dimensions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.steps = range(LEADING, vectors.shape[1], LEADING)
        self.rests = [np.sqrt(np.einsum("ij,ij->i", rest, rest)) for k in self.steps for rest in [vectors[:, k:]]]
        rest = self.rests[0] if self.rests else np.zeros(len(vectors))
        self.bound = np.hstack([vectors[:, :LEADING], rest[:, None]]).astype(np.float32)


def _compared(a: _Side, b: _Side, rows: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of ``rows`` of ``a`` with ``b`` that reach the threshold."""
    near = np.nonzero(a.bound[rows] @ b.bound.T >= threshold - ROUNDING)
    size = max(1, CHUNK_BYTES // (8 * a.vectors.shape[1]))
    found = [(near[0][:0], near[1][:0])]
    for first in range(0, len(near[0]), size):
        i, j = near[0][first:first + size] + rows.start, near[1][first:first + size]
        product = np.einsum("ij,ij->i", a.vectors[i, :LEADING], b.vectors[j, :LEADING])
        for k, step in enumerate(a.steps[:-1], 1):
            product += np.einsum("ij,ij->i", a.vectors[i, step:step + LEADING], b.vectors[j, step:step + LEADING])
            left = product + a.rests[k][i] * b.rests[k][j] >= threshold - ROUNDING
            i, j, product = i[left], j[left], product[left]
        exact = np.einsum("ij,ij->i", a.vectors[i], b.vectors[j]) >= threshold
        found.append((i[exact], j[exact]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def near_duplicates(rows: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their cosine, in double precision, is at least
    ``threshold``.  Null and zero vectors, and those that hold null or
    non-finite numbers, link with nothing; vectors link only with others as
    long.  ``component_id`` is the smallest id reachable (null if no vector
    there has an id).  ``kept`` holds for one row of each group: one with that id.
    """
    spark = rows.sparkSession
    every = written_copy(unit_vectors(rows, id_col, vector_col), "units")
    units = every.where("unit is not null")
    found = None
    for width, n in units.groupBy("width").count().collect():
        part = _tile_links(units.where(F.col("width") == width), width, n, threshold)
        found = part if found is None else found.unionByName(part)
    found = written_copy(found, "found") if found is not None else spark.createDataFrame([], "a long, b long, n long")
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n_links"))
    groups = components(found.where("b is not null").select("a", "b"))
    marked = written_copy(
        every.select("row", "id").join(counts, F.col("row") == F.col("a"), "left").join(groups, F.col("row") == F.col("node"), "left")
        .select("row", "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("root")), "marked")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    firsts = written_copy(marked.where("n_links > 0").groupBy("root").agg(first), "firsts")
    return marked.join(firsts, "root", "left").select(
        F.col("id").alias(id_col), "n_links", F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.col("row") == F.coalesce("first.row", "row")).alias("kept"))


def _tile_links(units: DataFrame, width: int, n: int, threshold: float) -> DataFrame:
    """For each pair of tiles: links that join what is linked (``a``, ``b``), and each vector's number of links (``a``, ``n``)."""
    spark = units.sparkSession
    axes = np.eye(width)
    if n > 1 and width > 1:
        axes = PCA(k=width, inputCol="x", outputCol="y").fit(units.select(array_to_vector("unit").alias("x"))).pc.toArray()
        if not np.allclose(axes.T @ axes, np.eye(width), atol=1e-12):
            axes = np.linalg.qr(np.hstack([np.nan_to_num(axes), np.eye(width)]))[0][:, :width]
    shared = spark.sparkContext.broadcast(axes)
    fewest = math.ceil(math.sqrt(6 * spark.sparkContext.defaultParallelism))  # about three pairs of tiles for each core
    largest = max(1, TILE_BYTES // (8 * width))
    tiles = -(-n // min(max(TILE, -(-n // fewest)), largest))  # few, as each tile travels once per other tile

    def tiled(table: pa.Table) -> pa.Table:
        turned = np.vstack(table["unit"].to_numpy()) @ shared.value
        return pa.table({"tile": table["tile"][:1], "ids": [table["row"].to_numpy().astype("<i8").tobytes()], "axes": [turned.tobytes()]})

    def linked(table: pa.Table) -> pa.Table:
        sides = [(np.frombuffer(i, "<i8"), np.frombuffer(x).reshape(-1, width)) for i, x in zip(table["ids"].to_pylist(), table["axes"].to_pylist(), strict=True)]
        (ids, a), (others, b), same = sides[0], sides[-1], len(sides) == 1
        left = _Side(a)
        right = left if same else _Side(b)
        strip = max(1, PAIRS_AT_ONCE // len(b))
        own, other, a_links, b_links = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), [ids[:0]], [ids[:0]]
        for first in range(0, len(a), strip):
            i, j = _compared(left, right, slice(first, first + strip), threshold)
            if same:
                i, j = i[i != j], j[i != j]
            else:
                other += np.bincount(j, minlength=len(b))
            own += np.bincount(i, minlength=len(a))
            x, y = star_links(ids[i], others[j])
            a_links.append(x)
            b_links.append(y)
        x, y = star_links(np.concatenate(a_links), np.concatenate(b_links))
        nodes, n_links = (ids, own) if same else (np.concatenate([ids, others]), np.concatenate([own, other]))
        nodes, n_links = nodes[n_links > 0], n_links[n_links > 0]
        return pa.table({
            "a": np.concatenate([x, nodes]), "b": pa.concat_arrays([pa.array(y, pa.int64()), pa.nulls(len(nodes), pa.int64())]),
            "n": np.concatenate([np.zeros(len(x), np.int64), n_links])})

    packed = units.withColumn("tile", F.pmod(F.xxhash64("row"), F.lit(tiles)).cast("int")).select("tile", "row", "unit").groupBy("tile").applyInArrow(tiled, "tile int, ids binary, axes binary")
    partner = packed.withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    return partner.groupBy(F.least("tile", "partner").alias("first"), F.greatest("tile", "partner").alias("second")).applyInArrow(linked, "a long, b long, n long")
