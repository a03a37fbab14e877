"""Values at given ranks, found by counting instead of sorting.

All values are counted by their leading digit, which tells in which cell each
wanted rank lies.  Only the values of those cells are counted by the next digit,
and so on, until few enough are left to count one by one.  Each pass sends a few
thousand counts a column over the network, whatever the number of rows, and the
result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELLS = 4096
FEW_VALUES = 100_000


def _leading_digit(v: Column, whole: bool) -> Column:
    """A coarse number that never falls as ``v`` rises; infinities and NaN share the last ones."""
    if whole:
        return F.shiftright(v, 48)
    return F.floor(F.least(F.greatest(F.signum(v) * F.log1p(F.abs(v)) * 16, F.lit(-1e6)), F.lit(1e6)))


def _next_digit(v: Column, low: Column, high: Column, whole: bool) -> Column:
    if whole:
        step = F.floor(F.shiftright(high - low, 12)) + 1
        return F.floor(((v - low) - (v - low) % step) / step)
    return F.when(high - low < math.inf, F.floor((v - low) / (high - low) * CELLS)).otherwise(v)  # else only infinities and NaN


def order_statistics(values: DataFrame, ranks: Mapping[str, Sequence[int]], few: int = FEW_VALUES) -> dict[tuple[str, int], float]:
    """The value at each of the ``ranks`` (from 0, ascending) of each ``name``, as ``{(name, rank): value}``.

    ``values`` has a ``name`` and a DOUBLE or BIGINT ``v``.  Nulls don't count; NaN is
    the highest value.  Ranks beyond the last value are left out.  At most
    ``few`` distinct values come to the driver at once, besides the counts.
    """
    whole = isinstance(values.schema["v"].dataType, T.LongType)
    values = values.where("v IS NOT NULL")
    found: dict[tuple[str, int], float] = {}
    counts = values.groupBy("name", F.lit(0).alias("cell"), _leading_digit(F.col("v"), whole).alias("digit"))
    wanted = {(name, 0): (0, sorted(set(r))) for name, r in ranks.items()}  # ranks and how many values lie before each cell
    while wanted:
        rows = counts.agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        cells = []
        rows.sort(key=lambda r: (r["name"], r["cell"], r["digit"] != r["digit"], r["digit"]))
        for key, digits in groupby(rows, key=lambda r: (r["name"], r["cell"])):
            before, open_ranks = wanted.get(key, (0, []))
            for d in digits:
                inside = [r for r in open_ranks if before <= r < before + d["n"]]
                if inside and (d["low"] == d["high"] or d["low"] != d["low"]):  # one value, maybe NaN
                    found |= {(key[0], r): d["low"] for r in inside}
                elif inside:
                    cells.append((key[0], len(cells), d["low"], d["high"], before, inside, d["n"]))
                before += d["n"]
        if not cells:
            break
        kind = "bigint" if whole else "double"
        bounds = F.broadcast(values.sparkSession.createDataFrame([c[:4] for c in cells], f"name string, cell int, low {kind}, high {kind}"))
        inside = values.join(bounds, "name").where(F.col("v").between(F.col("low"), F.col("high")))
        digit = F.col("v") if sum(c[6] for c in cells) <= few else _next_digit(F.col("v"), F.col("low"), F.col("high"), whole)
        counts = inside.groupBy("name", "cell", digit.alias("digit"))
        wanted = {(c[0], c[1]): (c[4], c[5]) for c in cells}
    return found


def quantiles(values: DataFrame, counts: Mapping[str, int], levels: Sequence[float]) -> dict[str, list[float | None]]:
    """Interpolated quantiles of each ``name`` with its number of non-null values: level q lies at place ``q * (count - 1)``."""
    places = {name: [q * (n - 1) for q in levels] for name, n in counts.items() if n}
    at = order_statistics(values, {name: [r for p in ps for r in (math.floor(p), math.ceil(p))] for name, ps in places.items()})

    def between(name: str, place: float) -> float:
        low, high = at[name, math.floor(place)], at[name, math.ceil(place)]
        return low if low == high else low + (place - math.floor(place)) * (high - low)

    return {name: [between(name, p) for p in places[name]] if n else [None] * len(levels) for name, n in counts.items()}
