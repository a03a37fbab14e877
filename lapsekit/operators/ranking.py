"""Running sums in a global order without moving all rows to one task.

A window ``ORDER BY`` without ``PARTITION BY`` sends every row to a single
task.  :func:`running_sums` instead cuts the order key into ranges at
approximate quantiles (one small pass; the cut points are a bounded list),
computes running sums inside each (group, range) window partition, and adds
the totals of all earlier ranges of the same group.  The range of a row is a
pure function of its order value and the literal cut points, so recomputing
any part of the plan (e.g. after a lost executor) gives the same answer;
equal order values always share a range.  The offset table has at most
(groups x ranges) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def range_cut_points(df: DataFrame, order_col: str, ranges: int, sample_per_range: int = 64) -> list:
    """Cut points splitting ``order_col`` into about ``ranges`` ranges of similar size.

    Numeric keys use approximate quantiles.  Other ordered keys (strings,
    dates) take the quantiles of a seeded sample of about
    ``ranges * sample_per_range`` keys, so the list brought to the driver is
    bounded whatever the table size.  Cut points only balance the work; the
    running sums are exact for any cut points.
    """
    if ranges <= 1:
        return []
    keys = df.where(F.col(order_col).isNotNull())
    if isinstance(df.schema[order_col].dataType, NumericType):
        probs = [i / ranges for i in range(1, ranges)]
        cuts = keys.approxQuantile(order_col, probs, 1.0 / (4 * ranges))
        return sorted({float(c) for c in cuts})
    n = keys.count()
    if n == 0:
        return []
    fraction = min(1.0, ranges * sample_per_range / n)
    sample = sorted(r[0] for r in keys.select(order_col).sample(fraction=fraction, seed=17).collect())
    if not sample:
        return []
    return sorted({sample[min(len(sample) - 1, (i * len(sample)) // ranges)] for i in range(1, ranges)})


def range_index(order_col: str, cuts: list, descending: bool = False) -> Column:
    """Index of the range holding the row: number of cut points at or below its value."""
    if not cuts:
        return F.lit(0)
    key = F.col(order_col).cast("double") if isinstance(cuts[0], float) else F.col(order_col)

    def place(low: int, high: int) -> Column:
        """Binary search: the index lies from ``low`` to ``high``."""
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < F.lit(cuts[middle]), place(low, middle)).otherwise(place(middle + 1, high))

    idx = F.when(key.isNull(), 0).otherwise(place(0, len(cuts)))
    return (F.lit(len(cuts)) - idx) if descending else idx


def running_sums(df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str],
                 descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``cum_<v>`` (inclusive running sum of ``v`` in ``order_col`` order within each group).

    Rows with equal ``order_col`` must already be combined (one row per group
    and order value); the order is ascending unless ``descending``.
    """
    g = list(group_cols)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = range_cut_points(df, order_col, n)
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = df.withColumn("_part", range_index(order_col, cuts, descending))
    part_totals = ranged.groupBy(*g, "_part").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        *g, "_part", *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    local_w = Window.partitionBy(*g, "_part").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(local_w).alias(f"_l_{v}") for v in value_cols])
    joined = local.join(offsets, [*g, "_part"], "left")
    return joined.select(
        *df.columns, *[(F.col(f"_l_{v}") + F.col(f"_o_{v}")).alias(f"cum_{v}") for v in value_cols]
    )
