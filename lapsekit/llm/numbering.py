"""Gapless numbers inside groups without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def numbered(df: DataFrame, group: str, id_cols: list[str], out: str = "number", buckets: int | None = None) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each value of ``group``.

    A group is dealt into hash buckets of ``id_cols``; rows are numbered inside
    their bucket and shifted by the size of the group's earlier buckets, so one
    group may hold every row.  ``df`` is read twice: pass a written table.
    Equal rows get different numbers; null ids form one more value.
    """
    buckets = buckets or max(256, df.count() // ROWS_PER_BUCKET)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*id_cols), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(group, "_bucket").count()
        .select(F.col(group).alias("_g"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_shift"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(*id_cols)
    return (
        dealt.withColumn("_place", F.row_number().over(within) - 1)
        .join(shifts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b")))
        .withColumn(out, (F.col("_place") + F.col("_shift")).cast("long"))
        .drop("_bucket", "_place", "_g", "_b", "_shift")
    )
