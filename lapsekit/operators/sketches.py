"""Column profiles that can be merged, so that a growing table is profiled one part at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Size of the distinct-count sketches (2 ** 14 registers, a standard error of 0.8%); counts up to some thousand are exact.
LOG_REGISTERS = 14
_HASHED_AS_IS = (T.IntegerType, T.LongType, T.StringType)


def column_sketches(df: DataFrame, part: str) -> DataFrame:
    """Per ``part`` value and other column: ``n_rows``, ``n_null`` and a mergeable ``sketch`` of the distinct values.

    The rows are aggregated once for all columns and before they are shuffled.
    """
    columns = [f for f in df.schema if f.name != part]

    def sketch(field: T.StructField) -> Column:
        value = F.col(field.name) if isinstance(field.dataType, _HASHED_AS_IS) else F.col(field.name).cast("string")
        return F.hll_sketch_agg(value, F.lit(LOG_REGISTERS))

    wide = df.groupBy(part).agg(F.count("*").alias("n_rows"), *[F.struct(F.count_if(F.col(f.name).isNull()).alias("n_null"), sketch(f).alias("sketch")).alias(f.name) for f in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"{f.name}.n_null").alias("n_null"), F.col(f"{f.name}.sketch").alias("sketch")) for f in columns]))
    return wide.select(part, "n_rows", stacked.alias("c")).select(part, "c.column_name", "n_rows", "c.n_null", "c.sketch")


def running_distinct(sketches: DataFrame, part: str, keys: list[str]) -> DataFrame:
    """``sketches`` with ``n_distinct`` of each part and ``n_distinct_to_date`` of it and all parts before it.

    Parts are few, such as the months of a table.
    """
    earlier = sketches.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(part).alias("_part"), F.col("sketch").alias("_sketch"))
    same = reduce(Column.__and__, [F.col(k) == F.col(f"_{k}") for k in keys])
    merged = sketches.join(earlier, same & (F.col("_part") <= F.col(part)))
    return merged.groupBy(*keys, part).agg(
        F.first("n_rows").alias("n_rows"), F.first("n_null").alias("n_null"), F.hll_sketch_estimate(F.first("sketch")).alias("n_distinct"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("n_distinct_to_date"))
