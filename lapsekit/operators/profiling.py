"""Table profiling and audits as aggregations.

Per-column statistics over many columns are computed by unpivoting each row
into ``(column, value)`` pairs and aggregating once by column (partial
aggregation first), rather than one distinct-count per column (which Catalyst
would expand into one copy of the data per column).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.operators.selection import quantiles

#: Quantile levels of the numeric summary.
SUMMARY_QUANTILES = (0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99)


def value_text(col: str, typ: T.DataType) -> Column:
    """A column's value as text: integers without decimals, text unchanged, NULL stays NULL."""
    return F.col(col).cast("string")


def _pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (input row, column): ``column_name``, ``value`` text (NULL kept)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(c, types[c]).alias("value")) for c in cols])
    return df.select(F.explode(arr).alias("p")).select("p.column_name", "p.value")


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: Rows of one task when whole rows are compared, as long as ``MOST_PARTS`` tasks are enough.
ROWS_A_PART = 500_000
#: Up to so many partitions Spark writes a shuffle without holding the rows in memory.
MOST_PARTS = 200


def _spread(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one partition, in more partitions the more rows there are."""
    cols = [f.name for f in df.schema if not isinstance(f.dataType, T.FractionalType)]  # real numbers have several zeros
    return df.repartition(min(MOST_PARTS, 2 + df.count() // ROWS_A_PART), *(cols or df.columns))


def key_audit(tables: Mapping[str, DataFrame], key: str = "msno") -> DataFrame:
    """Per table: rows, distinct keys, NULL keys, repeated keys, exact repeated rows, uniqueness."""
    parts = []
    for name, df in tables.items():
        g = _spread(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(g.agg(
            F.lit(name).alias("table_name"),
            F.sum("_c").cast("bigint").alias("rows"),
            F.countDistinct(key).cast("bigint").alias("distinct_msno"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("null_msno"),
            F.count(F.lit(1)).cast("bigint").alias("_distinct_rows"),
        ))
    out = _union_all(parts)
    return out.select(
        "table_name", F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_msno", "null_msno",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_msno") - F.col("null_msno")).alias("repeated_keys"),
        (F.coalesce("rows", F.lit(0)) - F.col("_distinct_rows")).alias("repeated_rows"),
    ).withColumn("is_unique", (F.col("repeated_keys") == 0) & (F.col("null_msno") == 0))


def total_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: NULL cells over all columns and rows, and the number of cells."""
    parts = []
    for name, df in tables.items():
        nulls = F.lit(0).cast("bigint")
        for c in df.columns:
            nulls = nulls + F.count_if(F.col(c).isNull())
        parts.append(df.agg(F.lit(name).alias("table_name"), nulls.alias("total_nulls"),
                            (F.count(F.lit(1)) * F.lit(len(df.columns))).cast("bigint").alias("cells")))
    return _union_all(parts)


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with NULLs: count and percent of rows, largest first (ties by column name)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"n::{c}") for c in df.columns]
    wide = df.agg(*aggs)
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n::{c}").alias("n_missing")) for c in df.columns])
    long = wide.select("_rows", F.explode(stack).alias("s")).select("s.column_name", "s.n_missing", "_rows")
    return long.where(F.col("n_missing") > 0).select(
        "column_name", F.col("n_missing").cast("bigint").alias("n_missing"),
        (F.lit(100.0) * F.col("n_missing") / F.col("_rows")).alias("ratio"),
    ).orderBy(F.col("n_missing").desc(), "column_name")


def value_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Per column and value (NULL is a value): rows with it and their percent of the table's rows."""
    pairs = _pairs(df, cols)
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    rows = df.agg(F.count(F.lit(1)).alias("_rows")).withColumn("_k", F.lit(1))
    out = counts.withColumn("_k", F.lit(1)).join(F.broadcast(rows), "_k")
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "value", F.col("n").cast("bigint").alias("n"),
                      (F.lit(100.0) * F.col("n") / F.col("_rows")).alias("ratio"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, type, table rows, NULL count and distinct non-null count (exact)."""
    cols = df.columns
    pairs = _pairs(df, cols)
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("value").cast("bigint").alias("n_distinct"),
    )
    meta = df.sparkSession.createDataFrame(
        [(table_name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "table_name string, column_name string, position int, data_type string")
    rows = df.agg(F.count(F.lit(1)).cast("bigint").alias("_rows")).withColumn("_k", F.lit(1))
    j = meta.join(stats, "column_name", "left").withColumn("_k", F.lit(1)).join(F.broadcast(rows), "_k")
    return j.select("table_name", "column_name", "position", "data_type",
                    F.col("_rows").alias("n_rows"), F.coalesce("n_null", F.col("_rows")).alias("n_null"),
                    F.coalesce("n_distinct", F.lit(0).cast("bigint")).alias("n_distinct"))


def column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20) -> DataFrame:
    """Role of each column: 'categorical' (text, or numeric/date with < cat_th values), 'cardinal' text, 'numeric'."""
    prof = column_profile(df, "t")
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    is_text = F.col("column_name").isin(text_cols) if text_cols else F.lit(False)
    nd = F.col("n_distinct")
    role = (F.when(is_text & (nd > car_th), F.lit("cardinal"))
            .when(is_text, F.lit("categorical"))
            .when(nd < cat_th, F.lit("categorical"))
            .otherwise(F.lit("numeric")))
    return prof.select("column_name", role.alias("role"), "n_distinct",
                       ((~is_text) & (nd < cat_th)).alias("num_but_cat"))


def column_role_check(df: DataFrame, roles: Mapping[str, Sequence[str]]) -> DataFrame:
    """Whether each column is listed in exactly one of the ``roles``, beside the role that its values suggest.

    One row per column of ``df`` or of a list.  ``status`` is ``overlap`` for a
    column listed more than once, ``missing`` for one that ``df`` lacks,
    ``unlisted`` for one in no list, else ``ok``.
    """
    listed = Counter(c for columns in roles.values() for c in columns)

    def status(name: str) -> str:
        if listed[name] > 1:
            return "overlap"
        if name not in df.columns:
            return "missing"
        return "ok" if listed[name] else "unlisted"

    names = dict.fromkeys([*df.columns, *listed])
    checked = df.sparkSession.createDataFrame([(n, listed[n], status(n)) for n in names], "column_name string, n_listed int, status string")
    return checked.join(column_roles(df).select("column_name", F.col("role").alias("inferred_role")), "column_name", "left")


def numeric_summary(df: DataFrame, table_name: str, cols: Sequence[str],
                    levels: Sequence[float] = SUMMARY_QUANTILES) -> DataFrame:
    """count, mean, sample std, min, max and exact linear-interpolated quantiles per column.

    Quantile ``q`` sits at position ``q * (count - 1)`` of the sorted non-null
    values; see :mod:`lapsekit.operators.selection`.  A column without values
    has count 0 and nothing else.
    """
    doubles = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    moments = (F.count, F.avg, F.stddev_samp, F.min, F.max)
    row = doubles.agg(*[f(c) for c in cols for f in moments]).first()
    found = {c: row[k * len(moments):(k + 1) * len(moments)] for k, c in enumerate(cols)}
    long = doubles.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("v")) for c in cols])).alias("p")).select("p.*")
    at = quantiles(long, {c: m[0] for c, m in found.items()}, levels)
    names = ["mean", "std", "min", "max", *[f"q{round(q * 100):02d}" for q in levels]]
    return df.sparkSession.createDataFrame(
        [(table_name, c, *found[c], *at[c]) for c in cols], f"table_name string, column_name string, count bigint, {', '.join(f'{n} double' for n in names)}")


def edge_values(df: DataFrame, col: str, k: int = 30) -> DataFrame:
    """Counts of the ``k`` smallest and ``k`` largest distinct non-null values (``edge`` low/high)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    low = counts.orderBy(F.col(col).asc()).limit(k).withColumn("edge", F.lit("low"))
    high = counts.orderBy(F.col(col).desc()).limit(k).withColumn("edge", F.lit("high"))
    return low.unionByName(high).select("edge", col, "n")


def top_keys(df: DataFrame, key: str = "msno", k: int = 10) -> DataFrame:
    """The ``k`` keys with most rows (ties by key ascending), ranked 1..k."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(key).asc())))


def key_presence(tables: Mapping[str, DataFrame], flags: Mapping[str, str], key: str = "msno") -> DataFrame:
    """One row per distinct non-null key of any table with a presence flag per table."""
    parts = []
    for name, df in tables.items():
        parts.append(df.where(F.col(key).isNotNull()).select(key, *[
            F.lit(n == name).alias(flags[n]) for n in tables]))
    u = _union_all(parts)
    return u.groupBy(key).agg(*[F.max(flags[n]).alias(flags[n]) for n in tables])
