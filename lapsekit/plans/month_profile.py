"""Profiles of the growing tables, stored per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators.sketches import column_sketches, running_distinct
from lapsekit.plans.ingest_queries import ingest_listening_logs, ingest_payment_txns
from lapsekit.session import output_dir

#: Growing tables and the day by whose month they are partitioned.
GROWING_TABLES = {"payment_txns": "transaction_date", "listening_logs": "date"}


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # nothing stored yet
        return None


def update_profiles(spark: SparkSession, typed_dir: str, store: str, again: Sequence[int] = ()) -> list[int]:
    """Profile the months (``yyyyMM``) that ``store`` lacks, and those to do ``again`` after late rows; returns them.

    Only the partitions of those months are read.  Each month is a partition of
    the store, replaced as a whole, so a run that was stopped can be repeated.
    """
    done = []
    for name, day in GROWING_TABLES.items():
        table, month = spark.read.parquet(f"{typed_dir}/{name}"), f"{day}_month"
        known = _stored(spark, f"{store}/{name}")
        present = {r[0] for r in table.select(month).distinct().collect()}
        finished = set() if known is None else {r[0] for r in known.select(month).distinct().collect()}
        wanted = sorted(present - (finished - set(again)))
        if wanted:
            found = column_sketches(table.where(F.col(month).isin(wanted)), month)
            found.repartition(month).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(month).parquet(f"{store}/{name}")
        done += wanted
    return sorted(set(done))


def profile_by_month(spark: SparkSession, tables_dir: str, typed_dir: str | None = None, store: str | None = None) -> DataFrame:
    """Rows, nulls and distinct values of every column for each month, and the distinct values up to that month.

    Reads the typed tables of an earlier ingest in ``typed_dir``, or ingests
    first.  With the same ``store`` as before, only new months are read.
    """
    if typed_dir is None:
        typed_dir = output_dir(spark, None, "typed")
        ingest_payment_txns(spark, tables_dir, typed_dir)
        ingest_listening_logs(spark, tables_dir, typed_dir)
    store = output_dir(spark, store, "profiles")
    update_profiles(spark, typed_dir, store)
    parts = None
    for name, day in GROWING_TABLES.items():
        stored = _stored(spark, f"{store}/{name}")
        if stored is None:
            continue
        rows = stored.withColumnRenamed(f"{day}_month", "part").withColumn("table_name", F.lit(name))
        parts = rows if parts is None else parts.unionByName(rows)
    if parts is None:
        return spark.createDataFrame([], "table_name string, month date, column_name string, n_rows long, n_null long, n_distinct long, n_distinct_to_date long")
    month = F.make_date(F.floor(F.col("part") / 100).cast("int"), (F.col("part") % 100).cast("int"), F.lit(1))
    return running_distinct(parts, "part", ["table_name", "column_name"]).select(
        "table_name", month.alias("month"), "column_name", "n_rows", "n_null", "n_distinct", "n_distinct_to_date")
