"""Raw source tables and their typed views.

The raw tables arrive as the upstream system writes them: dates are integer
``yyyyMMdd`` values, money is integer, nothing is cleaned.  They are always
read with a declared schema (no inference) and typed in one projection that
Catalyst fuses into the scan stage.

Cutoff and look-back bounds are applied twice when given: once on the raw
integer date (a plain integer comparison that Parquet can use for row-group
and page pruning, and that partition pruning would use on month-partitioned
copies) and once on the typed DATE, which is the exact rule.  For valid
``yyyyMMdd`` values the integer order equals the date order, so the first
filter never removes a row the second would keep.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.functions.dates import date_literal, parse_yyyymmdd, shift_days, yyyymmdd_int

_I, _S, _D = T.IntegerType(), T.StringType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Declared schemas of the five raw tables (integer dates, integer money).
RAW_SCHEMAS: dict[str, T.StructType] = {
    "subscribers": _schema(
        ("msno", _S), ("city", _I), ("bd", _I), ("gender", _S),
        ("registered_via", _I), ("registration_init_time", _I),
    ),
    "churn_labels": _schema(("msno", _S), ("is_churn", _I)),
    "churn_labels_v2": _schema(("msno", _S), ("is_churn", _I)),
    "payment_txns": _schema(
        ("msno", _S), ("payment_method_id", _I), ("payment_plan_days", _I),
        ("plan_list_price", _I), ("actual_amount_paid", _I), ("is_auto_renew", _I),
        ("is_cancel", _I), ("transaction_date", _I), ("membership_expire_date", _I),
    ),
    "listening_logs": _schema(
        ("msno", _S), ("date", _I), ("num_25", _I), ("num_50", _I), ("num_75", _I),
        ("num_985", _I), ("num_100", _I), ("num_unq", _I), ("total_secs", _D),
    ),
}

#: The five source tables in a fixed order.
SOURCE_TABLES = ("subscribers", "churn_labels", "churn_labels_v2", "payment_txns", "listening_logs")

#: The label table of each snapshot cutoff.
LABEL_CUTOFFS = {"churn_labels": "2017-01-31", "churn_labels_v2": "2017-02-28"}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a folder of tables (``<dir>/<name>.parquet`` or ``<dir>/<name>``)."""
    p = os.path.join(tables_dir, f"{name}.parquet")
    if os.path.exists(p) or "://" in tables_dir:
        return p
    alt = os.path.join(tables_dir, name)
    return alt if os.path.exists(alt) else p


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_ingested(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The typed table ``<dir>/<name>`` as the ingest jobs write it; None if the folder holds the raw one.

    Typed tables have DATE columns, raw ones integer days.
    """
    path = f"{tables_dir}/{name}"
    if os.path.exists(f"{path}.parquet"):
        return None
    try:
        table = spark.read.parquet(path)
    except AnalysisException:  # no such folder
        return None
    return table if any(f.dataType == T.DateType() for f in table.schema) else None


#: Raw integer ``yyyyMMdd`` day kept beside the typed DATE (filters on it are pushed into the scan).
PAYMENT_DAY_KEY = "transaction_day_key"
LOG_DAY_KEY = "log_day_key"


def day_range(df: DataFrame, date_col: str, key_col: str | None, until=None, after=None) -> DataFrame:
    """Keep rows with ``after < date_col <= until`` (either bound optional).

    When the raw integer day ``key_col`` is present the same bounds are also
    applied to it; that copy of the predicate is what Parquet can use.  A month
    column ``<date_col>_month`` (``yyyyMM``), by which ingested tables are
    partitioned, is bounded too, so that other months are never read.
    """
    month = f"{date_col}_month"
    if month in df.columns and until is not None:
        df = df.filter(F.col(month) <= yyyymmdd_int(until) // 100)
    if month in df.columns and after is not None:
        df = df.filter(F.col(month) >= yyyymmdd_int(after) // 100)
    if key_col is not None and key_col in df.columns:
        df = _int_date_bounds(df, key_col, until, after)
    return _date_bounds(df, date_col, until, after)


def _int_date_bounds(df: DataFrame, col: str, until=None, after=None) -> DataFrame:
    if until is not None:
        df = df.filter(F.col(col) <= F.lit(yyyymmdd_int(until)))
    if after is not None:
        df = df.filter(F.col(col) > F.lit(yyyymmdd_int(after)))
    return df


def _date_bounds(df: DataFrame, col: str, until=None, after=None) -> DataFrame:
    if until is not None:
        df = df.filter(F.col(col) <= date_literal(until))
    if after is not None:
        df = df.filter(F.col(col) > date_literal(after))
    return df


def typed_payments(raw: DataFrame, until=None, after=None) -> DataFrame:
    """Typed payment events: DATE columns, DOUBLE prices, rows with a key and a valid day.

    ``until`` keeps ``transaction_date <= until``; ``after`` keeps ``transaction_date > after``.
    An invalid expiry becomes NULL; 19700101 stays 1970-01-01.  The raw integer
    day is kept as ``transaction_day_key`` so later range filters still reach the scan.
    """
    df = _int_date_bounds(raw.filter(F.col("msno").isNotNull()), "transaction_date", until, after)
    df = df.select(
        "msno",
        F.col("payment_method_id").cast("int").alias("payment_method_id"),
        F.col("payment_plan_days").cast("int").alias("payment_plan_days"),
        F.col("plan_list_price").cast("double").alias("plan_list_price"),
        F.col("actual_amount_paid").cast("double").alias("actual_amount_paid"),
        F.col("is_auto_renew").cast("int").alias("is_auto_renew"),
        F.col("is_cancel").cast("int").alias("is_cancel"),
        parse_yyyymmdd("transaction_date").alias("transaction_date"),
        parse_yyyymmdd("membership_expire_date").alias("membership_expire_date"),
        F.col("transaction_date").alias(PAYMENT_DAY_KEY),
    ).filter(F.col("transaction_date").isNotNull())
    return _date_bounds(df, "transaction_date", until, after)


def typed_logs(raw: DataFrame, until=None, after=None, undated: bool = False) -> DataFrame:
    """Typed daily listening rows: DATE ``date``; counters and seconds unchanged.

    The raw integer day is kept as ``log_day_key`` for filters that reach the scan.
    Rows whose day can't be read are left out unless ``undated``; they have no ``date``.
    """
    df = _int_date_bounds(raw.filter(F.col("msno").isNotNull()), "date", until, after)
    df = df.withColumn(LOG_DAY_KEY, F.col("date")).withColumn("date", parse_yyyymmdd("date"))
    if not undated:
        df = df.filter(F.col("date").isNotNull())
    return _date_bounds(df, "date", until, after)


def typed_members(raw: DataFrame) -> DataFrame:
    """Typed member records: DATE registration day (invalid -> NULL), other fields unchanged."""
    return raw.filter(F.col("msno").isNotNull()).withColumn(
        "registration_init_time", parse_yyyymmdd("registration_init_time")
    )


def typed_labels(raw: DataFrame) -> DataFrame:
    """Label rows as they are (key and 0/1 label)."""
    return raw.select("msno", F.col("is_churn").cast("int").alias("is_churn"))
