"""Listening queries at a cutoff: totals, rates, windows, trend, decline, simple features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import listening as lo
from lapsekit.plans.context import TRAIN_CUTOFF, Tables
from lapsekit.plans.sql_common import TYPED_LOGS_CTE

_ALL_MEASURES = ("DAYS", "SECS", "UNQ", "NUM100", "PLAYS")


def log_totals(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Per-user listening totals up to ``cutoff``."""
    return lo.log_totals(Tables(spark, tables_dir).logs(), cutoff)


def log_enriched(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Listening totals plus per-day rates, completion ratio and recency."""
    return lo.enrich_totals(lo.log_totals(Tables(spark, tables_dir).logs(), cutoff), cutoff)


def log_windows_4(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Counts and sums of five measures in 30/60/90/180-day windows."""
    return lo.log_windows(Tables(spark, tables_dir).logs(), cutoff, lo.FOUR_WINDOWS, _ALL_MEASURES)


def log_windows_2(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Counts and sums of five measures in 30/90-day windows (input of the trend features)."""
    return lo.log_windows(Tables(spark, tables_dir).logs(), cutoff, lo.TWO_WINDOWS, _ALL_MEASURES)


def log_windows_5(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Rows, seconds and unique songs in 10/20/30/60/90-day windows (input of the decline features)."""
    return lo.log_windows(Tables(spark, tables_dir).logs(), cutoff, lo.FIVE_WINDOWS, ("DAYS", "SECS", "UNQ"))


def log_simple(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """30-day row count, active flag and recency of every user with any log row."""
    return lo.log_simple(Tables(spark, tables_dir).logs(undated=True), cutoff)


def log_trend(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Recent-versus-longer listening trend per user."""
    w = lo.log_windows(Tables(spark, tables_dir).logs(), cutoff, lo.TWO_WINDOWS, _ALL_MEASURES)
    return lo.log_trend(w, cutoff)


def log_decline(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Listening decline ratios and drops per user."""
    w = lo.log_windows(Tables(spark, tables_dir).logs(), cutoff, lo.FIVE_WINDOWS, ("DAYS", "SECS", "UNQ"))
    return lo.log_decline(w, cutoff)


def log_history_flags(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """No-history, no-recent-history and active-in-30-days flags per training label user."""
    t = Tables(spark, tables_dir)
    return lo.log_history_flags(t.train_labels(), t.logs(), cutoff)


def running_totals(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Batch form of the streaming running totals."""
    return lo.running_totals(Tables(spark, tables_dir).logs(), cutoff)


# ---------------------------------------------------------------- reference SQL

C = "DATE '2017-01-31'"

LOG_TOTALS_SQL = f"""WITH {TYPED_LOGS_CTE}
SELECT msno, CAST(COUNT(*) AS BIGINT) AS LOG_DAYS_COUNT, MAX(date) AS LOG_DATE_MAX, MIN(date) AS LOG_DATE_MIN,
  CAST(SUM(plays) AS BIGINT) AS LOG_TOTAL_PLAYS_SUM, AVG(plays) AS LOG_TOTAL_PLAYS_MEAN,
  SUM(total_secs) AS LOG_TOTAL_SECS_SUM, AVG(total_secs) AS LOG_TOTAL_SECS_MEAN,
  CAST(SUM(num_unq) AS BIGINT) AS LOG_NUM_UNQ_SUM, AVG(num_unq) AS LOG_NUM_UNQ_MEAN,
  CAST(SUM(num_100) AS BIGINT) AS LOG_NUM_100_SUM, AVG(num_100) AS LOG_NUM_100_MEAN
FROM logs WHERE date IS NOT NULL AND date <= {C} GROUP BY msno"""


def _ratio_sql(n: str, d: str) -> str:
    return (f"CASE WHEN {n} IS NULL OR {d} IS NULL THEN NULL WHEN {d} = 0 AND {n} <> 0 THEN 0.0 "
            f"WHEN {d} = 0 THEN NULL ELSE CAST({n} AS DOUBLE) / {d} END")


LOG_ENRICHED_SQL = f"""WITH t AS ({LOG_TOTALS_SQL})
SELECT *, {_ratio_sql('LOG_TOTAL_SECS_SUM', 'LOG_DAYS_COUNT')} AS LOG_AVG_SECS_PER_DAY,
  {_ratio_sql('LOG_TOTAL_PLAYS_SUM', 'LOG_DAYS_COUNT')} AS LOG_AVG_PLAYS_PER_DAY,
  {_ratio_sql('LOG_NUM_UNQ_SUM', 'LOG_DAYS_COUNT')} AS LOG_AVG_UNQ_PER_DAY,
  {_ratio_sql('LOG_NUM_100_SUM', 'LOG_TOTAL_PLAYS_SUM')} AS LOG_COMPLETION_RATIO,
  CAST(date_diff('day', LOG_DATE_MAX, {C}) AS INT) AS LOG_RECENCY_DAYS
FROM t"""

_SQL_MEASURE = {"SECS": ("total_secs", "DOUBLE"), "UNQ": ("num_unq", "BIGINT"),
                "NUM100": ("num_100", "BIGINT"), "PLAYS": ("plays", "BIGINT")}


def log_windows_sql(windows, measures, cutoff: str = "2017-01-31") -> str:
    """Reference SQL of the windowed log sums."""
    c = f"DATE '{cutoff}'"
    cols = []
    for tag in measures:
        for n in windows:
            cond = f"date > {c} - INTERVAL {n} DAY"
            if tag == "DAYS":
                cols.append(f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS LOG_DAYS_{n}")
            else:
                src, typ = _SQL_MEASURE[tag]
                cols.append(f"CAST(COALESCE(SUM({src}) FILTER (WHERE {cond}), 0) AS {typ}) AS LOG_{tag}_{n}")
    return f"""WITH {TYPED_LOGS_CTE}
SELECT msno, MAX(date) AS LOG_DATE_MAX, {", ".join(cols)}
FROM logs WHERE date IS NOT NULL AND date <= {c} GROUP BY msno"""


LOG_WINDOWS_4_SQL = log_windows_sql((30, 60, 90, 180), ("DAYS", "SECS", "UNQ", "NUM100", "PLAYS"))
LOG_WINDOWS_2_SQL = log_windows_sql((30, 90), ("DAYS", "SECS", "UNQ", "NUM100", "PLAYS"))
LOG_WINDOWS_5_SQL = log_windows_sql((10, 20, 30, 60, 90), ("DAYS", "SECS", "UNQ"))


def _p1(n: str, d: str) -> str:
    return f"CASE WHEN CAST({d} AS DOUBLE) + 1 = 0 THEN NULL ELSE CAST({n} AS DOUBLE) / (CAST({d} AS DOUBLE) + 1) END"


LOG_TREND_SQL = f"""WITH w AS ({LOG_WINDOWS_2_SQL})
SELECT msno, CAST(date_diff('day', LOG_DATE_MAX, {C}) AS INT) AS LOG_RECENCY_DAYS,
  {_p1('LOG_DAYS_30', 'LOG_DAYS_90')} AS LOG_ACTIVITY_RATIO_30_90,
  {_p1('LOG_SECS_30', 'LOG_SECS_90')} AS LOG_SECS_RATIO_30_90,
  {_p1('LOG_UNQ_30', 'LOG_UNQ_90')} AS LOG_UNQ_RATIO_30_90,
  LOG_SECS_90 - LOG_SECS_30 AS LOG_SECS_DROP_30_vs_90,
  LOG_DAYS_90 - LOG_DAYS_30 AS LOG_DAYS_DROP_30_vs_90,
  {_p1('LOG_NUM100_30', 'LOG_PLAYS_30')} AS LOG_COMPLETION_RATIO_30,
  {_p1('LOG_NUM100_90', 'LOG_PLAYS_90')} AS LOG_COMPLETION_RATIO_90
FROM w"""

LOG_DECLINE_SQL = f"""WITH w AS ({LOG_WINDOWS_5_SQL})
SELECT msno, CAST(date_diff('day', LOG_DATE_MAX, {C}) AS INT) AS LOG_RECENCY_DAYS,
  {", ".join(f"{_p1(f'LOG_{t}_{a}', f'LOG_{t}_{b}')} AS LOG_{t}_RATIO_{a}_{b}"
             for t, pairs in lo.DECLINE_RATIOS.items() for a, b in pairs)},
  LOG_SECS_90 - LOG_SECS_10 AS LOG_SECS_DROP_10_90, LOG_UNQ_90 - LOG_UNQ_10 AS LOG_UNQ_DROP_10_90,
  LOG_DAYS_90 - LOG_DAYS_10 AS LOG_DAYS_DROP_10_90
FROM w"""

LOG_SIMPLE_SQL = f"""WITH {TYPED_LOGS_CTE}
SELECT msno, CAST(COUNT(*) FILTER (WHERE date <= {C} AND date > {C} - INTERVAL 30 DAY) AS BIGINT) AS LOG_DAYS_30,
  CAST(COUNT(*) FILTER (WHERE date <= {C} AND date > {C} - INTERVAL 30 DAY) > 0 AS INT) AS HAS_LOG_LAST_30,
  CAST(date_diff('day', MAX(date) FILTER (WHERE date <= {C}), {C}) AS INT) AS LOG_RECENCY_DAYS
FROM logs GROUP BY msno"""

LOG_HISTORY_FLAGS_SQL = f"""WITH {TYPED_LOGS_CTE},
a AS (SELECT msno, COUNT(*) FILTER (WHERE date > {C} - INTERVAL 90 DAY) AS n90,
             COUNT(*) FILTER (WHERE date > {C} - INTERVAL 30 DAY) AS n30
      FROM logs WHERE date IS NOT NULL AND date <= {C} GROUP BY msno)
SELECT l.msno, CAST(a.msno IS NULL AS INT) AS NEW_NO_LOG_HISTORY,
  CAST(COALESCE(a.n90, 0) = 0 AS INT) AS NEW_NO_LOG_TREND_HISTORY,
  CAST(COALESCE(a.n30, 0) > 0 AS INT) AS HAS_LOG_LAST_30
FROM churn_labels l LEFT JOIN a ON a.msno = l.msno"""

RUNNING_TOTALS_SQL = f"""WITH {TYPED_LOGS_CTE}
SELECT msno, CAST(COUNT(*) AS BIGINT) AS DATE_COUNT, MAX(date) AS DATE_MAX, MIN(date) AS DATE_MIN,
  SUM(total_secs) AS TOTAL_SECS_SUM, CAST(SUM(num_unq) AS BIGINT) AS NUM_UNQ_SUM,
  CAST(SUM(num_100) AS BIGINT) AS NUM_100_SUM, CAST(SUM(plays) AS BIGINT) AS TOTAL_PLAYS_SUM
FROM logs WHERE date IS NOT NULL AND date <= {C} GROUP BY msno"""
