"""Profiling and audit queries over the source tables and the training snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.dates import parse_yyyymmdd
from lapsekit.functions.members import clean_age
from lapsekit.operators import profiling as po
from lapsekit.operators.snapshot import SNAPSHOT_COLUMNS, raw_gaps
from lapsekit.plans.context import TRAIN_CUTOFF, Tables
from lapsekit.plans.snapshot_queries import (
    SNAPSHOT_TRAIN_SQL,
    FEATURE_TABLE_NOCUTOFF_SQL,
    all_history_features,
    snapshot,
    snapshot_sql,
)
from lapsekit.sources.tables import SOURCE_TABLES


def _raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: t.raw(name) for name in SOURCE_TABLES}


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key audit of the five source tables."""
    return po.key_audit(_raw_tables(spark, tables_dir))


def total_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL cells and cells of the five source tables."""
    return po.total_nulls(_raw_tables(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value table of the training snapshot."""
    return po.missing_values(snapshot(spark, tables_dir))


#: Categorical columns summarised by value counts.
CATEGORICAL_SOURCE_COLUMNS = {
    "subscribers": ("city", "gender", "registered_via"),
    "payment_txns": ("payment_method_id", "payment_plan_days", "is_auto_renew", "is_cancel"),
}

#: Numeric columns described by the numeric summary.
NUMERIC_SOURCE_COLUMNS = {
    "payment_txns": ("plan_list_price", "actual_amount_paid", "payment_plan_days"),
    "listening_logs": ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"),
    "subscribers": ("bd",),
}


def cat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts and shares of the categorical member and payment columns."""
    t = Tables(spark, tables_dir)
    parts = [po.value_counts(t.raw(name), name, cols) for name, cols in CATEGORICAL_SOURCE_COLUMNS.items()]
    return parts[0].unionByName(parts[1])


def num_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe numeric source columns with exact interpolated quantiles."""
    t = Tables(spark, tables_dir)
    with ThreadPoolExecutor(len(NUMERIC_SOURCE_COLUMNS)) as pool:
        parts = list(pool.map(lambda table: po.numeric_summary(t.raw(table[0]), *table), NUMERIC_SOURCE_COLUMNS.items()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column roles of the training snapshot (thresholds 10 and 20)."""
    return po.column_roles(snapshot(spark, tables_dir), 10, 20)


#: Columns of the feature table that no model sees.
DROPPED_COLUMNS = ("msno", "TRANSACTION_DATE_MAX", "TRANSACTION_DATE_MIN", "MEMBERSHIP_EXPIRE_DATE_MAX", "registration_init_time")
#: Columns of the feature table with few values.
CATEGORICAL_COLUMNS = (
    "PAYMENT_METHOD_ID_NUNIQUE", "PAYMENT_METHOD_ID_LAST", "IS_AUTO_RENEW_LAST", "IS_CANCEL_SUM", "IS_CANCEL_LAST", "gender", "registered_via",
    "city", "NEW_NO_TRANSACTION", "NEW_NO_MEMBER_INFO", "NEW_GENDER_MISSING", "NEW_IS_DISCOUNT_USER", "NEW_AGE_CAT")
#: All others but the label.
NUMERIC_COLUMNS = tuple(c for c in (*SNAPSHOT_COLUMNS, "NEW_AGE_CAT") if c not in (*DROPPED_COLUMNS, *CATEGORICAL_COLUMNS, "is_churn"))


def column_role_check(spark: SparkSession, tables_dir: str, drop: Sequence[str] = DROPPED_COLUMNS,
                      categorical: Sequence[str] = CATEGORICAL_COLUMNS, numeric: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Column roles of the all-history feature table: listed twice, forgotten or unknown columns show before preparation."""
    return po.column_role_check(all_history_features(spark, tables_dir), {"drop": drop, "categorical": categorical, "numeric": numeric})


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, types, NULL and distinct counts per column of the five source tables."""
    parts = [po.column_profile(df, name) for name, df in _raw_tables(spark, tables_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Date columns of the sources.
DATE_COLUMNS = (
    ("payment_txns", "transaction_date"), ("payment_txns", "membership_expire_date"),
    ("listening_logs", "date"), ("subscribers", "registration_init_time"),
)


def date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest valid date of each date column, and its count of invalid values."""
    t = Tables(spark, tables_dir)
    parts = []
    for table, col in DATE_COLUMNS:
        d = parse_yyyymmdd(col)
        parts.append(t.raw(table).agg(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.min(d).alias("min_date"), F.max(d).alias("max_date"),
            F.count_if(F.col(col).isNotNull() & d.isNull()).cast("bigint").alias("n_invalid")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def negative_gap_counts(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Users whose raw day gaps are negative or NULL, per gap."""
    t = Tables(spark, tables_dir)
    from lapsekit.operators.payments import payment_features

    feats = payment_features(t.payments(), cutoff)
    j = t.train_labels().join(feats, "msno", "left").join(t.members(), "msno", "left")
    gaps = raw_gaps()
    names = {"NEW_MEMBERSHIP_DURATION_DAYS": "raw_duration_days",
             "NEW_LAST_TRANS_TO_EXPIRE_DAYS": "raw_last_to_expire_days",
             "NEW_REG_TO_LAST_TRANS_DAYS": "raw_reg_to_last_days"}
    aggs = []
    for g, n in names.items():
        aggs += [F.count_if(gaps[g] < 0).alias(f"neg::{n}"), F.count_if(gaps[g].isNull()).alias(f"null::{n}")]
    wide = j.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("gap"), F.col(f"neg::{n}").cast("bigint").alias("n_negative"),
                              F.col(f"null::{n}").cast("bigint").alias("n_null")) for n in names.values()])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def churn_rate_by_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of training label users with and without a cleaned age."""
    t = Tables(spark, tables_dir)
    j = t.train_labels().join(t.members().select("msno", "bd"), "msno", "left")
    return j.groupBy(clean_age("bd").isNull().alias("age_missing")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("is_churn").alias("churn_rate"))


def age_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the 30 smallest and 30 largest raw age values."""
    return po.edge_values(Tables(spark, tables_dir).raw("subscribers"), "bd", 30)


def top_users_by_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with most payment rows."""
    return po.top_keys(Tables(spark, tables_dir).raw("payment_txns"), "msno", 10)


#: Features compared by the leakage audit.
AUDIT_FEATURES = ("TRANSACTION_DATE_MAX", "MEMBERSHIP_EXPIRE_DATE_MAX", "PAYMENT_METHOD_ID_NUNIQUE",
                  "IS_CANCEL_SUM", "IS_AUTO_RENEW_MEAN")


def leakage_audit(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Per feature: label users whose value changes when payments after the cutoff are removed."""
    t = Tables(spark, tables_dir)
    uncut = all_history_features(spark, tables_dir).select("msno", *[F.col(c).alias(f"u::{c}") for c in AUDIT_FEATURES])
    cut = snapshot(spark, tables_dir).select("msno", *AUDIT_FEATURES)
    j = cut.join(uncut, "msno", "inner")
    wide = j.agg(*[F.count_if(~F.col(c).eqNullSafe(F.col(f"u::{c}"))).alias(c) for c in AUDIT_FEATURES])
    future = t.payments().where(F.col("transaction_date") > F.lit(cutoff).cast("date")) \
        .join(t.train_labels().select("msno"), "msno", "left_semi").agg(F.count(F.lit(1)).alias("n_future_rows"))
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("n_changed"))
                     for c in AUDIT_FEATURES])
    long = wide.select(F.explode(rows).alias("r")).select("r.*").withColumn("_k", F.lit(1))
    return long.join(F.broadcast(future.withColumn("_k", F.lit(1))), "_k").select(
        "feature", "n_changed", F.col("n_future_rows").cast("bigint"))


#: Presence flag of each source table.
PRESENCE_FLAGS = {"subscribers": "in_members", "churn_labels": "in_labels", "churn_labels_v2": "in_labels_v2",
                  "payment_txns": "in_payments", "listening_logs": "in_logs"}


def key_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct key of the five tables with the tables it appears in."""
    t = _raw_tables(spark, tables_dir)
    return po.key_presence({n: t[n].select("msno") for n in PRESENCE_FLAGS}, PRESENCE_FLAGS).select(
        "msno", *PRESENCE_FLAGS.values())


#: Flag, checked column, and the condition that must hold on both or neither side.
FLAG_CHECKS = (
    ("NEW_NO_TRANSACTION", "TRANSACTION_DATE_MAX", "(NEW_NO_TRANSACTION = 1) <> (TRANSACTION_DATE_MAX IS NULL)"),
    ("NEW_NO_MEMBER_INFO", "registration_init_time", "(NEW_NO_MEMBER_INFO = 1) <> (registration_init_time IS NULL)"),
    ("NEW_GENDER_MISSING", "gender", "(NEW_GENDER_MISSING = 1) <> (gender IS NULL)"),
    ("NEW_IS_DISCOUNT_USER", "NEW_NO_TRANSACTION", "(NEW_IS_DISCOUNT_USER IS NULL) <> (NEW_NO_TRANSACTION = 1)"),
)


def null_pattern_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (flag, column): rows where the flag disagrees with the column it describes."""
    snap = snapshot(spark, tables_dir)
    wide = snap.agg(*[F.count_if(F.expr(differs)).alias(f"{f}::{c}") for f, c, differs in FLAG_CHECKS])
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.lit(c).alias("checked_column"),
                              F.col(f"{f}::{c}").cast("bigint").alias("mismatches")) for f, c, _ in FLAG_CHECKS])
    return wide.select(F.explode(rows).alias("r")).select("r.*").withColumn("holds", F.col("mismatches") == 0)


# ---------------------------------------------------------------- reference SQL


def _key_sql(t: str) -> str:
    return f"""SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT msno) AS BIGINT) AS distinct_msno,
  CAST(COUNT(*) FILTER (WHERE msno IS NULL) AS BIGINT) AS null_msno,
  CAST(COUNT(*) - COUNT(DISTINCT msno) - COUNT(*) FILTER (WHERE msno IS NULL) AS BIGINT) AS repeated_keys,
  CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows,
  (COUNT(*) - COUNT(DISTINCT msno) - COUNT(*) FILTER (WHERE msno IS NULL)) = 0 AND COUNT(*) FILTER (WHERE msno IS NULL) = 0 AS is_unique
FROM {t}"""


KEY_UNIQUENESS_SQL = "\nUNION ALL ".join(_key_sql(t) for t in SOURCE_TABLES)

_COLS = {
    "subscribers": ("msno", "city", "bd", "gender", "registered_via", "registration_init_time"),
    "churn_labels": ("msno", "is_churn"),
    "churn_labels_v2": ("msno", "is_churn"),
    "payment_txns": ("msno", "payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
                     "is_auto_renew", "is_cancel", "transaction_date", "membership_expire_date"),
    "listening_logs": ("msno", "date", "num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"),
}

TOTAL_NULLS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({' + '.join(f'COUNT(*) FILTER (WHERE {c} IS NULL)' for c in cols)} AS BIGINT) AS total_nulls, "
    f"CAST(COUNT(*) * {len(cols)} AS BIGINT) AS cells FROM {t}" for t, cols in _COLS.items())

_SNAP_COLS = ("msno", "is_churn", "PAYMENT_METHOD_ID_NUNIQUE", "PAYMENT_METHOD_ID_LAST", "PAYMENT_PLAN_DAYS_MEAN",
              "PAYMENT_PLAN_DAYS_LAST", "PLAN_LIST_PRICE_MEAN", "PLAN_LIST_PRICE_LAST", "ACTUAL_AMOUNT_PAID_MEAN",
              "ACTUAL_AMOUNT_PAID_LAST", "IS_AUTO_RENEW_MEAN", "IS_AUTO_RENEW_LAST", "IS_CANCEL_SUM", "IS_CANCEL_MEAN",
              "IS_CANCEL_LAST", "TRANSACTION_DATE_MAX", "TRANSACTION_DATE_MIN", "MEMBERSHIP_EXPIRE_DATE_MAX", "city", "bd",
              "gender", "registered_via", "registration_init_time", "NEW_NO_TRANSACTION", "NEW_NO_MEMBER_INFO",
              "NEW_GENDER_MISSING", "NEW_MEMBERSHIP_DURATION_DAYS", "NEW_LAST_TRANS_TO_EXPIRE_DAYS",
              "NEW_REG_TO_LAST_TRANS_DAYS", "NEW_PRICE_DIFF_LAST", "NEW_PRICE_DIFF_MEAN", "NEW_IS_DISCOUNT_USER",
              "NEW_CANCEL_RATE", "NEW_AUTO_RENEW_RATE")

MISSING_VALUES_SQL = f"""WITH s AS ({SNAPSHOT_TRAIN_SQL}),
m AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS n, COUNT(*) AS r FROM s" for c in _SNAP_COLS)})
SELECT column_name, CAST(n AS BIGINT) AS n_missing, 100.0 * n / r AS ratio FROM m WHERE n > 0"""

CAT_SUMMARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n, "
    f"100.0 * COUNT(*) / (SELECT COUNT(*) FROM {t}) AS ratio FROM {t} GROUP BY {c}"
    for t, cols in CATEGORICAL_SOURCE_COLUMNS.items() for c in cols)

_QN = ", ".join(f"quantile_cont(v, {q}) AS q{int(round(q * 100)):02d}" for q in po.SUMMARY_QUANTILES)
NUM_SUMMARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(v) AS BIGINT) AS count, AVG(v) AS mean, "
    f"STDDEV_SAMP(v) AS std, MIN(v) AS min, MAX(v) AS max, {_QN} FROM (SELECT CAST({c} AS DOUBLE) AS v FROM {t} WHERE {c} IS NOT NULL)"
    for t, cols in NUMERIC_SOURCE_COLUMNS.items() for c in cols)

_TEXT_SNAP = ("msno", "gender")
COLUMN_ROLES_SQL = f"""WITH s AS ({SNAPSHOT_TRAIN_SQL}),
d AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS n_distinct, {str(c in _TEXT_SNAP).upper()} AS is_text FROM s" for c in _SNAP_COLS)})
SELECT column_name,
  CASE WHEN is_text AND n_distinct > 20 THEN 'cardinal' WHEN is_text THEN 'categorical'
       WHEN n_distinct < 10 THEN 'categorical' ELSE 'numeric' END AS role,
  n_distinct, (NOT is_text) AND n_distinct < 10 AS num_but_cat
FROM d"""

_TEXT_TABLE = (*_TEXT_SNAP, "NEW_AGE_CAT")
COLUMN_ROLE_CHECK_SQL = f"""WITH s AS ({FEATURE_TABLE_NOCUTOFF_SQL}),
d AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS n, {str(c in _TEXT_TABLE).upper()} AS is_text FROM s" for c in (*_SNAP_COLS, "NEW_AGE_CAT"))})
SELECT column_name, CAST(column_name <> 'is_churn' AS INT) AS n_listed, CASE WHEN column_name = 'is_churn' THEN 'unlisted' ELSE 'ok' END AS status,
  CASE WHEN is_text AND n > 20 THEN 'cardinal' WHEN is_text OR n < 10 THEN 'categorical' ELSE 'numeric' END AS inferred_role
FROM d"""

_TYPES = {"msno": "string", "gender": "string", "total_secs": "double"}
TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, '{_TYPES.get(c, 'int')}' AS data_type, "
    f"CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(COUNT(DISTINCT {c}) AS BIGINT) AS n_distinct FROM {t}"
    for t, cols in _COLS.items() for i, c in enumerate(cols))

DATE_RANGES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"MIN(CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE)) AS min_date, "
    f"MAX(CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE)) AS max_date, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NOT NULL AND try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NULL) AS BIGINT) AS n_invalid "
    f"FROM {t}" for t, c in DATE_COLUMNS)

NEGATIVE_GAP_COUNTS_SQL = f"""WITH s AS ({snapshot_sql("churn_labels", "2017-01-31", raw_gap_columns=True)})
SELECT 'raw_duration_days' AS gap, CAST(COUNT(*) FILTER (WHERE g1 < 0) AS BIGINT) AS n_negative, CAST(COUNT(*) FILTER (WHERE g1 IS NULL) AS BIGINT) AS n_null FROM s
UNION ALL SELECT 'raw_last_to_expire_days', CAST(COUNT(*) FILTER (WHERE g2 < 0) AS BIGINT), CAST(COUNT(*) FILTER (WHERE g2 IS NULL) AS BIGINT) FROM s
UNION ALL SELECT 'raw_reg_to_last_days', CAST(COUNT(*) FILTER (WHERE g3 < 0) AS BIGINT), CAST(COUNT(*) FILTER (WHERE g3 IS NULL) AS BIGINT) FROM s"""

CHURN_RATE_BY_MISSING_SQL = """WITH j AS (
  SELECT l.is_churn, CASE WHEN m.bd BETWEEN 1900 AND 2017 THEN 2017 - m.bd ELSE m.bd END AS a
  FROM churn_labels l LEFT JOIN (SELECT * FROM subscribers WHERE msno IS NOT NULL) m ON m.msno = l.msno)
SELECT NOT COALESCE(a BETWEEN 10 AND 100, FALSE) AS age_missing, CAST(COUNT(*) AS BIGINT) AS n, AVG(is_churn) AS churn_rate
FROM j GROUP BY 1"""

AGE_EDGES_SQL = """WITH c AS (SELECT bd, CAST(COUNT(*) AS BIGINT) AS n FROM subscribers WHERE bd IS NOT NULL GROUP BY bd)
SELECT 'low' AS edge, bd, n FROM (SELECT * FROM c ORDER BY bd LIMIT 30)
UNION ALL SELECT 'high', bd, n FROM (SELECT * FROM c ORDER BY bd DESC LIMIT 30)"""

TOP_USERS_BY_TX_SQL = """SELECT msno, n, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, msno) AS INT) AS rank
FROM (SELECT msno, CAST(COUNT(*) AS BIGINT) AS n FROM payment_txns WHERE msno IS NOT NULL GROUP BY msno)
ORDER BY n DESC, msno LIMIT 10"""

LEAKAGE_AUDIT_SQL = f"""WITH s AS ({SNAPSHOT_TRAIN_SQL}), u AS ({FEATURE_TABLE_NOCUTOFF_SQL}),
j AS (SELECT s.*, u.TRANSACTION_DATE_MAX AS u1, u.MEMBERSHIP_EXPIRE_DATE_MAX AS u2, u.PAYMENT_METHOD_ID_NUNIQUE AS u3,
             u.IS_CANCEL_SUM AS u4, u.IS_AUTO_RENEW_MEAN AS u5 FROM s JOIN u USING (msno)),
f AS (SELECT COUNT(*) AS n FROM payment_txns p WHERE p.msno IN (SELECT msno FROM churn_labels)
      AND try_strptime(CAST(p.transaction_date AS VARCHAR), '%Y%m%d') > TIMESTAMP '2017-01-31 00:00:00')
SELECT 'TRANSACTION_DATE_MAX' AS feature, CAST(COUNT(*) FILTER (WHERE TRANSACTION_DATE_MAX IS DISTINCT FROM u1) AS BIGINT) AS n_changed, (SELECT CAST(n AS BIGINT) FROM f) AS n_future_rows FROM j
UNION ALL SELECT 'MEMBERSHIP_EXPIRE_DATE_MAX', CAST(COUNT(*) FILTER (WHERE MEMBERSHIP_EXPIRE_DATE_MAX IS DISTINCT FROM u2) AS BIGINT), (SELECT CAST(n AS BIGINT) FROM f) FROM j
UNION ALL SELECT 'PAYMENT_METHOD_ID_NUNIQUE', CAST(COUNT(*) FILTER (WHERE PAYMENT_METHOD_ID_NUNIQUE IS DISTINCT FROM u3) AS BIGINT), (SELECT CAST(n AS BIGINT) FROM f) FROM j
UNION ALL SELECT 'IS_CANCEL_SUM', CAST(COUNT(*) FILTER (WHERE IS_CANCEL_SUM IS DISTINCT FROM u4) AS BIGINT), (SELECT CAST(n AS BIGINT) FROM f) FROM j
UNION ALL SELECT 'IS_AUTO_RENEW_MEAN', CAST(COUNT(*) FILTER (WHERE IS_AUTO_RENEW_MEAN IS DISTINCT FROM u5) AS BIGINT), (SELECT CAST(n AS BIGINT) FROM f) FROM j"""

KEY_UNION_SQL = """WITH k AS (
  SELECT msno, 'm' AS s FROM subscribers UNION ALL SELECT msno, 'l' FROM churn_labels
  UNION ALL SELECT msno, 'v' FROM churn_labels_v2 UNION ALL SELECT msno, 'p' FROM payment_txns
  UNION ALL SELECT msno, 'g' FROM listening_logs)
SELECT msno, bool_or(s = 'm') AS in_members, bool_or(s = 'l') AS in_labels, bool_or(s = 'v') AS in_labels_v2,
  bool_or(s = 'p') AS in_payments, bool_or(s = 'g') AS in_logs
FROM k WHERE msno IS NOT NULL GROUP BY msno"""

NULL_PATTERN_CHECK_SQL = f"""WITH s AS ({SNAPSHOT_TRAIN_SQL})
{" UNION ALL ".join(
    f"SELECT '{f}' AS flag, '{c}' AS checked_column, CAST(COUNT(*) FILTER (WHERE {differs}) AS BIGINT) AS mismatches, "
    f"COUNT(*) FILTER (WHERE {differs}) = 0 AS holds FROM s" for f, c, differs in FLAG_CHECKS)}"""
