"""Snapshot queries: the point-in-time snapshots, their parts and the leaky no-cutoff table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.dates import date_literal, to_date_value
from lapsekit.functions.members import age_band as age_band_expr
from lapsekit.functions.members import clean_age
from lapsekit.operators.payments import PAYMENT_FEATURES, payment_features
from lapsekit.operators.snapshot import (
    GAP_COLUMNS,
    build_snapshot,
    build_snapshot_series,
    feature_table_nocutoff as feature_table_nocutoff_op,
    join_tree_payments_first,
    raw_gaps,
)
from lapsekit.plans.context import (
    TRAIN_CUTOFF,
    TRAIN_LABELS,
    VALID_CUTOFF,
    VALID_LABELS,
    Tables,
)
from lapsekit.plans.sql_common import TYPED_MEMBERS_CTE, TYPED_PAYMENTS_CTE, payment_feature_select
from lapsekit.session import output_dir
from lapsekit.sources.sinks import saved_table, write_csv


def snapshot(spark: SparkSession, tables_dir: str, labels: str = TRAIN_LABELS, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Point-in-time snapshot of the users of label table ``labels`` at ``cutoff``."""
    t = Tables(spark, tables_dir)
    return build_snapshot(t.labels(labels), t.payments(until=cutoff), t.members(), cutoff)


def snapshot_train(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training snapshot: ``churn_labels`` users at 2017-01-31."""
    return saved_table(snapshot(spark, tables_dir), f"{output_dir(spark, out_dir, 'snapshots')}/snapshot_train")


def snapshot_valid(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the validation snapshot: ``churn_labels_v2`` users at 2017-02-28."""
    return saved_table(snapshot(spark, tables_dir, VALID_LABELS, VALID_CUTOFF), f"{output_dir(spark, out_dir, 'snapshots')}/snapshot_valid")


def snapshot_series(spark: SparkSession, tables_dir: str, label_cutoffs=None) -> DataFrame:
    """Both snapshots (or any label tables with their cutoffs) from one scan of the payment table.

    One row per (``cutoff``, label row); ``label_cutoffs`` maps label table
    names to cutoffs and defaults to the two snapshot label tables.
    """
    t = Tables(spark, tables_dir)
    pairs = label_cutoffs or {TRAIN_LABELS: TRAIN_CUTOFF, VALID_LABELS: VALID_CUTOFF}
    labels = None
    for name, cutoff in pairs.items():
        part = t.labels(name).select("msno", "is_churn", date_literal(cutoff).alias("cutoff"))
        labels = part if labels is None else labels.unionByName(part)
    latest = max(to_date_value(c) for c in pairs.values())
    return build_snapshot_series(labels, t.payments(until=latest), t.members(), list(pairs.values()))


def join_labels_tx(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Labels ⟕ payment features: one row per label row, features NULL without visible payments."""
    t = Tables(spark, tables_dir)
    feats = payment_features(t.payments(until=cutoff), cutoff)
    return t.train_labels().join(feats, "msno", "left").select("msno", "is_churn", *PAYMENT_FEATURES)


def join_tree_tx_first(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """(payment features ⟕ members) then labels ⟕ that; ``bd`` raw."""
    t = Tables(spark, tables_dir)
    feats = payment_features(t.payments(until=cutoff), cutoff)
    return join_tree_payments_first(t.train_labels(), feats, t.members()).select(
        "msno", "is_churn", *PAYMENT_FEATURES, "city", "bd", "gender", "registered_via", "registration_init_time"
    )


def _train_joined(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    t = Tables(spark, tables_dir)
    feats = payment_features(t.payments(until=cutoff), cutoff)
    return t.train_labels().join(feats, "msno", "left").join(
        t.members().select("msno", "city", "bd", "gender", "registered_via", "registration_init_time"), "msno", "left"
    )


def day_gaps(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """The three day gaps per label user, raw and with negatives nulled."""
    gaps = raw_gaps()
    raw_names = ("raw_duration_days", "raw_last_to_expire_days", "raw_reg_to_last_days")
    df = _train_joined(spark, tables_dir, cutoff)
    return df.select(
        "msno",
        *[F.when(gaps[g] >= 0, gaps[g]).alias(g) for g in GAP_COLUMNS],
        *[gaps[g].alias(r) for g, r in zip(GAP_COLUMNS, raw_names)],
    )


def price_features(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """List-minus-paid gaps and the discount flag per label user."""
    snap = snapshot(spark, tables_dir, TRAIN_LABELS, cutoff)
    return snap.select("msno", "NEW_PRICE_DIFF_MEAN", "NEW_PRICE_DIFF_LAST", "NEW_IS_DISCOUNT_USER")


def missing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-payment, no-member-info and gender-missing flags of the training snapshot."""
    return snapshot(spark, tables_dir).select("msno", "NEW_NO_TRANSACTION", "NEW_NO_MEMBER_INFO", "NEW_GENDER_MISSING")


def age_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed age of every member row: birth years to ages, implausible ages to NULL."""
    m = Tables(spark, tables_dir).raw("subscribers")
    return m.select("msno", F.col("bd").alias("bd_raw"), clean_age("bd").alias("age"))


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age band of every member row from its cleaned age."""
    m = Tables(spark, tables_dir).raw("subscribers")
    return m.select("msno", clean_age("bd").alias("age")).withColumn("NEW_AGE_CAT", age_band_expr("age"))


def all_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-history feature table (no cutoff), joined payments-first; the leaky baseline."""
    t = Tables(spark, tables_dir)
    return feature_table_nocutoff_op(t.train_labels(), t.payments(), t.members())


def feature_table_nocutoff(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of :func:`all_history_features`, and the null count of each of its columns as a CSV report."""
    folder = output_dir(spark, out_dir, "all-history")
    table = saved_table(all_history_features(spark, tables_dir), f"{folder}/features")
    write_csv(table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).unpivot([], table.columns, "column_name", "n_null"), f"{folder}/null_counts")
    return table


# ---------------------------------------------------------------- reference SQL


def snapshot_sql(label_table: str, cutoff: str, raw_gap_columns: bool = False) -> str:
    """Reference SQL of a snapshot of ``label_table`` at ``cutoff`` (ISO date).

    ``raw_gap_columns`` appends the three day gaps before nulling as ``g1..g3``.
    """
    feats = payment_feature_select(f"transaction_date <= DATE '{cutoff}'")
    cols = ", ".join(f"f.{c}" for c in PAYMENT_FEATURES)
    return f"""WITH {TYPED_PAYMENTS_CTE}, {TYPED_MEMBERS_CTE},
f AS ({feats}),
j AS (
  SELECT l.msno, l.is_churn, {cols}, m.city, m.bd AS bd_raw, m.gender, m.registered_via, m.registration_init_time,
    CAST(date_diff('day', f.TRANSACTION_DATE_MIN, f.MEMBERSHIP_EXPIRE_DATE_MAX) AS INT) AS g1,
    CAST(date_diff('day', f.TRANSACTION_DATE_MAX, f.MEMBERSHIP_EXPIRE_DATE_MAX) AS INT) AS g2,
    CAST(date_diff('day', m.registration_init_time, f.TRANSACTION_DATE_MAX) AS INT) AS g3,
    CASE WHEN m.bd BETWEEN 1900 AND 2017 THEN 2017 - m.bd ELSE m.bd END AS age0
  FROM {label_table} l LEFT JOIN f ON f.msno = l.msno LEFT JOIN mem m ON m.msno = l.msno
)
SELECT msno, is_churn, {", ".join(PAYMENT_FEATURES)},
  city, CAST(CASE WHEN age0 BETWEEN 10 AND 100 THEN age0 END AS INT) AS bd, gender, registered_via, registration_init_time,
  CAST(TRANSACTION_DATE_MAX IS NULL AS INT) AS NEW_NO_TRANSACTION,
  CAST(registration_init_time IS NULL AS INT) AS NEW_NO_MEMBER_INFO,
  CAST(gender IS NULL AS INT) AS NEW_GENDER_MISSING,
  CASE WHEN g1 >= 0 THEN g1 END AS NEW_MEMBERSHIP_DURATION_DAYS,
  CASE WHEN g2 >= 0 THEN g2 END AS NEW_LAST_TRANS_TO_EXPIRE_DAYS,
  CASE WHEN g3 >= 0 THEN g3 END AS NEW_REG_TO_LAST_TRANS_DAYS,
  PLAN_LIST_PRICE_LAST - ACTUAL_AMOUNT_PAID_LAST AS NEW_PRICE_DIFF_LAST,
  PLAN_LIST_PRICE_MEAN - ACTUAL_AMOUNT_PAID_MEAN AS NEW_PRICE_DIFF_MEAN,
  CASE WHEN TRANSACTION_DATE_MAX IS NULL THEN NULL
       WHEN ACTUAL_AMOUNT_PAID_MEAN < PLAN_LIST_PRICE_MEAN THEN 1.0 ELSE 0.0 END AS NEW_IS_DISCOUNT_USER,
  IS_CANCEL_MEAN AS NEW_CANCEL_RATE, IS_AUTO_RENEW_MEAN AS NEW_AUTO_RENEW_RATE{", g1, g2, g3" if raw_gap_columns else ""}
FROM j"""


SNAPSHOT_TRAIN_SQL = snapshot_sql("churn_labels", "2017-01-31")
SNAPSHOT_VALID_SQL = snapshot_sql("churn_labels_v2", "2017-02-28")

SNAPSHOT_SERIES_SQL = f"""SELECT DATE '2017-01-31' AS cutoff, * FROM ({SNAPSHOT_TRAIN_SQL})
UNION ALL
SELECT DATE '2017-02-28' AS cutoff, * FROM ({SNAPSHOT_VALID_SQL})"""

JOIN_LABELS_TX_SQL = f"""WITH {TYPED_PAYMENTS_CTE},
f AS ({payment_feature_select("transaction_date <= DATE '2017-01-31'")})
SELECT l.msno, l.is_churn, {", ".join("f." + c for c in PAYMENT_FEATURES)}
FROM churn_labels l LEFT JOIN f ON f.msno = l.msno"""

JOIN_TREE_TX_FIRST_SQL = f"""WITH {TYPED_PAYMENTS_CTE}, {TYPED_MEMBERS_CTE},
f AS ({payment_feature_select("transaction_date <= DATE '2017-01-31'")}),
fm AS (SELECT f.*, m.city, m.bd, m.gender, m.registered_via, m.registration_init_time
       FROM f LEFT JOIN mem m ON m.msno = f.msno)
SELECT l.msno, l.is_churn, {", ".join("fm." + c for c in PAYMENT_FEATURES)},
  fm.city, fm.bd, fm.gender, fm.registered_via, fm.registration_init_time
FROM churn_labels l LEFT JOIN fm ON fm.msno = l.msno"""

DAY_GAPS_SQL = f"""WITH s AS ({snapshot_sql("churn_labels", "2017-01-31", raw_gap_columns=True)})
SELECT msno, NEW_MEMBERSHIP_DURATION_DAYS, NEW_LAST_TRANS_TO_EXPIRE_DAYS, NEW_REG_TO_LAST_TRANS_DAYS,
  g1 AS raw_duration_days, g2 AS raw_last_to_expire_days, g3 AS raw_reg_to_last_days FROM s"""

PRICE_FEATURES_SQL = f"""WITH s AS ({SNAPSHOT_TRAIN_SQL})
SELECT msno, NEW_PRICE_DIFF_MEAN, NEW_PRICE_DIFF_LAST, NEW_IS_DISCOUNT_USER FROM s"""

MISSING_FLAGS_SQL = f"""WITH s AS ({SNAPSHOT_TRAIN_SQL})
SELECT msno, NEW_NO_TRANSACTION, NEW_NO_MEMBER_INFO, NEW_GENDER_MISSING FROM s"""

AGE_CLEAN_SQL = """SELECT msno, bd AS bd_raw,
  CAST(CASE WHEN a BETWEEN 10 AND 100 THEN a END AS INT) AS age
FROM (SELECT msno, bd, CASE WHEN bd BETWEEN 1900 AND 2017 THEN 2017 - bd ELSE bd END AS a FROM subscribers)"""

AGE_BAND_SQL = f"""SELECT msno, age,
  CASE WHEN age IS NULL THEN NULL WHEN age < 25 THEN 'young' WHEN age < 40 THEN 'adult'
       WHEN age < 60 THEN 'middle_age' ELSE 'senior' END AS NEW_AGE_CAT
FROM ({AGE_CLEAN_SQL})"""

FEATURE_TABLE_NOCUTOFF_SQL = f"""WITH {TYPED_PAYMENTS_CTE}, {TYPED_MEMBERS_CTE},
f AS ({payment_feature_select("TRUE")}),
fm AS (SELECT f.*, m.city, m.bd, m.gender, m.registered_via, m.registration_init_time
       FROM f LEFT JOIN mem m ON m.msno = f.msno),
j AS (SELECT l.msno, l.is_churn, fm.* EXCLUDE (msno),
        CASE WHEN fm.bd BETWEEN 1900 AND 2017 THEN 2017 - fm.bd ELSE fm.bd END AS age0
      FROM churn_labels l LEFT JOIN fm ON fm.msno = l.msno),
k AS (SELECT * EXCLUDE (bd, age0), CAST(CASE WHEN age0 BETWEEN 10 AND 100 THEN age0 END AS INT) AS bd FROM j)
SELECT msno, is_churn, {", ".join(PAYMENT_FEATURES)}, city, bd, gender, registered_via, registration_init_time,
  CAST(TRANSACTION_DATE_MAX IS NULL AS INT) AS NEW_NO_TRANSACTION,
  CAST(registration_init_time IS NULL AS INT) AS NEW_NO_MEMBER_INFO,
  CAST(gender IS NULL AS INT) AS NEW_GENDER_MISSING,
  CAST(date_diff('day', TRANSACTION_DATE_MIN, MEMBERSHIP_EXPIRE_DATE_MAX) AS INT) AS NEW_MEMBERSHIP_DURATION_DAYS,
  CAST(date_diff('day', TRANSACTION_DATE_MAX, MEMBERSHIP_EXPIRE_DATE_MAX) AS INT) AS NEW_LAST_TRANS_TO_EXPIRE_DAYS,
  CAST(date_diff('day', registration_init_time, TRANSACTION_DATE_MAX) AS INT) AS NEW_REG_TO_LAST_TRANS_DAYS,
  PLAN_LIST_PRICE_LAST - ACTUAL_AMOUNT_PAID_LAST AS NEW_PRICE_DIFF_LAST,
  PLAN_LIST_PRICE_MEAN - ACTUAL_AMOUNT_PAID_MEAN AS NEW_PRICE_DIFF_MEAN,
  CASE WHEN ACTUAL_AMOUNT_PAID_MEAN < PLAN_LIST_PRICE_MEAN THEN 1.0 ELSE 0.0 END AS NEW_IS_DISCOUNT_USER,
  IS_CANCEL_MEAN AS NEW_CANCEL_RATE, IS_AUTO_RENEW_MEAN AS NEW_AUTO_RENEW_RATE,
  CASE WHEN bd IS NULL THEN NULL WHEN bd < 25 THEN 'young' WHEN bd < 40 THEN 'adult'
       WHEN bd < 60 THEN 'middle_age' ELSE 'senior' END AS NEW_AGE_CAT
FROM k"""
