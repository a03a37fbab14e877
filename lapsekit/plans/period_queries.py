"""Queries over a user's whole history: renewal examples, listening before them, memberships, retention and streaks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.dates import to_date_value
from lapsekit.operators import periods as po
from lapsekit.operators.asof import daily_payments, log_windows_as_of, payment_features_on, payment_history
from lapsekit.operators.listening import FOUR_WINDOWS, WINDOW_MEASURES
from lapsekit.operators.payments import PAYMENT_COLUMNS, PAYMENT_FEATURES
from lapsekit.operators.snapshot import SNAPSHOT_COLUMNS, derive, member_fields
from lapsekit.plans.context import TRAIN_CUTOFF, Tables
from lapsekit.plans.sql_common import TYPED_LOGS_CTE, TYPED_PAYMENTS_CTE, payment_feature_select
from lapsekit.session import output_dir, written_copy
from lapsekit.sources.sinks import saved_table

#: Snapshot columns that are no measures: keys, labels, dates, texts and codes.
_NO_MEASURES = (
    "msno", "is_churn", "PAYMENT_METHOD_ID_LAST", "TRANSACTION_DATE_MAX", "TRANSACTION_DATE_MIN", "MEMBERSHIP_EXPIRE_DATE_MAX",
    "city", "gender", "registered_via", "registration_init_time")
HISTORY_FEATURES = tuple(c for c in SNAPSHOT_COLUMNS if c not in _NO_MEASURES)


def renewal_examples(spark: SparkSession, tables_dir: str, grace_days: int = 30, out_dir: str | None = None) -> DataFrame:
    """One training example per user and payment day: what was known that day, and whether the membership was renewed.

    Only days whose outcome is known are kept: the membership was not over yet,
    and its grace days end within the table.  The examples are written.
    """
    daily = written_copy(daily_payments(Tables(spark, tables_dir).payments()), "daily-payments")
    latest = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    expiry = F.col("MEMBERSHIP_EXPIRE_DATE_MAX")
    known = payment_history(daily).where((expiry >= F.col("label_cutoff")) & (F.date_add(expiry, grace_days) <= latest))
    renewals = daily.select(F.col("msno").alias("payer"), "day", "renewed_until").where("renewed_until IS NOT NULL")
    renewed = known.select("msno", "label_cutoff", expiry).join(
        renewals, (F.col("msno") == F.col("payer")) & (F.col("day") > F.col("label_cutoff"))
        & (F.col("day") <= F.date_add(expiry, grace_days)) & (F.col("renewed_until") > expiry), "left_semi")
    labelled = known.join(renewed.select("msno", "label_cutoff", F.lit(0).alias("renewed")), ["msno", "label_cutoff"], "left")
    examples = labelled.select("msno", "label_cutoff", F.coalesce("renewed", F.lit(1)).alias("is_churn"), *PAYMENT_FEATURES)
    return saved_table(examples, f"{output_dir(spark, out_dir, 'renewals')}/examples")


def renewal_listening(spark: SparkSession, tables_dir: str, grace_days: int = 30) -> DataFrame:
    """Listening in the 30, 60, 90 and 180 days before each renewal example."""
    examples = renewal_examples(spark, tables_dir, grace_days)
    return log_windows_as_of(Tables(spark, tables_dir).logs(), examples, FOUR_WINDOWS, tuple(WINDOW_MEASURES))


def month_ends(first: str = "2015-01-31", last: str = "2017-03-31") -> list[dt.date]:
    """The last day of each month from that of ``first`` to that of ``last``."""
    a, b = to_date_value(first), to_date_value(last)
    starts = [divmod(m, 12) for m in range(a.year * 12 + a.month, b.year * 12 + b.month + 1)]  # of the month after each
    return [dt.date(year, month + 1, 1) - dt.timedelta(1) for year, month in starts]


def feature_history(spark: SparkSession, tables_dir: str, ends: Sequence | None = None, features: Sequence[str] = HISTORY_FEATURES) -> DataFrame:
    """Mean and share of missing values of each snapshot feature at every month end, to see when a drift began.

    The users of a month end are those whose membership expires in the month after it.
    """
    t, ends = Tables(spark, tables_dir), [to_date_value(d) for d in ends or month_ends()]
    known = payment_features_on(daily_payments(t.payments(until=max(ends))), ends)
    due = known.where(F.trunc("MEMBERSHIP_EXPIRE_DATE_MAX", "month") == F.add_months(F.trunc("cutoff", "month"), 1))
    values = derive(due.join(member_fields(t.members()), "msno", "left"))
    found = values.groupBy("cutoff").agg(F.count("*").alias("n_users"), *[F.struct(F.avg(c).alias("mean"), F.count_if(F.col(c).isNull()).alias("nulls")).alias(c) for c in features])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c)["mean"].alias("mean"), F.col(c)["nulls"].alias("nulls")) for c in features]))
    rows = found.select(F.col("cutoff").alias("month_end"), "n_users", stacked.alias("f")).select("month_end", "f.feature", "n_users", "f.mean", "f.nulls")
    grid = spark.createDataFrame([(c, d) for c in features for d in ends], "feature string, month_end date")
    return grid.join(rows, ["feature", "month_end"], "left").select(
        "feature", "month_end", F.coalesce("n_users", F.lit(0)).alias("n_users"), "mean", F.try_divide("nulls", "n_users").alias("null_share"))


def membership_periods(spark: SparkSession, tables_dir: str, grace_days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Periods of paying membership without a break of more than the grace days; written."""
    payments = Tables(spark, tables_dir).payments().select(*PAYMENT_COLUMNS)
    return saved_table(po.membership_periods(payments, grace_days), f"{output_dir(spark, out_dir, 'memberships')}/periods")


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the users who joined in a month that are members at the end of each later month."""
    last_day = Tables(spark, tables_dir).payments().agg(F.max("transaction_date")).first()[0]
    return po.retention(membership_periods(spark, tables_dir), last_day)


def listening_sessions(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Streaks of consecutive listening days up to ``cutoff``."""
    return po.streaks(Tables(spark, tables_dir).logs(until=cutoff))


# ---------------------------------------------------------------- reference SQL

RENEWAL_EXAMPLES_SQL = f"""WITH {TYPED_PAYMENTS_CTE},
d AS (SELECT DISTINCT msno AS u, transaction_date AS label_cutoff FROM txo),
f AS ({payment_feature_select("TRUE", "txo JOIN d ON txo.msno = d.u AND txo.transaction_date <= d.label_cutoff", "msno, label_cutoff")})
SELECT f.msno, f.label_cutoff, CAST(NOT EXISTS (
    SELECT 1 FROM txo t WHERE t.msno = f.msno AND t.transaction_date > f.label_cutoff AND t.is_cancel = 0
      AND t.transaction_date <= f.MEMBERSHIP_EXPIRE_DATE_MAX + INTERVAL 30 DAY AND t.membership_expire_date > f.MEMBERSHIP_EXPIRE_DATE_MAX) AS INT) AS is_churn,
  {", ".join(f"f.{c}" for c in PAYMENT_FEATURES)}
FROM f WHERE f.MEMBERSHIP_EXPIRE_DATE_MAX >= f.label_cutoff
  AND f.MEMBERSHIP_EXPIRE_DATE_MAX + INTERVAL 30 DAY <= (SELECT MAX(transaction_date) FROM txo)"""

_LOG_SUMS = ", ".join(
    f"CAST(COALESCE({total} FILTER (WHERE date > label_cutoff - INTERVAL {n} DAY), 0) AS {kind}) AS LOG_{tag}_{n}"
    for tag, total, kind in (("DAYS", "COUNT(date)", "BIGINT"), ("SECS", "SUM(total_secs)", "DOUBLE"), ("UNQ", "SUM(num_unq)", "BIGINT"),
                             ("NUM100", "SUM(num_100)", "BIGINT"), ("PLAYS", "SUM(plays)", "BIGINT"))
    for n in FOUR_WINDOWS)

RENEWAL_LISTENING_SQL = f"""WITH e AS ({RENEWAL_EXAMPLES_SQL}), {TYPED_LOGS_CTE}
SELECT e.msno, e.label_cutoff, MAX(date) AS LOG_DATE_MAX, {_LOG_SUMS}
FROM e LEFT JOIN logs ON logs.msno = e.msno AND date <= label_cutoff GROUP BY 1, 2"""

MEMBERSHIP_PERIODS_SQL = f"""WITH {TYPED_PAYMENTS_CTE},
used AS (SELECT DISTINCT * FROM txo WHERE is_cancel = 0 AND membership_expire_date >= transaction_date),
known AS (SELECT *, MAX(membership_expire_date) OVER (PARTITION BY msno ORDER BY transaction_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS k FROM used),
days AS (SELECT msno, transaction_date AS d, bool_or(k IS NULL OR transaction_date > k + INTERVAL 30 DAY) AS fresh FROM known GROUP BY 1, 2),
numbered AS (SELECT *, SUM(CAST(fresh AS INT)) OVER (PARTITION BY msno ORDER BY d) AS p FROM days),
periods AS (
  SELECT n.msno, p, MIN(d) AS start_date, MAX(membership_expire_date) AS end_date, COUNT(*) AS n_payments, CAST(SUM(COALESCE(actual_amount_paid, 0)) AS DOUBLE) AS amount_paid
  FROM numbered n JOIN used u ON u.msno = n.msno AND u.transaction_date = n.d GROUP BY 1, 2)
SELECT msno, start_date, end_date, n_payments, amount_paid,
  CAST(date_diff('day', end_date, LEAD(start_date) OVER (PARTITION BY msno ORDER BY p)) AS INT) AS gap_days,
  end_date + INTERVAL 30 DAY < (SELECT MAX(transaction_date) FROM txo) AS ended
FROM periods"""

RETENTION_COHORTS_SQL = f"""WITH p AS ({MEMBERSHIP_PERIODS_SQL}),
c AS (SELECT msno, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort FROM p GROUP BY 1),
t AS (SELECT MAX(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d')) AS latest FROM payment_txns),
m AS (SELECT CAST(UNNEST(generate_series(TIMESTAMP '2000-01-01', latest, INTERVAL 1 MONTH)) AS DATE) AS month FROM t),
g AS (SELECT cohort, month, COUNT(*) AS n_users FROM c JOIN m ON month >= cohort WHERE last_day(month) <= (SELECT latest FROM t) GROUP BY 1, 2),
a AS (SELECT cohort, month, n_users, (
    SELECT COUNT(*) FROM p JOIN c USING (msno) WHERE c.cohort = g.cohort AND start_date <= last_day(g.month) AND end_date >= last_day(g.month)) AS active_users FROM g)
SELECT *, active_users / n_users AS retention FROM a"""

LISTENING_SESSIONS_SQL = f"""WITH {TYPED_LOGS_CTE},
d AS (SELECT DISTINCT msno, date FROM logs WHERE date <= DATE '2017-01-31'),
b AS (SELECT a.msno, a.date AS start_date, (SELECT MIN(e.date) FROM d e WHERE e.msno = a.msno AND e.date >= a.date
        AND NOT EXISTS (SELECT 1 FROM d n WHERE n.msno = e.msno AND n.date = e.date + INTERVAL 1 DAY)) AS end_date
      FROM d a WHERE NOT EXISTS (SELECT 1 FROM d n WHERE n.msno = a.msno AND n.date = a.date - INTERVAL 1 DAY))
SELECT msno, start_date, end_date, CAST(date_diff('day', start_date, end_date) + 1 AS INT) AS n_days,
  CAST(date_diff('day', end_date, LEAD(start_date) OVER (PARTITION BY msno ORDER BY start_date)) - 1 AS INT) AS gap_days
FROM b"""
