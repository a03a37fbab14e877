"""Payment queries at a cutoff: visible rows, per-user features, windows, latest row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from lapsekit.functions.dates import shift_days
from lapsekit.operators.payments import (
    DEFAULT_WINDOWS,
    PAYMENT_COLUMNS,
    latest_payment,
    payment_features,
    window_features,
)
from lapsekit.plans.context import TRAIN_CUTOFF, Tables
from lapsekit.plans.sql_common import TYPED_PAYMENTS_CTE, payment_feature_select


def tx_cutoff_filter(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Payment rows visible at ``cutoff`` (inclusive), typed; repeated rows kept."""
    return Tables(spark, tables_dir).payments(until=cutoff).select(*PAYMENT_COLUMNS)


def tx_features(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Per-user payment features at ``cutoff``."""
    return payment_features(Tables(spark, tables_dir).payments(until=cutoff), cutoff)


def tx_window_30(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF, days: int = 30) -> DataFrame:
    """Payment features over the ``days`` days ending at ``cutoff``; users without rows there are absent."""
    tx = Tables(spark, tables_dir).payments(until=cutoff, after=shift_days(cutoff, -days))
    return window_features(tx, cutoff, days)


def tx_windows_wide(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Payment features plus the 15/30/60/90-day windows, one aggregation, one wide row per user."""
    return payment_features(Tables(spark, tables_dir).payments(until=cutoff), cutoff, windows)


def tx_latest_row(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """The user's latest visible payment row, all fields from that one row."""
    return latest_payment(Tables(spark, tables_dir).payments(until=cutoff), cutoff).select(
        "msno", "transaction_date", "payment_method_id", "payment_plan_days", "plan_list_price",
        "actual_amount_paid", "is_auto_renew", "is_cancel", "membership_expire_date",
    )


TX_CUTOFF_FILTER_SQL = f"""WITH {TYPED_PAYMENTS_CTE}
SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
       is_auto_renew, is_cancel, transaction_date, membership_expire_date
FROM tx WHERE transaction_date <= DATE '2017-01-31'"""

TX_FEATURES_SQL = f"""WITH {TYPED_PAYMENTS_CTE}
{payment_feature_select("transaction_date <= DATE '2017-01-31'")}"""


def _window_sql(n: int, null_when_empty: bool) -> str:
    lo = f"DATE '2017-01-31' - INTERVAL {n} DAY"
    inw = f"transaction_date > {lo}"
    cnt = f"COUNT(*) FILTER (WHERE {inw})"

    def g(expr: str) -> str:
        return f"CASE WHEN {cnt} > 0 THEN {expr} END" if null_when_empty else expr

    return f""",
    {g(f"CAST(COUNT(DISTINCT payment_method_id) FILTER (WHERE {inw}) AS BIGINT)")} AS W{n}_PAYMENT_METHOD_ID_NUNIQUE,
    {g(f"AVG(payment_plan_days) FILTER (WHERE {inw})")} AS W{n}_PAYMENT_PLAN_DAYS_MEAN,
    {g(f"AVG(plan_list_price) FILTER (WHERE {inw})")} AS W{n}_PLAN_LIST_PRICE_MEAN,
    {g(f"AVG(actual_amount_paid) FILTER (WHERE {inw})")} AS W{n}_ACTUAL_AMOUNT_PAID_MEAN,
    {g(f"AVG(is_auto_renew) FILTER (WHERE {inw})")} AS W{n}_IS_AUTO_RENEW_MEAN,
    {g(f"CAST(COALESCE(SUM(is_cancel) FILTER (WHERE {inw}), 0) AS BIGINT)")} AS W{n}_IS_CANCEL_SUM,
    {g(f"AVG(is_cancel) FILTER (WHERE {inw})")} AS W{n}_IS_CANCEL_MEAN,
    {g(f"CAST({cnt} AS BIGINT)")} AS W{n}_TRANSACTION_DATE_COUNT"""


TX_WINDOW_30_SQL = f"""WITH {TYPED_PAYMENTS_CTE}
SELECT msno{_window_sql(30, False)}
FROM txo WHERE transaction_date <= DATE '2017-01-31' AND transaction_date > DATE '2017-01-31' - INTERVAL 30 DAY
GROUP BY msno"""

TX_WINDOWS_WIDE_SQL = f"""WITH {TYPED_PAYMENTS_CTE},
base AS ({payment_feature_select("transaction_date <= DATE '2017-01-31'")}),
win AS (
  SELECT msno{''.join(_window_sql(n, True) for n in (15, 30, 60, 90))}
  FROM txo WHERE transaction_date <= DATE '2017-01-31' GROUP BY msno)
SELECT * FROM base JOIN win USING (msno)"""

TX_LATEST_ROW_SQL = f"""WITH {TYPED_PAYMENTS_CTE}
SELECT msno, MAX(transaction_date) AS transaction_date,
  arg_max_null(payment_method_id, ord) AS payment_method_id, arg_max_null(payment_plan_days, ord) AS payment_plan_days,
  arg_max_null(plan_list_price, ord) AS plan_list_price, arg_max_null(actual_amount_paid, ord) AS actual_amount_paid,
  arg_max_null(is_auto_renew, ord) AS is_auto_renew, arg_max_null(is_cancel, ord) AS is_cancel,
  arg_max_null(membership_expire_date, ord) AS membership_expire_date
FROM txo WHERE transaction_date <= DATE '2017-01-31' GROUP BY msno"""

