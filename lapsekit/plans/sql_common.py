"""Shared SQL text for the reference queries kept beside each query.

The reference SQL restates what a query returns in plain SQL over the raw
tables (registered as views under their own names); the test suite runs it
with an independent engine and compares.  These CTEs type the raw tables.
"""

#: Typed payment rows with the same total order key the Spark operators use.
TYPED_PAYMENTS_CTE = """
tx AS (
  SELECT msno, payment_method_id, payment_plan_days,
         CAST(plan_list_price AS DOUBLE) AS plan_list_price,
         CAST(actual_amount_paid AS DOUBLE) AS actual_amount_paid,
         is_auto_renew, is_cancel,
         CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) AS transaction_date,
         CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) AS membership_expire_date
  FROM payment_txns WHERE msno IS NOT NULL
),
txo AS (
  SELECT *, date_diff('day', DATE '1970-01-01', transaction_date) * 68719476736
            + (('0x' || substr(md5(concat_ws('|', msno, payment_method_id, payment_plan_days, plan_list_price,
                 actual_amount_paid, is_auto_renew, is_cancel, transaction_date, membership_expire_date)), 1, 12))::BIGINT >> 12) AS ord
  FROM tx WHERE transaction_date IS NOT NULL
)"""

#: Typed member rows.
TYPED_MEMBERS_CTE = """
mem AS (
  SELECT msno, city, bd, gender, registered_via,
         CAST(try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') AS DATE) AS registration_init_time
  FROM subscribers WHERE msno IS NOT NULL
)"""

#: Typed listening rows with the play total.
TYPED_LOGS_CTE = """
logs AS (
  SELECT msno, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         num_25, num_50, num_75, num_985, num_100, num_unq, total_secs,
         CAST(num_25 AS BIGINT) + num_50 + num_75 + num_985 + num_100 AS plays
  FROM listening_logs WHERE msno IS NOT NULL
)"""


def payment_feature_select(where: str, rows: str = "txo", keys: str = "msno") -> str:
    """SELECT of the 16 payment features by ``keys`` over the typed payment ``rows`` matching ``where``."""
    def last(c: str) -> str:
        return f"arg_max({c}, ord) FILTER (WHERE {c} IS NOT NULL)"

    return f"""
  SELECT {keys},
    CAST(COUNT(DISTINCT payment_method_id) AS BIGINT) AS PAYMENT_METHOD_ID_NUNIQUE,
    {last('payment_method_id')} AS PAYMENT_METHOD_ID_LAST,
    AVG(payment_plan_days) AS PAYMENT_PLAN_DAYS_MEAN, {last('payment_plan_days')} AS PAYMENT_PLAN_DAYS_LAST,
    AVG(plan_list_price) AS PLAN_LIST_PRICE_MEAN, {last('plan_list_price')} AS PLAN_LIST_PRICE_LAST,
    AVG(actual_amount_paid) AS ACTUAL_AMOUNT_PAID_MEAN, {last('actual_amount_paid')} AS ACTUAL_AMOUNT_PAID_LAST,
    AVG(is_auto_renew) AS IS_AUTO_RENEW_MEAN, {last('is_auto_renew')} AS IS_AUTO_RENEW_LAST,
    CAST(COALESCE(SUM(is_cancel), 0) AS BIGINT) AS IS_CANCEL_SUM, AVG(is_cancel) AS IS_CANCEL_MEAN,
    {last('is_cancel')} AS IS_CANCEL_LAST,
    MAX(transaction_date) AS TRANSACTION_DATE_MAX, MIN(transaction_date) AS TRANSACTION_DATE_MIN,
    MAX(membership_expire_date) AS MEMBERSHIP_EXPIRE_DATE_MAX
  FROM {rows} WHERE {where}
  GROUP BY {keys}"""
