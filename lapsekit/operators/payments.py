"""Per-user payment features at a cutoff.

All features of one user come out of a single hash aggregation keyed on
``msno``: the "last value" features use ``max_by`` over one BIGINT ordering key
(see :func:`payment_order_key`), payment methods are counted from the set of a
user's codes, and every look-back window is a conditional aggregate in the same
pass.  The plan therefore has one shuffle,
partial (map-side) aggregation before it -- which also absorbs hot users with
very many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.dates import date_literal, shift_days, to_date_value
from lapsekit.sources.tables import PAYMENT_DAY_KEY, day_range

#: Typed payment columns in their fixed order (also the order hashed for tie-breaks).
PAYMENT_COLUMNS = (
    "msno", "payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
    "is_auto_renew", "is_cancel", "transaction_date", "membership_expire_date",
)

#: Columns summarised by mean and by last value, with the type of the last value.
MEAN_LAST_COLUMNS = (
    ("payment_plan_days", "int"),
    ("plan_list_price", "double"),
    ("actual_amount_paid", "double"),
    ("is_auto_renew", "int"),
)

#: Output columns of :func:`payment_features`, in order.
PAYMENT_FEATURES = (
    "PAYMENT_METHOD_ID_NUNIQUE", "PAYMENT_METHOD_ID_LAST",
    "PAYMENT_PLAN_DAYS_MEAN", "PAYMENT_PLAN_DAYS_LAST",
    "PLAN_LIST_PRICE_MEAN", "PLAN_LIST_PRICE_LAST",
    "ACTUAL_AMOUNT_PAID_MEAN", "ACTUAL_AMOUNT_PAID_LAST",
    "IS_AUTO_RENEW_MEAN", "IS_AUTO_RENEW_LAST",
    "IS_CANCEL_SUM", "IS_CANCEL_MEAN", "IS_CANCEL_LAST",
    "TRANSACTION_DATE_MAX", "TRANSACTION_DATE_MIN", "MEMBERSHIP_EXPIRE_DATE_MAX",
)

#: Suffixes of the eight look-back window columns ``W{n}_<suffix>``.
WINDOW_SUFFIXES = (
    "PAYMENT_METHOD_ID_NUNIQUE", "PAYMENT_PLAN_DAYS_MEAN", "PLAN_LIST_PRICE_MEAN",
    "ACTUAL_AMOUNT_PAID_MEAN", "IS_AUTO_RENEW_MEAN", "IS_CANCEL_SUM", "IS_CANCEL_MEAN",
    "TRANSACTION_DATE_COUNT",
)

#: Default look-back windows in days.
DEFAULT_WINDOWS = (15, 30, 60, 90)

#: Bits of the order key left for ties; the day of any yyyyMMdd integer fits above them.
_TIE_BITS = 36
_TIE_MASK_SHIFT = 12  # of 48 md5 bits


def payment_order_key(date_col: str = "transaction_date") -> Column:
    """A total BIGINT order of payment rows: day first, then a row-content hash.

    ``unix_date(day) * 2^36 + h`` where ``h`` is the top 36 bits of the md5 of
    the row's values.  Rows on the same day are ordered by content, so the
    choice among same-day rows is the same on every run and every partitioning
    (identical rows have identical values, so their order does not matter).
    A single primitive key keeps ``max_by`` inside the codegen'd hash aggregate.
    """
    text = F.concat_ws("|", *[F.col(c).cast("string") for c in PAYMENT_COLUMNS])
    tie = F.shiftright(F.conv(F.substring(F.md5(text), 1, 12), 16, 10).cast("bigint"), _TIE_MASK_SHIFT)
    return F.unix_date(F.col(date_col)).cast("bigint") * F.lit(1 << _TIE_BITS) + tie


def _last_non_null(col: str, order: Column) -> Column:
    """Value of ``col`` on the latest row where it is not NULL (NULL if none)."""
    c = F.col(col)
    return F.max_by(c, F.when(c.isNotNull(), order))


def _distinct_methods(code: Column) -> Column:
    return F.size(F.collect_set(code)).cast("bigint")


def _with_order(rows: DataFrame) -> tuple[DataFrame, Column]:
    """Rows with the order key computed once per row instead of once per "last" feature."""
    return rows.withColumn("_order", payment_order_key()), F.col("_order")


def cutoff_filter(tx: DataFrame, cutoff) -> DataFrame:
    """Payment rows visible at ``cutoff``: ``transaction_date <= cutoff`` (inclusive)."""
    return day_range(tx, "transaction_date", PAYMENT_DAY_KEY, until=cutoff)


def _base_aggregates(order: Column, methods: Column) -> list[Column]:
    """``methods`` counts the distinct payment methods."""
    aggs = [
        methods.alias("PAYMENT_METHOD_ID_NUNIQUE"),
        _last_non_null("payment_method_id", order).alias("PAYMENT_METHOD_ID_LAST"),
    ]
    for col, typ in MEAN_LAST_COLUMNS:
        aggs.append(F.avg(col).alias(f"{col.upper()}_MEAN"))
        aggs.append(_last_non_null(col, order).cast(typ).alias(f"{col.upper()}_LAST"))
    aggs += [
        F.coalesce(F.sum("is_cancel"), F.lit(0)).cast("bigint").alias("IS_CANCEL_SUM"),
        F.avg("is_cancel").alias("IS_CANCEL_MEAN"),
        _last_non_null("is_cancel", order).alias("IS_CANCEL_LAST"),
        F.max("transaction_date").alias("TRANSACTION_DATE_MAX"),
        F.min("transaction_date").alias("TRANSACTION_DATE_MIN"),
        F.max("membership_expire_date").alias("MEMBERSHIP_EXPIRE_DATE_MAX"),
    ]
    return aggs


def _window_aggregates(days: int, in_window: Column, null_when_empty: bool) -> list[Column]:
    p = f"W{days}_"

    def w(col: str) -> Column:
        return F.when(in_window, F.col(col))

    n_rows = F.count_if(in_window)
    aggs = {
        "PAYMENT_METHOD_ID_NUNIQUE": _distinct_methods(w("payment_method_id")),
        "PAYMENT_PLAN_DAYS_MEAN": F.avg(w("payment_plan_days")),
        "PLAN_LIST_PRICE_MEAN": F.avg(w("plan_list_price")),
        "ACTUAL_AMOUNT_PAID_MEAN": F.avg(w("actual_amount_paid")),
        "IS_AUTO_RENEW_MEAN": F.avg(w("is_auto_renew")),
        "IS_CANCEL_SUM": F.coalesce(F.sum(w("is_cancel")), F.lit(0)).cast("bigint"),
        "IS_CANCEL_MEAN": F.avg(w("is_cancel")),
        "TRANSACTION_DATE_COUNT": n_rows.cast("bigint"),
    }
    out = []
    for suffix in WINDOW_SUFFIXES:
        expr = aggs[suffix]
        if null_when_empty:
            expr = F.when(n_rows > 0, expr)
        out.append(expr.alias(p + suffix))
    return out


def payment_features(tx: DataFrame, cutoff=None, windows: Sequence[int] = ()) -> DataFrame:
    """Per-user payment features of typed payment rows visible at ``cutoff``.

    One row per ``msno`` with at least one row on or before ``cutoff`` (all rows
    when ``cutoff`` is None): distinct payment methods, means of the plan,
    price, paid and auto-renew fields, per-column last non-null values by
    latest day, cancel sum (0 when all NULL) and mean, first/last payment day
    and latest expiry.  Each window ``n`` in ``windows`` adds the eight
    ``W{n}_`` columns over ``(cutoff - n, cutoff]``, NULL when the user has no
    row in that window -- all in the same single aggregation.
    """
    rows = tx.filter(F.col("msno").isNotNull())
    if cutoff is not None:
        rows = cutoff_filter(rows, cutoff)
    rows, order = _with_order(rows)
    aggs = _base_aggregates(order, _distinct_methods(F.col("payment_method_id")))
    for days in windows:
        if cutoff is None:
            raise ValueError("look-back windows need a cutoff")
        in_window = F.col("transaction_date") > date_literal(shift_days(cutoff, -days))
        aggs += _window_aggregates(days, in_window, null_when_empty=True)
    return rows.groupBy("msno").agg(*aggs)


def payment_features_at(tx: DataFrame, cutoffs: Sequence) -> DataFrame:
    """:func:`payment_features` at several cutoffs in one scan: one row per (``msno``, ``cutoff``).

    Each visible payment row is repeated once for every cutoff it is visible
    at (at most ``len(cutoffs)`` copies, made inside the scan stage) and the
    copies are aggregated by (user, cutoff), so a series of snapshots reads the
    payment table once instead of once per cutoff.  Rows are first summed up by
    payment method: no set of methods is kept for each user, which costs more
    than the second shuffle.  The result at each cutoff equals
    ``payment_features(tx, cutoff)``.
    """
    if not cutoffs:
        raise ValueError("at least one cutoff is needed")
    latest = max(to_date_value(c) for c in cutoffs)
    rows = cutoff_filter(tx.filter(F.col("msno").isNotNull()), latest)
    days = F.array(*[date_literal(c) for c in sorted({to_date_value(c) for c in cutoffs})])
    visible = F.filter(days, lambda c: F.col("transaction_date") <= c)
    rows, order = _with_order(rows)
    rows = rows.withColumn("cutoff", F.explode(visible))
    return rows.groupBy("msno", "cutoff").agg(*_base_aggregates(order, F.count_distinct("payment_method_id")))


def window_features(tx: DataFrame, cutoff, days: int) -> DataFrame:
    """The eight ``W{days}_`` features over ``(cutoff - days, cutoff]``; users without rows there are absent."""
    rows = day_range(tx.filter(F.col("msno").isNotNull()), "transaction_date", PAYMENT_DAY_KEY,
                     until=cutoff, after=shift_days(cutoff, -days))
    return rows.groupBy("msno").agg(*_window_aggregates(days, F.lit(True), null_when_empty=False))


def latest_payment(tx: DataFrame, cutoff) -> DataFrame:
    """One row per user: the payment row of the user's latest visible day.

    Every output column comes from the same row: all values are picked with
    ``max_by`` over the same total order key, whose ties are identical rows.
    """
    rows, order = _with_order(cutoff_filter(tx.filter(F.col("msno").isNotNull()), cutoff))
    cols = ("transaction_date", "payment_method_id", "payment_plan_days", "plan_list_price",
            "actual_amount_paid", "is_auto_renew", "is_cancel", "membership_expire_date")
    return rows.groupBy("msno").agg(*[F.max_by(c, order).alias(c) for c in cols])
