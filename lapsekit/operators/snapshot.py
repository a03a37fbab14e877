"""Point-in-time churn snapshots: labels + payment features + member fields + derived features.

A snapshot has exactly one row per label row.  Payment features only see
rows on or before the cutoff; member fields are joined by exact key (a
registration after the cutoff stays visible, as in the original method).
All joins are left joins on ``msno``; the aggregated payment side is already
hash-partitioned on ``msno``, so the sort-merge joins reuse that partitioning
(or AQE turns a small side into a broadcast at run time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.dates import day_gap
from lapsekit.functions.members import age_band, clean_age
from lapsekit.functions.numeric import nonneg_or_null
from lapsekit.operators.payments import PAYMENT_FEATURES, payment_features, payment_features_at

MEMBER_COLUMNS = ("city", "bd", "gender", "registered_via", "registration_init_time")

FLAG_COLUMNS = ("NEW_NO_TRANSACTION", "NEW_NO_MEMBER_INFO", "NEW_GENDER_MISSING")
GAP_COLUMNS = ("NEW_MEMBERSHIP_DURATION_DAYS", "NEW_LAST_TRANS_TO_EXPIRE_DAYS", "NEW_REG_TO_LAST_TRANS_DAYS")
PRICE_COLUMNS = ("NEW_PRICE_DIFF_LAST", "NEW_PRICE_DIFF_MEAN", "NEW_IS_DISCOUNT_USER")
RATE_COLUMNS = ("NEW_CANCEL_RATE", "NEW_AUTO_RENEW_RATE")

#: Snapshot columns in order.
SNAPSHOT_COLUMNS = (
    ("msno", "is_churn") + PAYMENT_FEATURES + MEMBER_COLUMNS + FLAG_COLUMNS + GAP_COLUMNS
    + PRICE_COLUMNS + RATE_COLUMNS
)


def raw_gaps() -> dict[str, Column]:
    """The three day gaps before negatives are nulled."""
    return {
        "NEW_MEMBERSHIP_DURATION_DAYS": day_gap("MEMBERSHIP_EXPIRE_DATE_MAX", "TRANSACTION_DATE_MIN"),
        "NEW_LAST_TRANS_TO_EXPIRE_DAYS": day_gap("MEMBERSHIP_EXPIRE_DATE_MAX", "TRANSACTION_DATE_MAX"),
        "NEW_REG_TO_LAST_TRANS_DAYS": day_gap("TRANSACTION_DATE_MAX", "registration_init_time"),
    }


def missing_flags() -> dict[str, Column]:
    return {
        "NEW_NO_TRANSACTION": F.col("TRANSACTION_DATE_MAX").isNull().cast("int"),
        "NEW_NO_MEMBER_INFO": F.col("registration_init_time").isNull().cast("int"),
        "NEW_GENDER_MISSING": F.col("gender").isNull().cast("int"),
    }


def price_columns(discount_null_without_payments: bool = True) -> dict[str, Column]:
    paid, listed = F.col("ACTUAL_AMOUNT_PAID_MEAN"), F.col("PLAN_LIST_PRICE_MEAN")
    discount = F.when(paid < listed, F.lit(1.0)).otherwise(F.lit(0.0))
    if discount_null_without_payments:
        discount = F.when(F.col("TRANSACTION_DATE_MAX").isNull(), F.lit(None).cast("double")).otherwise(discount)
    return {
        "NEW_PRICE_DIFF_LAST": F.col("PLAN_LIST_PRICE_LAST") - F.col("ACTUAL_AMOUNT_PAID_LAST"),
        "NEW_PRICE_DIFF_MEAN": listed - paid,
        "NEW_IS_DISCOUNT_USER": discount,
    }


def derive(df: DataFrame, null_negative_gaps: bool = True, discount_null_without_payments: bool = True,
           ref_year: int = 2017) -> DataFrame:
    """Add flags, day gaps, price features and rate aliases; clean ``bd`` into an age."""
    gaps = raw_gaps()
    if null_negative_gaps:
        gaps = {k: nonneg_or_null(v) for k, v in gaps.items()}
    new = {"bd": clean_age("bd", ref_year)}
    new.update(missing_flags())
    new.update(gaps)
    new.update(price_columns(discount_null_without_payments))
    new["NEW_CANCEL_RATE"] = F.col("IS_CANCEL_MEAN")
    new["NEW_AUTO_RENEW_RATE"] = F.col("IS_AUTO_RENEW_MEAN")
    return df.withColumns(new)


def member_fields(members: DataFrame) -> DataFrame:
    return members.select("msno", *MEMBER_COLUMNS)


def build_snapshot(labels: DataFrame, tx: DataFrame, members: DataFrame, cutoff, ref_year: int = 2017) -> DataFrame:
    """Snapshot at ``cutoff``: one row per label row (labels ⟕ payment features ⟕ members)."""
    feats = payment_features(tx, cutoff)
    joined = labels.select("msno", "is_churn").join(feats, "msno", "left").join(member_fields(members), "msno", "left")
    return derive(joined, ref_year=ref_year).select(*SNAPSHOT_COLUMNS)


def build_snapshot_series(labels: DataFrame, tx: DataFrame, members: DataFrame, cutoffs,
                          ref_year: int = 2017) -> DataFrame:
    """Snapshots at several cutoffs at once: one row per (label row, ``cutoff``).

    ``labels`` carries ``msno``, ``is_churn`` and the ``cutoff`` (DATE, one of
    ``cutoffs``) the label belongs to.  Payment features of all cutoffs come
    from one scan and one aggregation keyed on (``msno``, ``cutoff``); each
    row equals the row of :func:`build_snapshot` at its cutoff.
    """
    feats = payment_features_at(tx, cutoffs)
    joined = labels.select("msno", "is_churn", "cutoff").join(feats, ["msno", "cutoff"], "left").join(
        member_fields(members), "msno", "left")
    return derive(joined, ref_year=ref_year).select("cutoff", *SNAPSHOT_COLUMNS)


def join_tree_payments_first(labels: DataFrame, feats: DataFrame, members: DataFrame) -> DataFrame:
    """(payment features ⟕ members), then labels ⟕ that: users without payments lose member fields."""
    tx_members = feats.join(member_fields(members), "msno", "left")
    return labels.select("msno", "is_churn").join(tx_members, "msno", "left")


def feature_table_nocutoff(labels: DataFrame, tx: DataFrame, members: DataFrame, ref_year: int = 2017) -> DataFrame:
    """Feature table over all payment history (no cutoff), joined payments-first.

    Negative day gaps are kept, the discount flag is 0.0 for users without
    payments, and an age band is added.  This is the leaky table the leakage
    audit and the random-split comparison start from.
    """
    joined = join_tree_payments_first(labels, payment_features(tx, None), members)
    out = derive(joined, null_negative_gaps=False, discount_null_without_payments=False, ref_year=ref_year)
    return out.withColumn("NEW_AGE_CAT", age_band("bd")).select(*SNAPSHOT_COLUMNS, "NEW_AGE_CAT")
