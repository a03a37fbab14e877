"""Features as of any day: each user may have cutoffs of their own, and as many as they like.

Rows are first summed up by user and day, so that a user never has more rows
than days, however busy the account.  Those daily rows and the wanted cutoffs
are then sorted once per user, and running aggregates are read off at the
cutoffs.  No row is copied per cutoff, so daily cutoffs cost no more than
monthly ones beyond their own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.dates import date_literal, to_date_value
from lapsekit.operators.listening import WINDOW_MEASURES, plays
from lapsekit.operators.payments import MEAN_LAST_COLUMNS, PAYMENT_FEATURES, payment_order_key

_SUMMED = (*MEAN_LAST_COLUMNS, ("is_cancel", "int"))


def daily_payments(tx: DataFrame) -> DataFrame:
    """One row per user and payment day: sums, counts and last values of the payment columns, and the latest expiry."""
    order = F.col("_order")
    aggs = [F.collect_set("payment_method_id").alias("methods"), F.max("membership_expire_date").alias("expiry"),
            F.max(F.when(F.col("is_cancel") == 0, F.col("membership_expire_date"))).alias("renewed_until")]
    for c in ("payment_method_id", *[c for c, _ in _SUMMED]):
        aggs += [F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n"), F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"{c}_last")]
    rows = tx.where("msno IS NOT NULL").repartition("msno").withColumn("_order", payment_order_key())
    return rows.groupBy("msno", F.col("transaction_date").alias("day")).agg(*aggs)


def _with_cutoffs(daily: DataFrame, cutoffs: DataFrame | None, day_col: str) -> DataFrame:
    """Daily rows, marked ``seen``, and a row after them for each different user and day of ``cutoffs``."""
    rows = daily.withColumn("seen", F.col("day"))
    if cutoffs is None:
        return rows
    wanted = cutoffs.select("msno", F.col(day_col).alias("day")).where("msno IS NOT NULL AND day IS NOT NULL").distinct()
    return rows.unionByName(wanted, allowMissingColumns=True)


def _running_features(rows: DataFrame, day_col: str) -> DataFrame:
    so_far = Window.partitionBy("msno").orderBy("day", F.asc_nulls_last("seen")).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def last(c: str) -> Column:
        return F.last(f"{c}_last", ignorenulls=True).over(so_far)

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c).over(so_far), F.lit(0))

    found = {
        "PAYMENT_METHOD_ID_NUNIQUE": F.size(F.array_distinct(F.flatten(F.collect_set("methods").over(so_far)))).cast("bigint"),
        "PAYMENT_METHOD_ID_LAST": last("payment_method_id"),
        "IS_CANCEL_SUM": total("is_cancel_sum").cast("bigint"),
        "TRANSACTION_DATE_MAX": F.max("seen").over(so_far),
        "TRANSACTION_DATE_MIN": F.min("seen").over(so_far),
        "MEMBERSHIP_EXPIRE_DATE_MAX": F.max("expiry").over(so_far),
    }
    for c, kind in _SUMMED:
        found[f"{c.upper()}_MEAN"] = F.try_divide(total(f"{c}_sum").cast("double"), total(f"{c}_n"))
        found[f"{c.upper()}_LAST"] = last(c).cast(kind)
    return rows.select("msno", F.col("day").alias(day_col), "seen", *[found[c].alias(c) for c in PAYMENT_FEATURES])


def payment_history(daily: DataFrame, day_col: str = "label_cutoff") -> DataFrame:
    """The payment features of every user as of each of their payment days, from :func:`daily_payments`."""
    return _running_features(_with_cutoffs(daily, None, day_col), day_col).drop("seen")


def payment_features_on(daily: DataFrame, days: Sequence, day_col: str = "cutoff") -> DataFrame:
    """The payment features of every user as of each of the ``days``, from :func:`daily_payments`.

    What was known at one payment holds until the next, so a user's features are
    worked out once per payment day, however many ``days`` there are.
    """
    following = F.lead("since").over(Window.partitionBy("msno").orderBy("since"))
    every = F.array(*[date_literal(d) for d in sorted({to_date_value(d) for d in days})])
    history = payment_history(daily, "since").withColumn("until", following)
    held = F.filter(every, lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return history.withColumn(day_col, F.explode(held)).drop("since", "until")


def payment_features_as_of(tx: DataFrame, cutoffs: DataFrame, day_col: str = "label_cutoff") -> DataFrame:
    """The payment features of each different (``msno``, ``day_col``) of ``cutoffs`` that has a payment on or before that day.

    Equals ``payment_features(tx, day)`` for those users at every day.
    """
    found = _running_features(_with_cutoffs(daily_payments(tx), cutoffs, day_col), day_col)
    return found.where("seen IS NULL AND TRANSACTION_DATE_MAX IS NOT NULL").drop("seen")


def log_windows_as_of(logs: DataFrame, cutoffs: DataFrame, windows: Sequence[int], measures: Sequence[str], day_col: str = "label_cutoff") -> DataFrame:
    """Windowed listening counts and sums for each different (``msno``, ``day_col``) of ``cutoffs``.

    Equals ``log_windows`` at that day; users without a row by then have no
    ``LOG_DATE_MAX`` and zeros.  Every window sums its own days, not the
    difference of two running totals, so an absurd value can't leak into
    windows that don't hold it.
    """
    measured = {tag: WINDOW_MEASURES[tag] for tag in measures}
    sources = sorted({source for source, _ in measured.values() if source})
    heard = logs.where("msno IS NOT NULL").withColumn("plays", plays()).select("msno", F.col("date").alias("day"), F.col("date").alias("seen"), *sources)
    wanted = cutoffs.select("msno", F.col(day_col).alias("day"), F.lit(True).alias("wanted")).where("msno IS NOT NULL AND day IS NOT NULL")
    rows = heard.unionByName(wanted, allowMissingColumns=True).repartition("msno")  # one shuffle serves the sums and the windows
    sums = [F.sum(source).alias(tag) if source else F.count("seen").alias(tag) for tag, (source, _) in measured.items()]
    daily = rows.groupBy("msno", "day").agg(F.max("seen").alias("seen"), F.bool_or("wanted").alias("wanted"), *sums)
    by_day = Window.partitionBy("msno").orderBy(F.unix_date("day"))
    found = [F.max("seen").over(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("LOG_DATE_MAX")]
    for tag, (_, kind) in measured.items():
        found += [F.coalesce(F.sum(tag).over(by_day.rangeBetween(1 - n, 0)), F.lit(0)).cast(kind).alias(f"LOG_{tag}_{n}") for n in windows]
    return daily.select("msno", F.col("day").alias(day_col), "wanted", *found).where("wanted").drop("wanted")
