"""Unbroken stretches of a user's days: memberships and listening streaks.

Rows are summed up by user and day before a user's days are put in order, so no
task ever sorts more rows of one user than there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def membership_periods(tx: DataFrame, grace_days: int = 30) -> DataFrame:
    """Periods in which a user was a paying member, from typed payments.

    Repeated rows count once.  A payment more than ``grace_days`` after the latest
    expiry before it begins a new period.  ``gap_days`` leads to the next period;
    ``ended`` tells that the grace days were over by the last payment of the whole table.
    """
    tx = tx.where("msno IS NOT NULL")
    latest = tx.agg(F.max("transaction_date")).first()[0]
    used = tx.distinct().where("is_cancel = 0 AND membership_expire_date >= transaction_date")
    daily = used.groupBy("msno", "transaction_date").agg(
        F.max("membership_expire_date").alias("expiry"), F.count("*").alias("payments"), F.coalesce(F.sum("actual_amount_paid"), F.lit(0)).alias("paid"))
    by_day = Window.partitionBy("msno").orderBy("transaction_date")
    known = F.max("expiry").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    fresh = known.isNull() | (F.col("transaction_date") > F.date_add(known, grace_days))
    periods = daily.withColumn("fresh", fresh.cast("int")).withColumn("period", F.sum("fresh").over(by_day)).groupBy("msno", "period").agg(
        F.min("transaction_date").alias("start_date"), F.max("expiry").alias("end_date"),
        F.sum("payments").alias("n_payments"), F.sum("paid").cast("double").alias("amount_paid"))
    following = F.lead("start_date").over(Window.partitionBy("msno").orderBy("period"))
    return periods.withColumn("gap_days", F.datediff(following, "end_date")).withColumn(
        "ended", F.date_add("end_date", grace_days) < F.lit(latest).cast("date")).drop("period")


def retention(periods: DataFrame, last_day) -> DataFrame:
    """How many users of each joining month are members at the end of each later month.

    ``periods`` may not overlap for a user.  Months run to the last one that ends
    on or before ``last_day``.
    """
    months_end = F.add_months(F.trunc(F.date_add(F.lit(last_day).cast("date"), 1), "month"), -1)
    cohorts = periods.groupBy("msno").agg(F.trunc(F.min("start_date"), "month").alias("cohort"))

    def months(first: Column, last: Column) -> Column:
        return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))

    held = F.add_months(F.trunc(F.date_add("end_date", 1), "month"), -1)  # the last month whose last day the period holds
    active = periods.select("msno", months(F.trunc("start_date", "month"), F.least(held, months_end)).alias("month"))
    counts = active.join(cohorts, "msno").groupBy("cohort", "month").agg(F.count("*").alias("active_users"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("n_users"))
    grid = sizes.select("cohort", months(F.col("cohort"), months_end).alias("month"), "n_users")
    return grid.join(counts, ["cohort", "month"], "left").select(
        "cohort", "month", "n_users", F.coalesce("active_users", F.lit(0)).alias("active_users"),
        (F.coalesce("active_users", F.lit(0)) / F.col("n_users")).alias("retention"))


def streaks(logs: DataFrame) -> DataFrame:
    """Unbroken runs of listening days: first and last day, length, and the days until the next run."""
    days = logs.where("msno IS NOT NULL").select("msno", "date").distinct()
    place = F.row_number().over(Window.partitionBy("msno").orderBy("date"))
    found = days.withColumn("island", F.date_sub("date", place)).groupBy("msno", "island").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("n_days"))
    following = F.lead("start_date").over(Window.partitionBy("msno").orderBy("start_date"))
    return found.withColumn("gap_days", F.datediff(following, "end_date") - 1).drop("island")
