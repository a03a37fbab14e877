"""Histories, memberships, retention and streaks against reference SQL, and features as of any day against those of one cutoff."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from lapsekit.operators import asof
from lapsekit.operators.listening import log_windows
from lapsekit.operators.payments import PAYMENT_FEATURES, payment_features
from lapsekit.plans import period_queries as pq
from lapsekit.plans.context import Tables


@pytest.mark.parametrize("name", ["renewal_examples", "renewal_listening", "membership_periods", "retention_cohorts", "listening_sessions"])
def test_query_matches_sql(spark, sf001, name):
    assert assert_same(getattr(pq, name)(spark, sf001), getattr(pq, f"{name.upper()}_SQL"), sf001) > 0


def _cutoffs(spark, rows, seed: int):
    """Ten random days for each user, some twice, and rows without a user or a day."""
    draw = random.Random(seed)
    users = sorted(r[0] for r in rows.select("msno").distinct().collect())
    days = [dt.date(2015, 1, 1) + dt.timedelta(draw.randrange(830)) for _ in range(10)]
    wanted = [(u, d) for u in [*users, "no payments", None] for d in (*draw.sample(days, 6), days[0], None)]
    return days, spark.createDataFrame(wanted, "msno string, label_cutoff date")


def _compared(found, expected, columns):
    return [{tuple(r[c] if not isinstance(r[c], float) else round(r[c], 6) for c in columns) for r in df.select(*columns).collect()} for df in (found, expected)]


def test_payment_features_as_of_any_day_equal_those_of_its_cutoff(spark, sf0001):
    tx = Tables(spark, sf0001).payments()
    days, cutoffs = _cutoffs(spark, tx, 1)
    found = asof.payment_features_as_of(tx, cutoffs)
    one_by_one = None
    for day in sorted(set(days)):
        part = payment_features(tx, day).withColumn("label_cutoff", F.lit(day))
        one_by_one = part if one_by_one is None else one_by_one.unionByName(part)
    got, expected = _compared(found, one_by_one.join(cutoffs.distinct(), ["msno", "label_cutoff"], "left_semi"), ["msno", "label_cutoff", *PAYMENT_FEATURES])
    assert got == expected and len(got) == found.count() > 100


def test_listening_windows_as_of_any_day_equal_those_of_its_cutoff(spark, sf0001):
    logs = Tables(spark, sf0001).logs().where("total_secs BETWEEN 0 AND 1e6")
    days, cutoffs = _cutoffs(spark, logs, 2)
    windows, measures = (7, 45, 200), ("DAYS", "SECS", "PLAYS")
    found = asof.log_windows_as_of(logs, cutoffs, windows, measures)
    assert found.count() == cutoffs.dropna().distinct().count()
    for day in days[:4]:
        columns = ["msno", "LOG_DATE_MAX", *(f"LOG_{m}_{n}" for m in measures for n in windows)]
        here = found.where(F.col("label_cutoff") == F.lit(day)).where("LOG_DATE_MAX IS NOT NULL")
        got, expected = _compared(here, log_windows(logs, day, windows, measures).join(here, "msno", "left_semi"), columns)
        assert got == expected and got


def test_an_absurd_value_stays_in_its_windows(spark):
    logs = spark.createDataFrame([("u", dt.date(2016, 1, 1), -9.22e15), ("u", dt.date(2016, 3, 1), 10.5)], "msno string, date date, total_secs double")
    logs = logs.selectExpr("*", *[f"1 AS {c}" for c in ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")])
    found = asof.log_windows_as_of(logs, spark.createDataFrame([("u", dt.date(2016, 3, 2))], "msno string, label_cutoff date"), (30, 90), ("SECS",)).first()
    assert found["LOG_SECS_30"] == 10.5 and found["LOG_SECS_90"] < -9e15


@pytest.mark.parametrize("name", ["renewal_examples", "renewal_listening", "membership_periods", "retention_cohorts", "listening_sessions"])
def test_empty_tables_have_no_rows(spark, sf0001, tmp_path, name):
    for table in ("payment_txns", "listening_logs"):
        Tables(spark, sf0001).raw(table).limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert getattr(pq, name)(spark, str(tmp_path)).count() == 0


def test_listening_rows_are_shuffled_once(spark):
    logs = spark.createDataFrame([("v", dt.date(2016, 3, 1), 1, 1, 1, 1, 1, 1, 1.0)], "msno string, date date, num_25 int, num_50 int, num_75 int, num_985 int, num_100 int, num_unq int, total_secs double")
    found = asof.log_windows_as_of(logs, spark.createDataFrame([("u", dt.date(2016, 3, 2))], "msno string, label_cutoff date"), (30,), ("SECS", "DAYS"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert tuple(found.first()) == ("u", dt.date(2016, 3, 2), None, 0.0, 0)
