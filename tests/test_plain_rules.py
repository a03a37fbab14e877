"""Hand-written rows for values that the sample tables lack: large codes, far days, unreadable days, empty columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsekit.operators.listening import log_simple, running_totals
from lapsekit.operators.payments import latest_payment, payment_features
from lapsekit.operators.profiling import numeric_summary
from lapsekit.plans.context import Tables
from lapsekit.plans.profile_queries import null_pattern_check
from lapsekit.plans.stream_queries import stream_log_totals
from lapsekit.sources.tables import RAW_SCHEMAS, typed_logs, typed_payments


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        ("u", 64, 30, 149, 149, 1, 0, 17000101, 20170101),
        ("u", 1000, 30, 99, 99, 1, 0, 20170110, 20170209),
        ("u", -1, 7, 50, None, 0, 1, 20170120, 20170127),
        ("u", 1000, 30, 10, 10, 0, 0, 29991231, 29991231),
        ("v", None, 30, 10, 10, 0, 0, 20170131, 20170301),
    ]
    return typed_payments(spark.createDataFrame(rows, RAW_SCHEMAS["payment_txns"]))


def test_any_method_code_and_day_counts(payments):
    cut = {r["msno"]: r for r in payment_features(payments, "2017-01-31", (15, 30)).collect()}
    assert cut["u"]["PAYMENT_METHOD_ID_NUNIQUE"] == 3 and cut["u"]["PAYMENT_METHOD_ID_LAST"] == -1
    assert cut["u"]["W15_PAYMENT_METHOD_ID_NUNIQUE"] == 1 and cut["u"]["W30_PAYMENT_METHOD_ID_NUNIQUE"] == 2
    assert cut["u"]["ACTUAL_AMOUNT_PAID_LAST"] == 99 and cut["u"]["TRANSACTION_DATE_MIN"] == dt.date(1700, 1, 1)
    assert cut["v"]["PAYMENT_METHOD_ID_NUNIQUE"] == 0 and cut["v"]["W15_PAYMENT_METHOD_ID_NUNIQUE"] == 0
    whole = {r["msno"]: r for r in payment_features(payments).collect()}
    assert whole["u"]["PAYMENT_METHOD_ID_NUNIQUE"] == 3 and whole["u"]["PAYMENT_METHOD_ID_LAST"] == 1000
    latest = {r["msno"]: r["transaction_date"] for r in latest_payment(payments, "2017-01-31").collect()}
    assert latest == {"u": dt.date(2017, 1, 20), "v": dt.date(2017, 1, 31)}


def test_users_with_unreadable_days_have_simple_log_features(spark):
    day = {"a": 20170130, "b": 20170230, "c": 20170305}
    raw = spark.createDataFrame([(u, d, 1, 0, 0, 0, 2, 3, 60.0) for u, d in day.items()], RAW_SCHEMAS["listening_logs"])
    rows = {r[0]: tuple(r)[1:] for r in log_simple(typed_logs(raw, undated=True), "2017-01-31").collect()}
    assert rows == {"a": (1, 1, 1), "b": (0, 0, None), "c": (0, 0, None)}


def test_summary_has_a_row_for_columns_without_values(spark):
    rows = spark.createDataFrame([(1.0, None), (3.0, None)], "x double, y double")
    found = {r["column_name"]: r for r in numeric_summary(rows, "t", ["x", "y"]).collect()}
    assert (found["x"]["count"], found["x"]["mean"], found["x"]["q50"]) == (2, 2.0, 2.0)
    assert (found["y"]["count"], found["y"]["mean"], found["y"]["q50"]) == (0, None, None)
    assert {r["count"] for r in numeric_summary(rows.limit(0), "t", ["x", "y"]).collect()} == {0}


def test_null_patterns_name_flag_and_column(spark, sf0001):
    pairs = {(r["flag"], r["checked_column"]): r["holds"] for r in null_pattern_check(spark, sf0001).collect()}
    assert pairs == {
        ("NEW_NO_TRANSACTION", "TRANSACTION_DATE_MAX"): True, ("NEW_NO_MEMBER_INFO", "registration_init_time"): True,
        ("NEW_GENDER_MISSING", "gender"): True, ("NEW_IS_DISCOUNT_USER", "NEW_NO_TRANSACTION"): True}


def test_stream_reads_table_folders_and_resumes(spark, sf0001, tmp_path):
    raw = Tables(spark, sf0001).raw("listening_logs")
    months = raw.withColumn("month", F.floor(F.col("date") / 100))
    table, out = f"{tmp_path}/listening_logs.parquet", f"{tmp_path}/out"
    columns = ["msno", "DATE_COUNT", "DATE_MAX", "DATE_MIN", "NUM_UNQ_SUM", "NUM_100_SUM", "TOTAL_PLAYS_SUM"]

    def totals(rows):
        return sorted(map(tuple, rows.select(columns).collect()))

    early = F.col("month") < 201610
    months.where(early).write.partitionBy("month").parquet(table)
    assert totals(stream_log_totals(spark, str(tmp_path), out_dir=out)) == totals(running_totals(typed_logs(months.where(early)), "2017-01-31"))
    months.where(~early).repartition(3).write.mode("append").partitionBy("month").parquet(table)
    expected = totals(running_totals(typed_logs(raw), "2017-01-31"))
    assert totals(stream_log_totals(spark, str(tmp_path), out_dir=out)) == expected
    assert totals(stream_log_totals(spark, sf0001)) == expected
