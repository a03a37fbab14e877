"""Payment queries against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same

from lapsekit.operators.payments import PAYMENT_COLUMNS, payment_features_at
from lapsekit.plans import payment_queries as pq


@pytest.mark.parametrize(
    "fn,sql,key",
    [
        (pq.tx_features, pq.TX_FEATURES_SQL, "msno"),
        (pq.tx_window_30, pq.TX_WINDOW_30_SQL, "msno"),
        (pq.tx_windows_wide, pq.TX_WINDOWS_WIDE_SQL, "msno"),
        (pq.tx_latest_row, pq.TX_LATEST_ROW_SQL, "msno"),
        (pq.tx_cutoff_filter, pq.TX_CUTOFF_FILTER_SQL, None),
    ],
    ids=["features", "window_30", "windows_wide", "latest_row", "cutoff_filter"],
)
def test_payment_query_matches_sql(spark, sf001, fn, sql, key):
    n = assert_same(fn(spark, sf001), sql, sf001, key=key)
    assert n > 0


def test_wide_window_counts_never_fall(spark, sf001):
    df = pq.tx_windows_wide(spark, sf001).fillna(0).toPandas()
    for a, b in ((15, 30), (30, 60), (60, 90)):
        assert (df[f"W{a}_TRANSACTION_DATE_COUNT"] <= df[f"W{b}_TRANSACTION_DATE_COUNT"]).all()


def test_cutoff_filter_is_monotone(spark, sf001):
    early = pq.tx_cutoff_filter(spark, sf001, "2016-12-31")
    late = pq.tx_cutoff_filter(spark, sf001, "2017-01-31")
    assert early.exceptAll(late).count() == 0


def test_features_at_cutoffs_keep_no_sets_of_methods(spark, capsys):
    """Made-up payments of one user by three methods, one of them unknown and one after the first cutoff."""
    rows = [("a", m, 30, 149.0, 149.0, 1, 0, day, dt.date(2017, 4, 1)) for m, day in (
        (41, dt.date(2017, 1, 1)), (None, dt.date(2017, 1, 2)), (41, dt.date(2017, 1, 3)), (-7, dt.date(2017, 2, 1)))]
    kinds = "string, int, int, double, double, int, int, date, date".split(", ")
    tx = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(PAYMENT_COLUMNS, kinds)))
    found = payment_features_at(tx, ["2017-01-31", "2017-02-28"])
    found.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out
    assert [r["PAYMENT_METHOD_ID_NUNIQUE"] for r in found.orderBy("cutoff").collect()] == [1, 2]
