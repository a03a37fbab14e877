"""Snapshot queries against their reference SQL, plus row-count and leakage laws."""

from __future__ import annotations

import pytest
from oracle import assert_same

from lapsekit.plans import snapshot_queries as sq


@pytest.mark.parametrize(
    "fn,sql",
    [
        (sq.snapshot_train, sq.SNAPSHOT_TRAIN_SQL),
        (sq.snapshot_valid, sq.SNAPSHOT_VALID_SQL),
        (sq.join_labels_tx, sq.JOIN_LABELS_TX_SQL),
        (sq.join_tree_tx_first, sq.JOIN_TREE_TX_FIRST_SQL),
        (sq.day_gaps, sq.DAY_GAPS_SQL),
        (sq.price_features, sq.PRICE_FEATURES_SQL),
        (sq.missing_flags, sq.MISSING_FLAGS_SQL),
        (sq.age_clean, sq.AGE_CLEAN_SQL),
        (sq.age_band, sq.AGE_BAND_SQL),
        (sq.feature_table_nocutoff, sq.FEATURE_TABLE_NOCUTOFF_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_snapshot_query_matches_sql(spark, sf001, fn, sql):
    assert assert_same(fn(spark, sf001), sql, sf001, key="msno") > 0


def test_snapshot_keeps_label_rows(spark, sf001):
    from lapsekit.plans.context import Tables

    snap = sq.snapshot_train(spark, sf001)
    labels = Tables(spark, sf001).train_labels()
    assert snap.count() == labels.count()
    assert snap.select("msno").distinct().count() == labels.count()


def test_snapshot_ignores_rows_after_cutoff(spark, sf001):
    """Adding payments dated after the cutoff leaves the snapshot unchanged."""
    import datetime as dt

    from pyspark.sql import functions as F

    from lapsekit.operators.snapshot import build_snapshot
    from lapsekit.plans.context import Tables

    t = Tables(spark, sf001)
    tx = t.payments()
    future = tx.limit(500).withColumn("transaction_date", F.lit(dt.date(2017, 2, 1))).withColumn("is_cancel", F.lit(1))
    a = build_snapshot(t.train_labels(), tx, t.members(), "2017-01-31")
    b = build_snapshot(t.train_labels(), tx.unionByName(future), t.members(), "2017-01-31")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_series_matches_sql(spark, sf001):
    assert assert_same(sq.snapshot_series(spark, sf001), sq.SNAPSHOT_SERIES_SQL, sf001) > 0


def test_snapshot_series_equals_single_snapshots(spark, sf001):
    from pyspark.sql import functions as F

    series = sq.snapshot_series(spark, sf001)
    for fn, cutoff in ((sq.snapshot_train, "2017-01-31"), (sq.snapshot_valid, "2017-02-28")):
        one = fn(spark, sf001)
        part = series.where(F.col("cutoff") == F.lit(cutoff).cast("date")).drop("cutoff")
        assert part.count() == one.count()
        assert part.exceptAll(one).count() == 0
        assert one.exceptAll(part).count() == 0
