"""Samples, stratified splits and folds: SQL equality and the stated laws."""

from __future__ import annotations

import math

from oracle import assert_same
from lapsekit.plans import split_queries as spq


def test_sample_matches_sql(spark, sf001):
    assert_same(spq.sample_n(spark, sf001), spq.SAMPLE_N_SQL, sf001, key="msno")


def test_folds_match_sql(spark, sf001):
    assert_same(spq.stratified_folds(spark, sf001), spq.STRATIFIED_FOLDS_SQL, sf001, key="msno")


def test_pos_weight_matches_sql(spark, sf001):
    assert_same(spq.pos_weight(spark, sf001), spq.POS_WEIGHT_SQL, sf001)


def test_sample_exact_n_and_repeatable(spark, sf001):
    a = spq.sample_n(spark, sf001, n=100, seed=7)
    b = spq.sample_n(spark, sf001, n=100, seed=7)
    assert a.count() == 100
    assert a.exceptAll(b).count() == 0


def test_holdout_quotas(spark, sf001):
    df = spq.stratified_holdout(spark, sf001).toPandas()
    n = len(df)
    assert (df.split == "holdout").sum() == math.ceil(0.2 * n)
    for _, g in df.groupby("is_churn"):
        assert abs((g.split == "holdout").sum() - 0.2 * len(g)) <= 1


def test_folds_balanced(spark, sf001):
    df = spq.stratified_folds(spark, sf001).toPandas()
    for _, g in df.groupby("is_churn"):
        c = g.fold.value_counts()
        assert set(c.index) <= {0, 1, 2} and c.max() - c.min() <= 1
