"""Prepared matrices, fill values and vocabularies against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same

from lapsekit.operators.drift import feature_drift
from lapsekit.operators.prep import PrepSpec, fit_prep
from lapsekit.plans import prep_queries as pp
from lapsekit.plans.snapshot_queries import all_history_features


@pytest.mark.parametrize(
    "fn,sql,key",
    [
        (pp.prep_matrix_train, pp.PREP_MATRIX_TRAIN_SQL, ["msno", "feature"]),
        (pp.prep_matrix_valid, pp.PREP_MATRIX_VALID_SQL, ["msno", "feature"]),
        (pp.prep_matrix_logs, pp.PREP_MATRIX_LOGS_SQL, ["msno", "feature"]),
        (pp.prep_matrix_trend, pp.PREP_MATRIX_TREND_SQL, ["msno", "feature"]),
        (pp.prep_matrix_simple_logs, pp.PREP_MATRIX_SIMPLE_LOGS_SQL, ["msno", "feature"]),
        (pp.feature_drift, pp.FEATURE_DRIFT_SQL, "feature"),
        (pp.fit_fill_values, pp.FIT_FILL_VALUES_SQL, None),
        (pp.one_hot_vocabulary, pp.ONE_HOT_VOCABULARY_SQL, ["column_name", "category"]),
        (pp.snapshot_with_logs, pp.SNAPSHOT_WITH_LOGS_SQL, "msno"),
        (pp.snapshot_with_trend, pp.SNAPSHOT_WITH_TREND_SQL, "msno"),
        (pp.snapshot_simple_logs, pp.SNAPSHOT_SIMPLE_LOGS_SQL, "msno"),
    ],
    ids=lambda x: getattr(x, "__name__", None) if callable(x) else None,
)
def test_prep_query_matches_sql(spark, sf001, fn, sql, key):
    assert assert_same(fn(spark, sf001), sql, sf001, key=key) > 0


def test_train_and_valid_share_features(spark, sf001):
    tr, va, fitted = pp.prepared(spark, sf001, "base")
    assert tr.columns == va.columns
    assert va.select(fitted.features()).na.drop().count() == va.count()


def test_a_column_with_two_roles_is_refused():
    with pytest.raises(ValueError, match="gender"):
        PrepSpec(keep=("gender",), categorical=("gender", "city"))


def test_drift_of_known_values(spark):
    def matrix(**features):
        return spark.createDataFrame([(f, float(v)) for f, values in features.items() for v in values], "feature string, value double")

    first, second = matrix(a=[1, 2, 2, 3], b=[0, 0]), matrix(a=[2, 3, 3, 9, 9], b=[0, 0, 0])
    found = {r[0]: tuple(r)[1:] for r in feature_drift(first, second).collect()}
    assert found == {"a": (4, 5, 2.0, 5.2, pytest.approx(0.55)), "b": (2, 3, 0.0, 0.0, 0.0)}
    assert {r["feature"]: r["ks"] for r in feature_drift(second, first).collect()} == {f: r[-1] for f, r in found.items()}


def test_window_matrix_adds_zero_filled_windows_to_the_base(spark, sf0001):
    base, windows = pp.prep_matrix_train(spark, sf0001), pp.prep_matrix_windows(spark, sf0001)
    added = windows.exceptAll(base)
    assert base.exceptAll(windows).count() == 0 == added.where("value IS NULL").count()
    assert {r[0] for r in added.select("feature").distinct().collect()} == set(pp.WINDOW_COLUMNS)


def test_single_table_matrix_keeps_missing_values(spark, sf001):
    single, table = pp.prep_single(spark, sf001), all_history_features(spark, sf001)
    unknown = table.where("NEW_REG_TO_LAST_TRANS_DAYS IS NULL").count()
    assert single.where("feature = 'NEW_REG_TO_LAST_TRANS_DAYS' AND value IS NULL").count() == unknown > 0
    assert single.where("feature = 'gender_male' AND value = 1").count() == table.where("gender = 'male'").count()


def test_unseen_validation_category_gives_zero(spark):
    train = spark.createDataFrame([("a", 0, 38), ("b", 1, 41), ("c", 0, None)], "msno string, is_churn int, m int")
    valid = spark.createDataFrame([("d", 0, 38), ("e", 1, 99), ("f", 0, 40)], "msno string, is_churn int, m int")
    fitted = fit_prep(train, PrepSpec(zero_fill=(), median_fill=(), keep=(), categorical=("m",)))
    assert fitted.features() == ["m_41"]
    assert [r.m_41 for r in fitted.transform(valid).orderBy("msno").collect()] == [0.0, 0.0, 0.0]
