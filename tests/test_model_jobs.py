"""Whole model jobs with a few boosting rounds: the laws that hold for any settings, and the files that they write."""

from __future__ import annotations

import shutil
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from lapsekit.plans import model_jobs as mj
from lapsekit.sources.sinks import read_json_record
from lapsekit.sources.tables import SOURCE_TABLES


@pytest.fixture(scope="module")
def other_labels(tmp_path_factory, spark, sf0001):
    """The same tables with the opposite validation labels."""
    path = tmp_path_factory.mktemp("tables")
    for name in SOURCE_TABLES:
        if name != "churn_labels_v2":
            shutil.copyfile(f"{sf0001}/{name}.parquet", path / f"{name}.parquet")
    spark.read.parquet(f"{sf0001}/churn_labels_v2.parquet").withColumn("is_churn", 1 - F.col("is_churn")).write.parquet(f"{path}/churn_labels_v2.parquet")
    return str(path)


def _scores(df, *columns):
    return {r["msno"]: tuple(r[c] for c in columns) for r in df.collect()}


def _check_scored(spark, tables, df):
    rows = df.collect()
    assert {r["msno"] for r in rows} == {r[0] for r in spark.read.parquet(f"{tables}/churn_labels_v2.parquet").select("msno").collect()}
    assert all(0 <= r["prob"] <= 1 and r["pred"] == (r["prob"] >= 0.5) for r in rows)


@pytest.mark.parametrize("job,models", [(mj.window_job, 2), (mj.log_job, 1), (mj.trend_job, 1)], ids=["windows", "logs", "trend"])
def test_variant_jobs_score_all_users_and_report(spark, sf0001, other_labels, tmp_path, job, models):
    scored = job(spark, sf0001, str(tmp_path))
    _check_scored(spark, sf0001, scored)
    assert spark.read.csv(f"{tmp_path}/validation_metrics", header=True).count() == models
    assert _scores(job(spark, other_labels), "prob") == _scores(scored, "prob")


def test_ensemble_chooses_without_validation_labels(spark, sf0001, other_labels, tmp_path):
    columns = ("prob", "pred_default", "pred_tuned", "blend_weight", "threshold")
    found = _scores(mj.ensemble_job(spark, sf0001, str(tmp_path)), *columns)
    assert found == _scores(mj.ensemble_job(spark, other_labels), *columns)
    assert all(p == (prob >= 0.5) and t == (prob >= threshold) for prob, p, t, _, threshold in found.values())
    report = {r["model"] for r in spark.read.csv(f"{tmp_path}/metrics", header=True).collect()}
    assert report == {"holdout_default", "holdout_tuned", "validation_default", "validation_tuned"}


def test_final_job_feeds_scoring_and_importances(spark, sf0001, tmp_path):
    scored = mj.final_model_job(spark, sf0001, str(tmp_path))
    _check_scored(spark, sf0001, scored)
    assert read_json_record(spark, f"{tmp_path}/final_results")["best_cv_log_loss"] > 0
    again = mj.batch_scoring(spark, sf0001, f"{tmp_path}/tuned_model")
    assert _scores(again, "prob", "pred") == _scores(scored, "prob", "pred")
    ranked = mj.gbt_importance(spark, f"{tmp_path}/tuned_model").orderBy("rank").collect()
    assert abs(sum(r["importance"] for r in ranked) - 1) < 1e-9
    assert ranked == sorted(ranked, key=lambda r: (-r["importance"], r["feature"]))


def test_both_arms_use_the_same_users(spark, sf0001):
    arms = mj.simple_log_vs_control(spark, sf0001, 50).collect()
    assert [(r["arm"], r["n_train"], r["n_valid"]) for r in arms] == [("simple_logs", 50, 50), ("control", 50, 50)]


def test_random_split_looks_better_than_it_is(spark, sf001):
    auc = {r["arm"]: r["auc"] for r in mj.leakage_comparison(spark, sf001).collect()}
    assert auc["random_split"] > auc["cutoff_split"] > 0.5


def test_panel_has_one_row_per_model(spark, sf0001):
    panel = ("knn", "logistic_regression", "margin_classifier", "decision_tree")
    rows = mj.model_panel(spark, sf0001, panel).collect()
    assert sorted(r["model"] for r in rows) == sorted(panel)
    assert all(0 <= r[c] <= 1 for r in rows for c in ("accuracy", "f1", "roc_auc", "precision", "recall"))
