"""Model jobs: boosted-tree classifiers, searches, panels and the end-to-end churn runs.

All jobs train on the training snapshot (labels observed after 2017-01-31)
and score the later snapshot (2017-02-28); every fitted statistic, threshold
and blend weight comes from training rows only.  Matrices are written to the
shared checkpoint folder before training, so the many passes of a search
read a short, stable lineage.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import metrics as mo
from lapsekit.operators import models as mdl
from lapsekit.operators.adaboost import adaboost, adaboost_scores
from lapsekit.operators.neighbors import knn_vote as knn_vote_op
from lapsekit.operators.neighbors import standardised
from lapsekit.operators.prep import FittedPrep, PrepSpec, fit_prep
from lapsekit.operators.splits import ordered_folds, restrict_to, sample_n, stratified_folds, stratified_holdout
from lapsekit.plans.context import Tables
from lapsekit.plans.prep_queries import extended_snapshots, prepared, single_spec
from lapsekit.plans.snapshot_queries import all_history_features
from lapsekit.session import output_dir, written_copy
from lapsekit.sources.sinks import write_csv, write_json_record, write_table

SEED = 42


@dataclass
class Matrices:
    """Assembled train and validation matrices of one variant and the preparation that built them."""

    train: DataFrame
    valid: DataFrame
    prep: FittedPrep

    @property
    def features(self) -> list[str]:
        return self.prep.features()


def _stable(df: DataFrame, label: str = "matrix") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back (short lineage, survives lost executors)."""
    return written_copy(df, label)


def _assembled(train: DataFrame, valid: DataFrame, fitted: FittedPrep) -> Matrices:
    """Prepared wide tables as written matrices with one vector column."""
    def vectors(wide: DataFrame) -> DataFrame:
        return _stable(mdl.assemble(wide, fitted.features()).select("msno", "is_churn", mdl.FEATURES_VEC))

    return Matrices(vectors(train), vectors(valid), fitted)


def matrices(spark: SparkSession, tables_dir: str, variant: str = "base") -> Matrices:
    return _assembled(*prepared(spark, tables_dir, variant))


def fit_score(m: Matrices, settings: mdl.BoosterSettings, weighted: bool = False, seed: int = SEED):
    """Fit a booster on the training matrix and score the validation matrix."""
    train = m.train
    weight_col = None
    if weighted:
        train = mdl.with_class_weight(train, mdl.negative_positive_ratio(train))
        weight_col = "weight"
    model = mdl.booster(settings, seed, weight_col).fit(mdl.sized(train))
    return model, mdl.score(model, m.valid)


def validation_metrics(scored: DataFrame, name: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1, AUC and log-loss of a scored validation table."""
    return mo.classification_metrics(scored, "is_churn", "prob", threshold).select(F.lit(name).alias("model"), "*")


# ---------------------------------------------------------------- single boosters


def gbt_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline booster trained on the training matrix, validation users scored."""
    return fit_score(matrices(spark, tables_dir), mdl.BASELINE)[1]


def gbt_subsampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booster with row and column subsampling."""
    return fit_score(matrices(spark, tables_dir), mdl.SUBSAMPLED)[1]


def gbt_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subsampled booster with positives weighted by the training negative-to-positive ratio."""
    return fit_score(matrices(spark, tables_dir), mdl.SUBSAMPLED, weighted=True)[1]


# ---------------------------------------------------------------- searches


def _with_folds(train: DataFrame, k: int = 3, seed: int = SEED) -> DataFrame:
    return _stable(stratified_folds(train, "is_churn", k, seed))


def random_search_run(m: Matrices, n_draws: int = 18, seed: int = SEED, parallelism: int = 8):
    """Settings, their losses, the best one's index and its model refit on all training rows."""
    settings = mdl.draw_settings(n_draws, seed)
    return settings, *mdl.cross_validate(_with_folds(m.train), settings, "fold", seed, parallelism)


def _search_table(spark: SparkSession, settings, losses, best, index_name: str) -> DataFrame:
    rows = [(i + 1, s.as_map(), float(loss), i == best) for i, (s, loss) in enumerate(zip(settings, losses))]
    return spark.createDataFrame(rows, f"{index_name} int, params map<string,double>, mean_log_loss double, chosen boolean")


def random_search(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """18 seeded draws x 3 stratified folds by mean log-loss; the best setting refit and persisted."""
    m = matrices(spark, tables_dir)
    settings, losses, best, model = random_search_run(m)
    model.write().overwrite().save(os.path.join(output_dir(spark, model_dir, "random-search"), "model"))
    return _search_table(spark, settings, losses, best, "draw")


def grid_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """16-point grid x 3 folds by mean log-loss; the chosen point refit on all training rows and scored on validation."""
    m = matrices(spark, tables_dir)
    settings = mdl.grid_settings()
    losses, best, model = mdl.cross_validate(_with_folds(m.train), settings, "fold", SEED, 8)
    write_table(mdl.score(model, m.valid), f"{output_dir(spark, out_dir, 'grid-search')}/scores")
    return _search_table(spark, settings, losses, best, "point")


def gbt_importance(spark: SparkSession, model_path: str, out_dir: str | None = None) -> DataFrame:
    """Ranked gain-share importances of a booster saved by :func:`save_model`; also written as CSV."""
    model, prep = load_model(spark, model_path)
    table = importance_table(spark, model, prep.features())
    write_csv(table, os.path.join(output_dir(spark, out_dir, "importance"), "feature_importance"))
    return table


def importance_table(spark: SparkSession, model, features: list[str]) -> DataFrame:
    rows = sorted(mdl.importances(model, features), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


# ---------------------------------------------------------------- end-to-end runs


def final_model_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Production run: snapshots, matrices, baseline and tuned boosters, metrics, importances, comparison.

    Writes both snapshots, the tuned model and the fitted preparation, the
    validation metrics of both models, a result record (model, metrics, best
    CV log-loss, best parameters), ranked importances and the comparison
    table; returns the tuned model's validation scores.
    """
    out = output_dir(spark, out_dir, "final-model")
    train_snap, valid_snap, spec = extended_snapshots(spark, tables_dir, "base")
    write_table(train_snap, os.path.join(out, "snapshot_train"))
    write_table(valid_snap, os.path.join(out, "snapshot_valid"))
    fitted = fit_prep(train_snap, spec)
    m = _assembled(fitted.transform(train_snap), fitted.transform(valid_snap), fitted)
    _base_model, base_scored = fit_score(m, mdl.BASELINE)
    settings, losses, best, tuned = random_search_run(m)
    save_model(tuned, m.prep, os.path.join(out, "tuned_model"))
    tuned_scored = _stable(mdl.score(tuned, m.valid))
    metrics = validation_metrics(base_scored, "baseline").unionByName(validation_metrics(tuned_scored, "tuned"))
    write_csv(metrics, os.path.join(out, "validation_metrics"))
    tm = metrics.where(F.col("model") == "tuned").first()
    write_json_record(spark, {
        "model": "tuned_booster", "accuracy": tm["accuracy"], "f1": tm["f1"], "roc_auc": tm["auc"],
        "log_loss": tm["log_loss"], "best_cv_log_loss": losses[best], "best_params": settings[best].as_map(),
    }, os.path.join(out, "final_results"))
    write_csv(importance_table(spark, tuned, m.features), os.path.join(out, "feature_importance"))
    write_csv(comparison_table(spark, tables_dir, base_scored, tuned_scored), os.path.join(out, "model_comparison"))
    return tuned_scored


def comparison_table(spark: SparkSession, tables_dir: str, base_scored: DataFrame, tuned_scored: DataFrame) -> DataFrame:
    """Arms: leaky random split, baseline and tuned time-aware boosters; chosen = lowest log-loss."""
    rs = random_split_scores(spark, tables_dir)
    long = (rs.select(F.lit("random_split").alias("arm"), F.col("is_churn").alias("y"), F.col("prob").alias("p"))
            .unionByName(base_scored.select(F.lit("baseline").alias("arm"), F.col("is_churn").alias("y"), F.col("prob").alias("p")))
            .unionByName(tuned_scored.select(F.lit("tuned").alias("arm"), F.col("is_churn").alias("y"), F.col("prob").alias("p"))))
    return mo.compare_arms(long, ["random_split", "baseline", "tuned"], "y", "p")


def save_model(model, prep: FittedPrep, path: str) -> None:
    """Persist a booster and the fitted preparation (fill values, vocabulary) next to it."""
    model.write().overwrite().save(os.path.join(path, "booster"))
    spark = SparkSession.getActiveSession()
    state = {"medians": prep.medians, "max_plus_one": prep.max_plus_one, "vocabulary": prep.vocabulary,
             "column_types": prep.column_types, "spec": {k: list(v) for k, v in prep.spec.__dict__.items()}}
    spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "prep"))


def load_model(spark: SparkSession, path: str):
    """Load a booster and its fitted preparation written by :func:`save_model`."""
    model = GBTClassificationModel.load(os.path.join(path, "booster"))
    state = json.loads(spark.read.text(os.path.join(path, "prep")).first()[0])
    spec = PrepSpec(**{k: tuple(tuple(x) if isinstance(x, list) else x for x in v) for k, v in state["spec"].items()})
    prep = FittedPrep(spec, state["medians"], state["max_plus_one"], state["vocabulary"], state["column_types"])
    return model, prep


def batch_scoring(spark: SparkSession, tables_dir: str, model_path: str, out_dir: str | None = None) -> DataFrame:
    """Score the validation snapshot with a booster saved by :func:`save_model` and its preparation; write the scores."""
    model, prep = load_model(spark, model_path)
    _train, valid, _spec = extended_snapshots(spark, tables_dir, "base")
    scored = mdl.score(model, mdl.assemble(prep.transform(valid), prep.features()))
    path = os.path.join(output_dir(spark, out_dir, "batch-scores"), "scores")
    write_table(scored, path)
    return spark.read.parquet(path)


def _weighted(data: DataFrame) -> DataFrame:
    """``data`` with its positives weighted by its negative-to-positive ratio."""
    return mdl.with_class_weight(data, mdl.negative_positive_ratio(data))


def _holdout(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Four fifths of the training rows to fit on and one fifth to choose by, stratified by label."""
    split = _stable(stratified_holdout(train, "is_churn", 0.2, SEED))
    return split.where(F.col("split") == "fit"), split.where(F.col("split") == "holdout")


def _tuned_threshold(scored: DataFrame, label: str, prob: str) -> float:
    return float(mo.threshold_search(scored, label, prob).where("best").first()["threshold"])


def ensemble_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two weighted boosters blended by holdout AUC, F1-tuned threshold, refit, validation scored.

    All four boosters are fitted at once, since the refit needs neither weight nor threshold.
    Writes the metrics of the holdout and of the validation users at both thresholds as CSV.
    """
    m = matrices(spark, tables_dir)
    fit_part, hold = _holdout(m.train)

    def blended_pair(train: DataFrame, test: DataFrame) -> DataFrame:
        """``test`` scored by both boosters, as ``pa`` and ``pb``."""
        data = mdl.sized(_weighted(train))
        with ThreadPoolExecutor(2) as pool:
            first, second = pool.map(lambda s: mdl.booster(s, SEED, "weight").fit(data), (mdl.LEAFWISE_300, mdl.SUBSAMPLED))
        return _stable(mdl.score(first, test).select("msno", "is_churn", F.col("prob").alias("pa")).join(
            mdl.score(second, test).select("msno", F.col("prob").alias("pb")), "msno"))

    with ThreadPoolExecutor(2) as pool:
        held, scored = pool.map(blended_pair, (fit_part, m.train), (hold, m.valid))
    weight = float(mo.blend_weight_search(held, "pa", "pb", "is_churn").where("best").first()["weight"])
    held = mo.blend(held, "pa", "pb", weight, "prob")
    threshold = _tuned_threshold(held, "is_churn", "prob")
    scored = mo.blend(scored, "pa", "pb", weight, "prob")
    report = None
    for users, table in (("holdout", held), ("validation", scored)):
        for kind, t in (("default", 0.5), ("tuned", threshold)):
            part = validation_metrics(table, f"{users}_{kind}", t).withColumn("threshold", F.lit(t))
            report = part if report is None else report.unionByName(part)
    write_csv(report, f"{output_dir(spark, out_dir, 'ensemble')}/metrics")
    return scored.select(
        "msno", "is_churn", "prob", mo.prediction("prob").alias("pred_default"), mo.prediction("prob", threshold).alias("pred_tuned"),
        F.lit(weight).alias("blend_weight"), F.lit(threshold).alias("threshold"))


def window_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Booster with the 32 look-back window columns, validation users scored.

    Writes the validation metrics of this model and of a class-weighted variant,
    whose threshold is tuned on a holdout of the training users, as CSV.
    """
    m = matrices(spark, tables_dir, "windows")
    fit_part, hold = _holdout(m.train)

    def weighted_scores(train: DataFrame, test: DataFrame) -> DataFrame:
        return _stable(mdl.score(mdl.booster(mdl.BASELINE, SEED, "weight").fit(mdl.sized(_weighted(train))), test))

    with ThreadPoolExecutor(3) as pool:
        plain = pool.submit(lambda: _stable(fit_score(m, mdl.BASELINE)[1]))
        held, weighted = pool.map(weighted_scores, (fit_part, m.train), (hold, m.valid))
    threshold = _tuned_threshold(held, "is_churn", "prob")
    report = validation_metrics(plain.result(), "windows").unionByName(validation_metrics(weighted, "windows_weighted", threshold))
    write_csv(report, f"{output_dir(spark, out_dir, 'window-job')}/validation_metrics")
    return plain.result()


def _variant_job(spark: SparkSession, tables_dir: str, variant: str, out_dir: str | None) -> DataFrame:
    scored = _stable(fit_score(matrices(spark, tables_dir, variant), mdl.BASELINE)[1])
    write_csv(validation_metrics(scored, variant), f"{output_dir(spark, out_dir, variant)}/validation_metrics")
    return scored


def log_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Booster with listening totals (no-history flag, training recency fill); writes its validation metrics as CSV."""
    return _variant_job(spark, tables_dir, "logs", out_dir)


def trend_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Booster with 30/90-day listening trend features; writes its validation metrics as CSV."""
    return _variant_job(spark, tables_dir, "trend", out_dir)


def simple_log_vs_control(spark: SparkSession, tables_dir: str, n: int = 100_000) -> DataFrame:
    """Paired experiment on the same seeded samples: simple log features versus the base matrix."""
    t = Tables(spark, tables_dir)
    keys_train = sample_n(t.train_labels(), n, SEED).select("msno")
    keys_valid = sample_n(t.valid_labels(), n, SEED).select("msno")

    def measured(arm: str, variant: str) -> tuple:
        train, valid, spec = extended_snapshots(spark, tables_dir, variant)
        train, valid = restrict_to(train, keys_train), restrict_to(valid, keys_valid)
        fitted = fit_prep(train, spec)
        m = _assembled(fitted.transform(train), fitted.transform(valid), fitted)
        _model, scored = fit_score(m, mdl.BASELINE)
        met = mo.classification_metrics(scored, "is_churn", "prob").first()
        return arm, m.train.count(), m.valid.count(), met["auc"], met["log_loss"], met["f1"]

    with ThreadPoolExecutor(2) as pool:
        rows = list(pool.map(measured, ("simple_logs", "control"), ("simple_logs", "base")))
    return spark.createDataFrame(rows, "arm string, n_train bigint, n_valid bigint, auc double, log_loss double, f1 double")


def random_split_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaky arm: no-cutoff feature table, stratified 80/20 split, booster scored on the 20%."""
    table = all_history_features(spark, tables_dir)
    fitted = fit_prep(table, single_spec(table))
    wide = mdl.assemble(fitted.transform(table), fitted.features())
    fit_part, hold = _holdout(wide.select("msno", "is_churn", mdl.FEATURES_VEC))
    model = mdl.booster(mdl.BASELINE, SEED).fit(mdl.sized(fit_part))
    return mdl.score(model, hold)


def leakage_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random split on uncut history versus train-on-one-snapshot, score-the-later-one."""
    arms = {"random_split": lambda: random_split_scores(spark, tables_dir),
            "cutoff_split": lambda: fit_score(matrices(spark, tables_dir), mdl.BASELINE)[1]}

    def measured(arm: str) -> tuple:
        met = mo.classification_metrics(arms[arm](), "is_churn", "prob").first()
        return arm, met["n"], met["auc"], met["log_loss"], met["f1"]

    with ThreadPoolExecutor(len(arms)) as pool:
        rows = list(pool.map(measured, arms))
    return spark.createDataFrame(rows, "arm string, n_eval bigint, auc double, log_loss double, f1 double")


def knn_vote(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each validation user takes the churn share of its ``k`` nearest training users (unscaled Euclidean)."""
    tr, va, fitted = prepared(spark, tables_dir, "base")
    return knn_vote_op(tr, va, fitted.features(), k)


def knn_vote_scaled(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The vote of :func:`knn_vote` over standardised features, so that no unit of measure outweighs the others."""
    tr, va, fitted = prepared(spark, tables_dir, "base")
    return knn_vote_op(*standardised(tr, va, fitted.features()), k)


def adaboost_rounds(spark: SparkSession, tables_dir: str, rounds: int = 50) -> DataFrame:
    """Per round of adaptive boosting of stumps: weighted error and vote weight, plus validation AUC at the end."""
    m = matrices(spark, tables_dir)
    stumps, alphas, log = adaboost(m.train, rounds)
    scored = adaboost_scores(stumps, alphas, m.valid)
    auc = mo.classification_metrics(scored, "is_churn", "prob").first()["auc"]
    return spark.createDataFrame([(r, e, a, auc) for r, e, a in log],
                                 "round int, weighted_error double, alpha double, valid_auc double")


# ---------------------------------------------------------------- model panel

#: Two boosted-tree settings used as panel members (common library defaults).
PANEL_BOOSTER_A = mdl.BoosterSettings(rounds=100, learning_rate=0.3, num_leaves=None, max_depth=6)
PANEL_BOOSTER_B = mdl.BoosterSettings(rounds=100, learning_rate=0.1, num_leaves=31, max_depth=-1)


def _panel_score(name: str, train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    vec = mdl.FEATURES_VEC
    if name == "knn":
        return knn_vote_op(train.drop(vec), test.drop(vec), features).join(
            test.select("msno", "is_churn"), "msno").withColumn("score", F.col("prob"))
    if name == "adaboost":
        stumps, alphas, _log = adaboost(train.select(vec, "is_churn"), 50)
        out = adaboost_scores(stumps, alphas, test)
        return out.select("msno", "is_churn", "prob", (F.col("prob") >= 0.5).cast("int").alias("pred"),
                          F.col("prob").alias("score"))
    est = {
        "logistic_regression": LogisticRegression(featuresCol=vec, labelCol="is_churn"),
        "margin_classifier": LinearSVC(featuresCol=vec, labelCol="is_churn"),
        "decision_tree": DecisionTreeClassifier(featuresCol=vec, labelCol="is_churn", seed=SEED),
        "random_forest": RandomForestClassifier(featuresCol=vec, labelCol="is_churn", seed=SEED),
        "gradient_boosting": mdl.booster(mdl.BoosterSettings(rounds=100, learning_rate=0.1, num_leaves=None, max_depth=3)),
        "booster_a": mdl.booster(PANEL_BOOSTER_A),
        "booster_b": mdl.booster(PANEL_BOOSTER_B),
    }[name]
    out = est.fit(train).transform(test)
    if name == "margin_classifier":
        sc = vector_to_array(F.col("rawPrediction"))[1]
        return out.select("msno", "is_churn", F.col("prediction").cast("int").alias("pred"), sc.alias("score"))
    sc = vector_to_array(F.col("probability"))[1]
    return out.select("msno", "is_churn", F.col("prediction").cast("int").alias("pred"), sc.alias("score"))


PANEL = ("logistic_regression", "knn", "margin_classifier", "decision_tree", "random_forest", "adaboost",
         "gradient_boosting", "booster_a", "booster_b")


def model_panel(spark: SparkSession, tables_dir: str, panel=PANEL, parallelism: int = 4) -> DataFrame:
    """Mean over 3 unshuffled stratified folds of accuracy, F1, AUC, precision and recall per model."""
    tr, _va, fitted = prepared(spark, tables_dir, "base")
    feats = fitted.features()
    data = _stable(ordered_folds(mdl.assemble(tr, feats), "msno", "is_churn", 3))
    def one(task):
        name, fold = task
        train, test = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        s = _stable(_panel_score(name, train, test, feats))
        m = mo.classification_metrics(s.withColumn("p", F.col("pred").cast("double")), "is_churn", "p", 0.5)
        auc = mo.grouped_auc(s.withColumn("_g", F.lit(1)), "is_churn", "score", ["_g"]).drop("_g")
        return (m.drop("auc").withColumn("_k", F.lit(1)).join(auc.withColumn("_k", F.lit(1)), "_k")
                .select(F.lit(name).alias("model"), "accuracy", "precision", "recall", "f1", "auc"))

    # independent fits run as concurrent Spark jobs
    with ThreadPoolExecutor(parallelism) as ex:
        frames = list(ex.map(one, [(name, fold) for name in panel for fold in range(3)]))
    allf = frames[0]
    for f in frames[1:]:
        allf = allf.unionByName(f)
    return allf.groupBy("model").agg(
        F.avg("accuracy").alias("accuracy"), F.avg("f1").alias("f1"), F.avg("auc").alias("roc_auc"),
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"))
