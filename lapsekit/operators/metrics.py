"""Classification metrics of scored tables as DataFrame aggregations.

Inputs are DataFrames with a 0/1 label column and a probability column.
Confusion counts, accuracy, precision, recall, F1 and log-loss are one
aggregation; the exact tie-aware AUC and the ROC curve group rows by score
and take running sums in score order (:mod:`lapsekit.operators.ranking`), so
no step holds all rows in one task.  Threshold searches bucket each score by
the number of grid thresholds it passes, aggregate once and take suffix sums
over the few buckets -- no row is repeated per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.operators.ranking import running_sums

#: Clipping bound of probabilities in the log-loss.
LOG_LOSS_EPS = 1e-15


def _div0(n: Column, d: Column) -> Column:
    """``n / d`` as DOUBLE, 0.0 when ``d`` is 0."""
    return F.when(d == 0, F.lit(0.0)).otherwise(n.cast("double") / d)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def prediction(score: str, threshold: float = 0.5) -> Column:
    """Class 1 exactly when the score is at least ``threshold``."""
    return (F.col(score) >= F.lit(threshold)).cast("int")


def clipped_log_loss_terms(label: str, score: str, eps: float = LOG_LOSS_EPS) -> Column:
    q = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def _confusion_aggs(label: str, pred: Column) -> list[Column]:
    y = F.col(label)
    return [
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
    ]


def grouped_auc(scored: DataFrame, label: str, score: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: P(random positive scores above random negative), ties count 1/2.

    NULL when a group lacks one of the classes.
    """
    g = list(group_cols)
    by_score = scored.groupBy(*g, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    cum = running_sums(by_score, g, score, ["neg"])
    contrib = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") * 0.5)
    agg = cum.groupBy(*g).agg(F.sum(contrib).alias("_num"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") == 0) | (F.col("_n") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_num").cast("double") / (F.col("_p").cast("double") * F.col("_n").cast("double"))
    )
    return agg.select(*g, auc.alias("auc"))


def classification_metrics(scored: DataFrame, label: str = "y", score: str = "p", threshold: float = 0.5,
                           group_cols: Sequence[str] = ()) -> DataFrame:
    """n, accuracy, precision, recall, F1 (at ``threshold``), exact AUC and clipped log-loss per group."""
    g = list(group_cols)
    if not g:
        one = scored.withColumn("_all", F.lit(0))
        return classification_metrics(one, label, score, threshold, ["_all"]).drop("_all")
    pred = prediction(score, threshold)
    base = scored.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), *_confusion_aggs(label, pred),
        F.avg(clipped_log_loss_terms(label, score)).alias("log_loss"),
    )
    precision = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    out = base.select(
        *g, "n",
        _div0(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1"),
        "log_loss",
    )
    return out.join(grouped_auc(scored, label, score, g), g, "left").select(
        *g, "n", "accuracy", "precision", "recall", "f1", "auc", "log_loss")


def confusion_matrix(scored: DataFrame, label: str = "y", score: str = "p", threshold: float = 0.5) -> DataFrame:
    """The four (actual, predicted) counts, 0 when a pair does not occur."""
    c = scored.agg(*_confusion_aggs(label, prediction(score, threshold)))
    return c.select(F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )).alias("r")).select("r.actual", "r.predicted", F.col("r.n").cast("bigint").alias("n"))


def classification_report(scored: DataFrame, label: str = "y", score: str = "p", threshold: float = 0.5) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and support-weighted averages."""
    c = scored.agg(*_confusion_aggs(label, prediction(score, threshold)))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = (tp + fn), (tn + fp)
    n = s0 + s1
    acc = _div0(tp + tn, n)

    def row(lbl, p, r, f, s):
        return F.struct(F.lit(lbl).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    def w(a, b):
        return _div0(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f1_0, f1_1), n),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")


def _rate(x: str, d: str) -> Column:
    return F.when(F.col(d) == 0, F.lit(None).cast("double")).otherwise(F.col(x) / F.col(d))


def roc_curve(scored: DataFrame, label: str = "y", score: str = "p") -> DataFrame:
    """ROC points at every distinct score ``t``: share of negatives and positives with score >= t.

    A first row with NULL threshold and (0, 0) is included; rates are NULL when a class is absent.
    """
    by_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    cum = running_sums(by_score, [], score, ["pos", "neg"], descending=True)
    totals = scored.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) == 0).alias("N")) \
        .withColumn("_k", F.lit(1))
    pts = cum.select(F.col(score).cast("double").alias("threshold"), "cum_pos", "cum_neg")
    start = scored.sparkSession.createDataFrame([(None, 0, 0)], "threshold double, cum_pos bigint, cum_neg bigint")
    allpts = pts.unionByName(start).withColumn("_k", F.lit(1)).join(F.broadcast(totals), "_k")
    return allpts.select("threshold", _rate("cum_neg", "N").alias("fpr"), _rate("cum_pos", "P").alias("tpr"))


def threshold_grid(lo_pct: int = 10, hi_pct: int = 90, step_pct: int = 2) -> list[float]:
    """Exact two-decimal thresholds ``lo..hi`` in steps (integer percent arithmetic)."""
    return [i / 100.0 for i in range(lo_pct, hi_pct + 1, step_pct)]


def threshold_search(scored: DataFrame, label: str = "y", score: str = "p",
                     lo_pct: int = 10, hi_pct: int = 90, step_pct: int = 2) -> DataFrame:
    """Precision, recall and F1 at each grid threshold; ``best`` marks the highest F1 (smallest t on ties).

    Each row falls in the bucket ``k`` = number of grid thresholds its score
    reaches; one aggregation counts classes per bucket and suffix sums over
    the buckets give the counts at every threshold.
    """
    grid = threshold_grid(lo_pct, hi_pct, step_pct)
    spark = scored.sparkSession
    p = F.col(score).cast("double")
    k = F.lit(0)
    for t in grid:
        k = k + (p >= F.lit(t)).cast("int")
    buckets = scored.groupBy(k.alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    # every bucket 0..len(grid) present once; the grid is a fixed, small table
    all_k = spark.createDataFrame([(i, grid[i - 1] if i else None) for i in range(len(grid) + 1)],
                                  "k int, threshold double")
    full = all_k.join(F.broadcast(buckets), "k", "left").fillna(0, ["pos", "neg"])
    suffix = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    counts = full.select("k", "threshold", F.sum("pos").over(suffix).alias("tp"), F.sum("neg").over(suffix).alias("fp"),
                         F.sum("pos").over(Window.partitionBy(F.lit(0))).alias("P")).where(F.col("k") >= 1)
    precision = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div0(F.col("tp"), F.col("P"))
    out = counts.select("threshold", precision.alias("precision"), recall.alias("recall"))
    out = out.withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    w = Window.orderBy(F.col("f1").desc(), F.col("threshold").asc())
    return out.withColumn("best", F.row_number().over(w) == 1).orderBy("threshold")


def blend(scored: DataFrame, p1: str, p2: str, weight: float, out: str = "p") -> DataFrame:
    """``weight * p1 + (1 - weight) * p2``."""
    return scored.withColumn(out, F.lit(float(weight)) * F.col(p1) + F.lit(1.0 - float(weight)) * F.col(p2))


def weight_grid(steps: int = 20) -> list[float]:
    """Weights 0, 1/steps, ..., 1 as exact two-decimal values for ``steps`` = 20."""
    return [round(i / steps, 10) for i in range(steps + 1)]


def blend_weight_search(scored: DataFrame, p1: str, p2: str, label: str = "y", steps: int = 20) -> DataFrame:
    """AUC of the blended score at each grid weight; ``best`` marks the highest AUC (smallest weight on ties).

    Every scored row is expanded once per weight (a fixed small factor) and
    the AUCs of all weights come from one grouped running-sum pass.
    """
    ws = F.array(*[F.lit(w) for w in weight_grid(steps)])
    x = scored.select(F.col(label).alias("_y"), F.col(p1).alias("_p1"), F.col(p2).alias("_p2")) \
        .withColumn("weight", F.explode(ws))
    x = x.withColumn("_b", F.col("weight") * F.col("_p1") + (F.lit(1.0) - F.col("weight")) * F.col("_p2"))
    auc = grouped_auc(x, "_y", "_b", ["weight"])
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("weight").asc())
    return auc.withColumn("best", F.row_number().over(w) == 1).orderBy("weight")


def compare_arms(scored_long: DataFrame, arm_order: Sequence[str], label: str = "y", score: str = "p") -> DataFrame:
    """Per arm log-loss, AUC and F1 at 0.5; ``chosen`` marks the lowest log-loss (first listed arm on ties)."""
    m = classification_metrics(scored_long, label, score, 0.5, ["arm"])
    order = F.array_position(F.array(*[F.lit(a) for a in arm_order]), F.col("arm"))
    w = Window.orderBy(F.col("log_loss").asc(), order.asc())
    return m.select("arm", "log_loss", "auc", "f1", order.alias("_o")).withColumn(
        "chosen", F.row_number().over(w) == 1).orderBy("_o").drop("_o")


def top_features(importances: DataFrame, n: int = 20, feature: str = "feature", importance: str = "importance") -> DataFrame:
    """The ``n`` most important features (ties by name), positioned 1 = smallest of them .. n = largest."""
    top = importances.orderBy(F.col(importance).desc(), F.col(feature).asc()).limit(n)
    w = Window.orderBy(F.col(importance).asc(), F.col(feature).desc())
    return top.withColumn("position", F.row_number().over(w))


def calibration_bins(df: DataFrame, y: str, p: str, bins: int = 10) -> DataFrame:
    """Mean score against observed rate in bins of the score's rank; equal scores share a bin.

    With ``r`` of ``N`` rows scoring strictly lower, a row is in bin ``1 + floor(bins * r / N)``.
    Rows without a score are left out.
    """
    scores = df.where(F.col(p).isNotNull()).groupBy(F.col(p).cast("double").alias("p")).agg(F.count("*").alias("n"), F.sum(y).alias("ones"))
    ranked = running_sums(scores.withColumn("all", F.lit(1)), ["all"], "p", ["n"])
    total = scores.agg(F.sum("n").alias("total"))
    lower = F.col("cum_n") - F.col("n")
    placed = ranked.crossJoin(F.broadcast(total)).withColumn("bin", (1 + F.floor(bins * lower / F.col("total"))).cast("int"))
    return placed.groupBy("bin").agg(
        F.sum("n").alias("n"), F.min("p").alias("min_score"), F.max("p").alias("max_score"),
        (F.sum(F.col("p") * F.col("n")) / F.sum("n")).alias("mean_score"), (F.sum("ones") / F.sum("n")).alias("churn_rate"))
