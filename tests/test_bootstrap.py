"""Intervals of model differences against resampling in numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsekit.operators import bootstrap
from lapsekit.operators.metrics import classification_metrics


def made_up_scores(n: int = 3000) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    rng = np.random.default_rng(8)
    y = (rng.random(n) < 0.2).astype(int)
    good = np.clip(0.2 + 0.25 * y + 0.15 * rng.normal(size=n), 0.001, 0.999)
    return y, {"good": good, "rounded": np.round(good, 1).clip(0.05, 0.95), "noisy": np.clip(good + 0.2 * rng.normal(size=n), 0.01, 0.99)}


def plain_metrics(y: np.ndarray, p: np.ndarray, order: np.ndarray) -> tuple[float, float]:
    """Log-loss, and AUC from mean ranks."""
    y, p = y[order], p[order]
    values, place, counts = np.unique(p, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[place]
    ones = y.sum()
    return -np.log(np.where(y == 1, p, 1 - p)).mean(), (ranks[y == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(y) - ones))


@pytest.fixture(scope="module")
def scored(spark):
    y, arms = made_up_scores()
    rows = zip([f"u{k}" for k in range(len(y))], y.tolist(), *[a.tolist() for a in arms.values()], strict=True)
    return spark.createDataFrame(list(rows), f"msno string, y int, {', '.join(f'{a} double' for a in arms)}").repartition(5)


def test_intervals_match_resampling(spark, scored):
    y, arms = made_up_scores()
    rng = np.random.default_rng(9)
    draws = [np.arange(len(y)), *[rng.integers(0, len(y), len(y)) for _ in range(1500)]]
    metrics = {a: np.array([plain_metrics(y, p, d) for d in draws]) for a, p in arms.items()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")  # several batches share a score
    try:
        found = bootstrap.model_differences(scored, list(arms)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 6
    for r in found:
        expected = (metrics[r["arm_a"]] - metrics[r["arm_b"]])[:, ("log_loss", "auc").index(r["metric"])]
        low, high = np.quantile(expected[1:], (0.025, 0.975))
        assert r["difference"] == pytest.approx(expected[0], abs=1e-9)
        assert (r["low"], r["high"]) == pytest.approx((low, high), abs=0.15 * (high - low))
        assert r["clear"] == (r["low"] > 0 or r["high"] < 0)


def test_the_first_draw_is_the_table_itself_and_draws_repeat(scored):
    found = bootstrap.drawn_metrics(scored, ["good", "rounded"], draws=8)
    plain = classification_metrics(scored, "y", "rounded").first()
    first = found.where("draw = 0 AND arm = 'rounded'").first()
    assert (first["auc"], first["log_loss"]) == pytest.approx((plain["auc"], plain["log_loss"]), abs=1e-12)
    rounded = [sorted((r["arm"], r["draw"], round(r["auc"], 9)) for r in f.collect()) for f in (found, bootstrap.drawn_metrics(scored.repartition(3), ["good", "rounded"], draws=8))]
    assert rounded[0] == rounded[1]


def test_one_class_has_no_auc(scored):
    rows = {(r["metric"]): r for r in bootstrap.model_differences(scored.withColumn("y", F.lit(0)), ["good", "noisy"], draws=20).collect()}
    assert rows["auc"]["difference"] is None and rows["auc"]["low"] is None and rows["auc"]["clear"] is None
    assert rows["log_loss"]["low"] <= rows["log_loss"]["difference"] <= rows["log_loss"]["high"]
