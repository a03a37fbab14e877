"""Whether one model is better than another, or only by chance: intervals for differences in log-loss and AUC.

Users are drawn anew many times by giving each a Poisson weight per draw, made
from a hash of the user and the draw, so that all models see the same draws and
no draw needs a pass of its own.  Rows are sorted by score once; each batch then
hands on a few sums per draw, from which the weighted AUC of the whole table is
put together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.operators.metrics import clipped_log_loss_terms

DRAWS = 400
SUMS = ("pos", "neg", "won", "loss")
_CHANCES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
#: Poisson weight for each of 65,536 equally likely numbers.
_WEIGHTS = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def draw_weights(users: np.ndarray, draws: int) -> np.ndarray:
    """One row per user hash: weight 1, which stands for the table as it is, then the weights of ``draws`` draws."""
    numbers = users.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, draws // 4 + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(factor)
    numbers ^= numbers >> np.uint64(29)
    return np.hstack([np.ones((len(users), 1)), _WEIGHTS[numbers.view(np.uint16)[:, :draws]]])


def _segments(batch: pd.DataFrame, draws: int) -> Iterator[dict]:
    """Sums of the batch's lowest score, its highest, and all between; a score of its own may go on in other batches."""
    score, y = batch["p"].to_numpy(), batch["y"].to_numpy(float)[:, None]
    weights = draw_weights(batch["user"].to_numpy(), draws)
    pos, neg = weights * (y == 1), weights * (y == 0)
    first, last = np.searchsorted(score, score[0], "right"), np.searchsorted(score, score[-1], "left")
    for a, b in ((0, first), (first, last), (max(first, last), len(score))):
        if a >= b:
            continue
        heads = np.flatnonzero(np.append(True, score[a + 1:b] != score[a:b - 1]))
        p, n = (np.add.reduceat(x[a:b], heads) for x in (pos, neg))
        won = (p * (np.cumsum(n, axis=0) - n / 2)).sum(0)
        loss = (weights[a:b] * batch["loss"].to_numpy()[a:b, None]).sum(0)
        yield {"low": score[a], "high": score[b - 1], **dict(zip(SUMS, (p.sum(0), n.sum(0), won, loss), strict=True))}


def drawn_metrics(scored: DataFrame, arms: Sequence[str], label: str = "y", key: str = "msno", draws: int = DRAWS, seed: int = 42) -> DataFrame:
    """``log_loss`` and ``auc`` of each ``arm`` for each ``draw``; draw 0 is the table itself. ``auc`` is null if a draw lacks a class."""
    names = F.array(*[F.struct(F.lit(a).alias("arm"), F.col(a).cast("double").alias("p")) for a in arms])
    long = scored.select(F.xxhash64(F.lit(seed), key).alias("user"), F.col(label).alias("y"), F.explode(names).alias("a")).select("user", "y", "a.*")
    ordered = long.withColumn("loss", clipped_log_loss_terms("y", "p")).repartitionByRange("arm", "p", "user").sortWithinPartitions("arm", "p")

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for arm, rows in batch.groupby("arm"):
                yield pd.DataFrame(list(_segments(rows, draws))).assign(arm=arm)[["arm", "low", "high", *SUMS]]

    parts = ordered.mapInPandas(summed, f"arm string, low double, high double, {', '.join(f'{c} array<double>' for c in SUMS)}")
    each = parts.select("arm", "low", "high", F.posexplode(F.arrays_zip(*SUMS)).alias("draw", "s")).select("arm", "low", "high", "draw", "s.*")
    whole = each.groupBy("arm", "draw", "low", "high").agg(*[F.sum(c).alias(c) for c in SUMS])  # one score's rows from several batches
    below = F.coalesce(F.sum("neg").over(Window.partitionBy("arm", "draw").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = F.when(F.col("low") == F.col("high"), F.col("pos") * F.col("neg") / 2).otherwise(F.col("won")) + F.col("pos") * below
    totals = whole.withColumn("won", won).groupBy("arm", "draw").agg(*[F.sum(c).alias(c) for c in SUMS])
    return totals.select("arm", "draw", F.try_divide("loss", F.col("pos") + F.col("neg")).alias("log_loss"), F.try_divide("won", F.col("pos") * F.col("neg")).alias("auc"))


def model_differences(scored: DataFrame, arms: Sequence[str], label: str = "y", key: str = "msno", draws: int = DRAWS, seed: int = 42) -> DataFrame:
    """Difference in log-loss and AUC of each pair of ``arms``, with the interval that holds it in 95% of all draws.

    ``clear`` tells that the interval leaves out 0.  Without a class in the table the AUC rows
    have no values.
    """
    found = drawn_metrics(scored, arms, label, key, draws, seed)
    wide = found.groupBy("draw").pivot("arm", list(arms)).agg(F.first("log_loss").alias("log_loss"), F.first("auc").alias("auc"))
    pairs = F.array(*[
        F.struct(F.lit(a).alias("arm_a"), F.lit(b).alias("arm_b"), F.lit(m).alias("metric"), (F.col(f"{a}_{m}") - F.col(f"{b}_{m}")).alias("d"))
        for a, b in combinations(arms, 2) for m in ("log_loss", "auc")])
    drawn = F.when(F.col("draw") > 0, F.col("d"))
    rows = wide.select("draw", F.explode(pairs).alias("p")).select("draw", "p.*").groupBy("arm_a", "arm_b", "metric").agg(
        F.max(F.when(F.col("draw") == 0, F.col("d"))).alias("difference"), F.percentile(drawn, F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    return rows.select("arm_a", "arm_b", "metric", "difference", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high")).withColumn(
        "clear", (F.col("low") > 0) | (F.col("high") < 0))
