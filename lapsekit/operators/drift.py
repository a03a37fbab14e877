"""How far the values of each feature have moved between two long matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.ranking import running_sums
from lapsekit.session import written_copy


def feature_drift(train: DataFrame, valid: DataFrame) -> DataFrame:
    """Users, mean values and Kolmogorov-Smirnov distance of each ``feature`` of two matrices.

    The distance is the largest difference between the shares of users at or
    below any value.  It works on counts per distinct value, summed up in value
    order by ranges.  It is null where a matrix has no users.
    """
    sides = train.select("feature", "value", F.lit(1).alias("train"), F.lit(0).alias("valid")).unionByName(
        valid.select("feature", "value", F.lit(0).alias("train"), F.lit(1).alias("valid")))
    counts = written_copy(sides.groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("valid").alias("valid")), "value-counts")

    def mean(side: str):
        known = F.sum(F.when(F.col("value").isNotNull(), F.col(side)))
        return F.try_divide(F.sum(F.col("value") * F.col(side)), known).alias(f"mean_{side}")

    totals = counts.groupBy("feature").agg(F.sum("train").alias("n_train"), F.sum("valid").alias("n_valid"), mean("train"), mean("valid"))
    steps = running_sums(counts.where("value IS NOT NULL"), ["feature"], "value", ["train", "valid"]).join(totals, "feature")
    apart = F.abs(F.try_divide("cum_train", "n_train") - F.try_divide("cum_valid", "n_valid"))
    return totals.join(steps.groupBy("feature").agg(F.max(apart).alias("ks")), "feature", "left").select(
        "feature", "n_train", "n_valid", "mean_train", "mean_valid", "ks")
