"""Sampling and split queries over the label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.operators import splits as so
from lapsekit.plans.context import Tables

#: Sample size of the paired log/control experiment.
SAMPLE_SIZE = 100_000


def sample_n(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE, seed: int = so.DEFAULT_SEED) -> DataFrame:
    """Seeded sample of exactly ``min(n, rows)`` training label rows."""
    return so.sample_n(Tables(spark, tables_dir).train_labels(), n, seed)


def stratified_holdout(spark: SparkSession, tables_dir: str, seed: int = so.DEFAULT_SEED) -> DataFrame:
    """Stratified 80/20 fit/holdout split of the training labels."""
    return so.stratified_holdout(Tables(spark, tables_dir).train_labels(), "is_churn", 0.2, seed) \
        .select("msno", "is_churn", "split")


def stratified_folds(spark: SparkSession, tables_dir: str, seed: int = so.DEFAULT_SEED) -> DataFrame:
    """Three stratified, shuffled folds of the training labels."""
    return so.stratified_folds(Tables(spark, tables_dir).train_labels(), "is_churn", 3, seed) \
        .select("msno", "is_churn", "fold")


def pos_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-to-positive ratio of the training labels."""
    return so.pos_weight(Tables(spark, tables_dir).train_labels())


SAMPLE_N_SQL = """SELECT msno, is_churn FROM churn_labels ORDER BY md5('42:' || msno) LIMIT 100000"""

STRATIFIED_FOLDS_SQL = """SELECT msno, is_churn,
  CAST((ROW_NUMBER() OVER (PARTITION BY is_churn ORDER BY md5('42:' || msno)) - 1) % 3 AS INT) AS fold
FROM churn_labels"""

POS_WEIGHT_SQL = """SELECT CAST(COUNT(*) FILTER (WHERE is_churn = 0) AS BIGINT) AS n_neg,
  CAST(COUNT(*) FILTER (WHERE is_churn = 1) AS BIGINT) AS n_pos,
  CASE WHEN COUNT(*) FILTER (WHERE is_churn = 1) = 0 THEN NULL
       ELSE COUNT(*) FILTER (WHERE is_churn = 0) * 1.0 / COUNT(*) FILTER (WHERE is_churn = 1) END AS pos_weight
FROM churn_labels"""
