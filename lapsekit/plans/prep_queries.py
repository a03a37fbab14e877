"""Prepared matrices (long form), fitted fill values and vocabularies, extended snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import listening as lo
from lapsekit.operators.drift import feature_drift as feature_drift_op
from lapsekit.operators.payments import DEFAULT_WINDOWS, WINDOW_SUFFIXES, payment_features
from lapsekit.operators.prep import (
    BASE_SPEC,
    CATEGORICAL,
    FittedPrep,
    PrepSpec,
    fit_prep,
    to_long,
)

from lapsekit.plans.context import TRAIN_CUTOFF, VALID_CUTOFF, Tables
from lapsekit.plans.snapshot_queries import (
    all_history_features,
    snapshot,
    snapshot_series,
    snapshot_sql,
)
from lapsekit.plans.listening_queries import LOG_ENRICHED_SQL, LOG_SIMPLE_SQL, LOG_TREND_SQL
from lapsekit.functions.dates import date_literal
from lapsekit.session import output_dir, written_copy
from lapsekit.sources.sinks import saved_table

WINDOW_COLUMNS = tuple(f"W{n}_{s}" for n in DEFAULT_WINDOWS for s in WINDOW_SUFFIXES)
TREND_FEATURES = (
    "LOG_ACTIVITY_RATIO_30_90", "LOG_SECS_RATIO_30_90", "LOG_UNQ_RATIO_30_90", "LOG_SECS_DROP_30_vs_90",
    "LOG_DAYS_DROP_30_vs_90", "LOG_COMPLETION_RATIO_30", "LOG_COMPLETION_RATIO_90",
)

#: Base matrix plus the 32 look-back window payment columns, zero-filled.
WINDOWS_SPEC = BASE_SPEC.extend(zero_fill=WINDOW_COLUMNS)
#: Base matrix plus listening totals: zero-filled counts, plays as is, no-history flag, recency max+1 fill.
LOGS_SPEC = BASE_SPEC.extend(
    zero_fill=("LOG_DAYS_COUNT", "LOG_TOTAL_SECS_SUM", "LOG_NUM_UNQ_SUM"),
    keep=("LOG_TOTAL_PLAYS_SUM",),
    max_plus_one_fill=("LOG_RECENCY_DAYS",),
    zero_flags=(("NEW_NO_LOG_HISTORY", "LOG_DAYS_COUNT"),),
)
#: Base matrix plus trend features: zero-filled, trend-history flag before filling, recency max+1 fill.
TREND_SPEC = BASE_SPEC.extend(
    zero_fill=TREND_FEATURES,
    max_plus_one_fill=("LOG_RECENCY_DAYS",),
    null_flags=(("NEW_NO_LOG_TREND_HISTORY", "LOG_RECENCY_DAYS"),),
)
#: Base matrix plus the three simple log features.
SIMPLE_LOGS_SPEC = BASE_SPEC.extend(
    zero_fill=("LOG_DAYS_30", "HAS_LOG_LAST_30"),
    max_plus_one_fill=("LOG_RECENCY_DAYS",),
)

#: Feature table columns that are not features of the single-table preparation.
SINGLE_DROP = ("msno", "is_churn", "TRANSACTION_DATE_MAX", "TRANSACTION_DATE_MIN", "MEMBERSHIP_EXPIRE_DATE_MAX",
               "registration_init_time", "bd", "NEW_AGE_CAT")


# ---------------------------------------------------------------- extended snapshots


def with_log_totals(snap: DataFrame, logs: DataFrame, cutoff) -> DataFrame:
    """Snapshot ⟕ listening totals and rates at the same cutoff."""
    return snap.join(lo.enrich_totals(lo.log_totals(logs, cutoff), cutoff), "msno", "left")


def with_log_trend(snap: DataFrame, logs: DataFrame, cutoff) -> DataFrame:
    """Snapshot ⟕ trend features; ``NEW_NO_LOG_TREND_HISTORY`` marks users without a trend row."""
    trend = lo.log_trend(lo.log_windows(logs, cutoff, lo.TWO_WINDOWS, ("DAYS", "SECS", "UNQ", "NUM100", "PLAYS")), cutoff)
    out = snap.join(trend, "msno", "left")
    return out.withColumn("NEW_NO_LOG_TREND_HISTORY", F.col("LOG_RECENCY_DAYS").isNull().cast("int"))


def with_log_simple(snap: DataFrame, logs: DataFrame, cutoff) -> DataFrame:
    """Snapshot ⟕ the three simple log features (NULL for users without any log row)."""
    return snap.join(lo.log_simple(logs, cutoff), "msno", "left")


def with_windows(snap: DataFrame, tx: DataFrame, cutoff) -> DataFrame:
    """Snapshot ⟕ the 32 look-back window payment columns at the same cutoff."""
    wide = payment_features(tx, cutoff, DEFAULT_WINDOWS).select("msno", *WINDOW_COLUMNS)
    return snap.join(wide, "msno", "left")


def snapshot_with_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training snapshot extended with listening totals and rates."""
    table = with_log_totals(snapshot(spark, tables_dir), Tables(spark, tables_dir).logs(), TRAIN_CUTOFF)
    return saved_table(table, f"{output_dir(spark, out_dir, 'snapshots')}/snapshot_with_logs")


def snapshot_with_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training snapshot extended with listening trend features and the trend-history flag."""
    return with_log_trend(snapshot(spark, tables_dir), Tables(spark, tables_dir).logs(), TRAIN_CUTOFF)


def snapshot_simple_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training snapshot extended with the three simple log features."""
    return with_log_simple(snapshot(spark, tables_dir), Tables(spark, tables_dir).logs(), TRAIN_CUTOFF)


# ---------------------------------------------------------------- matrices


def extended_snapshots(spark: SparkSession, tables_dir: str, variant: str) -> tuple[DataFrame, DataFrame, PrepSpec]:
    """Train and validation snapshots of a matrix variant and the spec that prepares them.

    Both base snapshots come from one snapshot series (one scan and one
    aggregation of the payment table), written once to the shared
    checkpoint folder; fitting, the projections and the extensions read it.
    """
    t = Tables(spark, tables_dir)
    series = written_copy(snapshot_series(spark, tables_dir), "snapshot-series")
    train = series.where(F.col("cutoff") == date_literal(TRAIN_CUTOFF)).drop("cutoff")
    valid = series.where(F.col("cutoff") == date_literal(VALID_CUTOFF)).drop("cutoff")
    if variant == "base":
        return train, valid, BASE_SPEC
    if variant == "windows":
        tx = t.payments()
        return with_windows(train, tx, TRAIN_CUTOFF), with_windows(valid, tx, VALID_CUTOFF), WINDOWS_SPEC
    logs = t.logs()
    if variant == "logs":
        return with_log_totals(train, logs, TRAIN_CUTOFF), with_log_totals(valid, logs, VALID_CUTOFF), LOGS_SPEC
    if variant == "trend":
        return with_log_trend(train, logs, TRAIN_CUTOFF), with_log_trend(valid, logs, VALID_CUTOFF), TREND_SPEC
    if variant == "simple_logs":
        return with_log_simple(train, logs, TRAIN_CUTOFF), with_log_simple(valid, logs, VALID_CUTOFF), SIMPLE_LOGS_SPEC
    raise ValueError(f"unknown matrix variant {variant!r}")


def prepared(spark: SparkSession, tables_dir: str, variant: str = "base") -> tuple[DataFrame, DataFrame, FittedPrep]:
    """Wide train and validation matrices of a variant, prepared with statistics of the train snapshot.

    The training snapshot is read from a copy in the shared checkpoint
    folder, so fitting (two small actions) and the projection do not
    recompute it.
    """
    train, valid, spec = extended_snapshots(spark, tables_dir, variant)
    if variant != "base":
        train = written_copy(train, f"snapshot-train-{variant}")
    fitted = fit_prep(train, spec)
    return fitted.transform(train), fitted.transform(valid), fitted


def _long(spark, tables_dir, variant, side="train") -> DataFrame:
    tr, va, fitted = prepared(spark, tables_dir, variant)
    return to_long(tr if side == "train" else va, fitted.features())


def prep_matrix_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long training matrix of the base variant."""
    return _long(spark, tables_dir, "base", "train")


def prep_matrix_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long validation matrix built with training statistics and categories only."""
    return _long(spark, tables_dir, "base", "valid")


def prep_matrix_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long training matrix with the 32 window payment columns."""
    return _long(spark, tables_dir, "windows", "train")


def prep_matrix_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long training matrix with listening totals."""
    return _long(spark, tables_dir, "logs", "train")


def prep_matrix_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long training matrix with listening trend features."""
    return _long(spark, tables_dir, "trend", "train")


def prep_matrix_simple_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long training matrix with the three simple log features."""
    return _long(spark, tables_dir, "simple_logs", "train")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features of the base matrix stay stable between the training and the validation snapshot."""
    train, valid, fitted = prepared(spark, tables_dir)
    return feature_drift_op(to_long(train, fitted.features()), to_long(valid, fitted.features()))


def single_spec(table: DataFrame) -> PrepSpec:
    keep = tuple(c for c in table.columns if c not in SINGLE_DROP and c not in CATEGORICAL)
    return PrepSpec(zero_fill=(), median_fill=(), keep=keep, categorical=CATEGORICAL)


def prep_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-table preparation of the no-cutoff feature table: no fills, dummies from the same table."""
    table = all_history_features(spark, tables_dir)
    fitted = fit_prep(table, single_spec(table))
    return to_long(fitted.transform(table), fitted.features())


def fit_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training median of the registration-to-last-payment gap and the recency fill value."""
    train = snapshot_simple_logs(spark, tables_dir)
    return train.agg(
        F.percentile(F.col("NEW_REG_TO_LAST_TRANS_DAYS").cast("double"), 0.5).alias("reg_median"),
        (F.max("LOG_RECENCY_DAYS") + 1).cast("int").alias("recency_fill"),
    )


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dummy vocabulary fitted on the training snapshot (smallest category of each column dropped)."""
    fitted = fit_prep(snapshot(spark, tables_dir), BASE_SPEC)
    rows = fitted.vocabulary_rows()
    return spark.createDataFrame(rows, "column_name string, category string, dummy string")


# ---------------------------------------------------------------- reference SQL


def prep_long_sql(rows_sql: str, fit_sql: str, spec: PrepSpec) -> str:
    """Reference SQL of a long prepared matrix: rows from ``rows_sql``, statistics from ``fit_sql``."""
    parts = []

    def num(feature: str, expr: str) -> None:
        parts.append(f"SELECT msno, is_churn, '{feature}' AS feature, CAST({expr} AS DOUBLE) AS value FROM r")

    for c in spec.zero_fill:
        num(c, f"COALESCE(CAST({c} AS DOUBLE), 0.0)")
    for c in spec.median_fill:
        num(c, f"COALESCE(CAST({c} AS DOUBLE), (SELECT quantile_cont({c}, 0.5) FROM t))")
    for c in spec.keep:
        num(c, c)
    for c in spec.max_plus_one_fill:
        num(c, f"COALESCE({c}, (SELECT MAX({c}) + 1 FROM t))")
    for n, src in spec.null_flags:
        num(n, f"CASE WHEN {src} IS NULL THEN 1 ELSE 0 END")
    for n, src in spec.zero_flags:
        num(n, f"CASE WHEN COALESCE({src}, 0) = 0 THEN 1 ELSE 0 END")
    vocab = []
    for c in spec.categorical:
        vocab.append(f"SELECT DISTINCT '{c}' AS col, CAST({c} AS VARCHAR) AS cat FROM t "
                     f"WHERE {c} IS NOT NULL AND {c} > (SELECT MIN({c}) FROM t)")
        parts.append(f"SELECT r.msno, r.is_churn, v.col || '_' || v.cat AS feature, "
                     f"CASE WHEN CAST(r.{c} AS VARCHAR) = v.cat THEN 1.0 ELSE 0.0 END AS value "
                     f"FROM r JOIN voc v ON v.col = '{c}'")
    union = "\nUNION ALL ".join(parts)
    return f"""WITH r AS ({rows_sql}),
t AS ({fit_sql}),
voc AS ({" UNION ALL ".join(vocab)})
{union}"""


_TRAIN = snapshot_sql("churn_labels", "2017-01-31")
_VALID = snapshot_sql("churn_labels_v2", "2017-02-28")

PREP_MATRIX_TRAIN_SQL = prep_long_sql(_TRAIN, _TRAIN, BASE_SPEC)
PREP_MATRIX_VALID_SQL = prep_long_sql(_VALID, _TRAIN, BASE_SPEC)

FEATURE_DRIFT_SQL = f"""WITH b AS (
  SELECT feature, value, 1 AS t, 0 AS v FROM ({PREP_MATRIX_TRAIN_SQL}) UNION ALL SELECT feature, value, 0, 1 FROM ({PREP_MATRIX_VALID_SQL})),
n AS (SELECT feature, SUM(t) AS n_train, SUM(v) AS n_valid, AVG(value) FILTER (WHERE t = 1) AS mean_train, AVG(value) FILTER (WHERE v = 1) AS mean_valid
      FROM b GROUP BY feature),
c AS (SELECT DISTINCT feature, SUM(t) OVER w AS ct, SUM(v) OVER w AS cv FROM b WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT feature, n_train, n_valid, mean_train, mean_valid, MAX(ABS(ct / n_train - cv / n_valid)) AS ks FROM c JOIN n USING (feature) GROUP BY ALL"""

_LOGS_TRAIN = f"""SELECT s.*, e.* EXCLUDE (msno) FROM ({_TRAIN}) s LEFT JOIN ({LOG_ENRICHED_SQL}) e USING (msno)"""
_TREND_TRAIN = f"""SELECT s.*, e.* EXCLUDE (msno) FROM ({_TRAIN}) s LEFT JOIN ({LOG_TREND_SQL}) e USING (msno)"""
_SIMPLE_TRAIN = f"""SELECT s.*, e.* EXCLUDE (msno) FROM ({_TRAIN}) s LEFT JOIN ({LOG_SIMPLE_SQL}) e USING (msno)"""

PREP_MATRIX_LOGS_SQL = prep_long_sql(_LOGS_TRAIN, _LOGS_TRAIN, LOGS_SPEC)
PREP_MATRIX_TREND_SQL = prep_long_sql(_TREND_TRAIN, _TREND_TRAIN, TREND_SPEC)
PREP_MATRIX_SIMPLE_LOGS_SQL = prep_long_sql(_SIMPLE_TRAIN, _SIMPLE_TRAIN, SIMPLE_LOGS_SPEC)

FIT_FILL_VALUES_SQL = f"""SELECT quantile_cont(NEW_REG_TO_LAST_TRANS_DAYS, 0.5) AS reg_median,
  CAST(MAX(LOG_RECENCY_DAYS) + 1 AS INT) AS recency_fill FROM ({_SIMPLE_TRAIN})"""

ONE_HOT_VOCABULARY_SQL = f"""WITH t AS ({_TRAIN})
{" UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS category, '{c}_' || CAST({c} AS VARCHAR) AS dummy "
    f"FROM t WHERE {c} IS NOT NULL AND {c} > (SELECT MIN({c}) FROM t)" for c in CATEGORICAL)}"""

SNAPSHOT_WITH_LOGS_SQL = _LOGS_TRAIN
SNAPSHOT_SIMPLE_LOGS_SQL = _SIMPLE_TRAIN
SNAPSHOT_WITH_TREND_SQL = f"""SELECT *, CAST(LOG_RECENCY_DAYS IS NULL AS INT) AS NEW_NO_LOG_TREND_HISTORY FROM ({_TREND_TRAIN})"""

