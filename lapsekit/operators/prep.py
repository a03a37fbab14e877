"""Leakage-safe matrix preparation: fit statistics on the training snapshot, apply anywhere.

``fit_prep(train, spec)`` runs one small aggregation over the training
snapshot (exact medians, max+1 fill values) and one distinct-category query
whose size is checked before it reaches the driver; the result is a tiny
:class:`FittedPrep`.  ``FittedPrep.transform(df)`` is then a single static
projection (fills as ``coalesce`` with literals, dummies as ``CASE WHEN``),
so preparing the validation snapshot never looks at validation statistics
and costs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Payment features and rates filled with 0 when missing.
PAYMENT_ZERO_FILL = (
    "PAYMENT_METHOD_ID_NUNIQUE", "PAYMENT_PLAN_DAYS_MEAN", "PAYMENT_PLAN_DAYS_LAST",
    "PLAN_LIST_PRICE_MEAN", "PLAN_LIST_PRICE_LAST", "ACTUAL_AMOUNT_PAID_MEAN", "ACTUAL_AMOUNT_PAID_LAST",
    "IS_AUTO_RENEW_MEAN", "IS_AUTO_RENEW_LAST", "IS_CANCEL_SUM", "IS_CANCEL_MEAN", "IS_CANCEL_LAST",
    "NEW_PRICE_DIFF_LAST", "NEW_PRICE_DIFF_MEAN", "NEW_IS_DISCOUNT_USER", "NEW_CANCEL_RATE", "NEW_AUTO_RENEW_RATE",
)
#: Day gaps filled with 0.
GAP_ZERO_FILL = ("NEW_MEMBERSHIP_DURATION_DAYS", "NEW_LAST_TRANS_TO_EXPIRE_DAYS")
#: Day gap filled with the exact training median.
GAP_MEDIAN_FILL = ("NEW_REG_TO_LAST_TRANS_DAYS",)
#: Missing-value flags used as they are.
BASE_FLAGS = ("NEW_NO_TRANSACTION", "NEW_NO_MEMBER_INFO", "NEW_GENDER_MISSING")
#: Categorical columns turned into dummies (first category dropped).
CATEGORICAL = ("PAYMENT_METHOD_ID_LAST", "gender", "registered_via", "city")

#: Columns that identify a row and carry its label.
ID_COLUMNS = ("msno", "is_churn")


@dataclass(frozen=True)
class PrepSpec:
    """Which columns become features and how their missing values are filled.

    ``zero_flags`` are ``(name, source)`` pairs: ``name`` is 1 when ``source``
    is 0 after filling.  ``null_flags`` are ``(name, source)`` pairs: ``name``
    is 1 when ``source`` is NULL before filling.  A column listed twice is an
    error.
    """

    zero_fill: tuple[str, ...] = PAYMENT_ZERO_FILL + GAP_ZERO_FILL
    median_fill: tuple[str, ...] = GAP_MEDIAN_FILL
    keep: tuple[str, ...] = BASE_FLAGS
    max_plus_one_fill: tuple[str, ...] = ()
    zero_flags: tuple[tuple[str, str], ...] = ()
    null_flags: tuple[tuple[str, str], ...] = ()
    categorical: tuple[str, ...] = CATEGORICAL

    def __post_init__(self):
        listed = Counter([*self.zero_fill, *self.median_fill, *self.keep, *self.max_plus_one_fill, *self.categorical])
        twice = [c for c, n in listed.items() if n > 1]
        if twice:
            raise ValueError(f"columns with more than one role: {', '.join(twice)}")

    def extend(self, zero_fill=(), keep=(), max_plus_one_fill=(), zero_flags=(), null_flags=()) -> "PrepSpec":
        return PrepSpec(
            zero_fill=self.zero_fill + tuple(zero_fill),
            median_fill=self.median_fill,
            keep=self.keep + tuple(keep),
            max_plus_one_fill=self.max_plus_one_fill + tuple(max_plus_one_fill),
            zero_flags=self.zero_flags + tuple(zero_flags),
            null_flags=self.null_flags + tuple(null_flags),
            categorical=self.categorical,
        )

    def numeric_features(self) -> list[str]:
        return (list(self.zero_fill) + list(self.median_fill) + list(self.keep) + list(self.max_plus_one_fill)
                + [n for n, _ in self.null_flags] + [n for n, _ in self.zero_flags])


#: The base spec: payment features, day gaps, flags and four one-hot columns.
BASE_SPEC = PrepSpec()


@dataclass
class FittedPrep:
    """Statistics fitted on a training table and the static projection they define."""

    spec: PrepSpec
    medians: dict[str, float | None]
    max_plus_one: dict[str, int | None]
    vocabulary: dict[str, list[str]] = field(default_factory=dict)
    column_types: dict[str, str] = field(default_factory=dict)

    def dummies(self) -> list[tuple[str, str, str]]:
        """``(column, category text, dummy name)`` for every fitted category."""
        return [(c, v, f"{c}_{v}") for c in self.spec.categorical for v in self.vocabulary.get(c, [])]

    def features(self) -> list[str]:
        return self.spec.numeric_features() + [d for _, _, d in self.dummies()]

    def _dummy(self, col: str, value: str) -> Column:
        typ = self.column_types.get(col, "string")
        lit = F.lit(value) if typ == "string" else F.lit(value).cast(typ)
        return F.when(F.col(col) == lit, F.lit(1.0)).otherwise(F.lit(0.0))

    def transform(self, df: DataFrame) -> DataFrame:
        """Wide matrix: ``msno``, ``is_churn`` and every feature as DOUBLE, in :meth:`features` order."""
        s = self.spec
        out: dict[str, Column] = {}
        for c in s.zero_fill:
            out[c] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        for c in s.median_fill:
            m = self.medians.get(c)
            out[c] = F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
        for c in s.keep:
            out[c] = F.col(c).cast("double")
        for c in s.max_plus_one_fill:
            m = self.max_plus_one.get(c)
            out[c] = F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
        for name, src in s.null_flags:
            out[name] = F.col(src).isNull().cast("double")
        for name, src in s.zero_flags:
            out[name] = (F.coalesce(F.col(src).cast("double"), F.lit(0.0)) == 0).cast("double")
        for col, value, name in self.dummies():
            out[name] = self._dummy(col, value)
        ids = [c for c in ID_COLUMNS if c in df.columns]
        return df.select(*ids, *[out[f].alias(f) for f in self.features()])

    def fill_values(self) -> dict[str, float | int | None]:
        return {**self.medians, **self.max_plus_one}

    def vocabulary_rows(self) -> list[tuple[str, str, str]]:
        return self.dummies()


def _value_text(col: str, typ: T.DataType) -> Column:
    if isinstance(typ, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.col(col).cast("string")
    if isinstance(typ, (T.FloatType, T.DoubleType)):
        c = F.col(col)
        return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    return F.col(col).cast("string")


def fit_prep(train: DataFrame, spec: PrepSpec = BASE_SPEC, max_categories: int = 10_000) -> FittedPrep:
    """Fit fill values and the one-hot vocabulary on ``train`` only.

    Medians are exact (interpolated) ``percentile(x, 0.5)``; the median
    columns are integer day gaps, so the aggregation buffer (one count per
    distinct value) is bounded by the number of days in the date range, not
    by the row count.  Max+1 fills are the training maximum plus one.  Categories are the distinct non-null
    values of each categorical column, ordered numerically for numbers and by
    bytes for text; the smallest is dropped.  More than ``max_categories``
    categories in total is an error rather than a silent truncation.
    """
    aggs = [F.percentile(F.col(c).cast("double"), 0.5).alias(f"m::{c}") for c in spec.median_fill]
    aggs += [(F.max(F.col(c)) + 1).alias(f"x::{c}") for c in spec.max_plus_one_fill]
    stats = train.agg(*aggs).first().asDict() if aggs else {}
    medians = {c: stats.get(f"m::{c}") for c in spec.median_fill}
    max_plus_one = {c: stats.get(f"x::{c}") for c in spec.max_plus_one_fill}

    types = {f.name: f.dataType for f in train.schema.fields}
    vocabulary: dict[str, list[str]] = {}
    column_types: dict[str, str] = {}
    if spec.categorical:
        parts = []
        for i, c in enumerate(spec.categorical):
            typ = types[c]
            column_types[c] = typ.simpleString()
            numeric = isinstance(typ, T.NumericType)
            parts.append(train.where(F.col(c).isNotNull()).select(
                F.lit(i).alias("pos"),
                _value_text(c, typ).alias("category"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num_key"),
                (F.lit(None).cast("binary") if numeric else F.col(c).cast("binary")).alias("text_key"),
            ))
        cats = parts[0]
        for p in parts[1:]:
            cats = cats.unionByName(p)
        rows = cats.distinct().limit(max_categories + 1).collect()
        if len(rows) > max_categories:
            raise ValueError(f"more than {max_categories} categories in {spec.categorical}")
        by_col: dict[int, list] = {}
        for r in rows:
            by_col.setdefault(r["pos"], []).append(r)
        for i, c in enumerate(spec.categorical):
            vals = by_col.get(i, [])
            vals.sort(key=lambda r: (r["num_key"], r["category"]) if r["num_key"] is not None else (0, bytes(r["text_key"])))
            vocabulary[c] = [r["category"] for r in vals[1:]]
    return FittedPrep(spec, medians, max_plus_one, vocabulary, column_types)


def to_long(wide: DataFrame, features: list[str]) -> DataFrame:
    """One row per (user, feature): ``msno``, ``is_churn``, ``feature``, ``value``."""
    return wide.unpivot(list(ID_COLUMNS), features, "feature", "value")
