"""Null- and zero-safe arithmetic.

Spark runs with ANSI mode on, where ``x / 0`` raises instead of returning
infinity; these helpers state the intended result explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(num, den) -> Column:
    """``num / den`` as DOUBLE where a non-zero numerator over 0 gives 0.0 and 0/0 gives NULL.

    This is the "replace infinities by zero, keep 0/0 missing" rule used for
    completion ratios and per-day rates.
    """
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return (
        F.when(d.isNull() | n.isNull(), F.lit(None).cast("double"))
        .when((d == 0) & (n != 0), F.lit(0.0))
        .when(d == 0, F.lit(None).cast("double"))
        .otherwise(n / d)
    )


def plus_one_ratio(num, den) -> Column:
    """Smoothed ratio ``num / (den + 1)``; NULL when ``den + 1`` is exactly 0."""
    n, d = _c(num).cast("double"), _c(den).cast("double") + F.lit(1.0)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(n / d)


def nonneg_or_null(x) -> Column:
    """Keep non-negative values, turn negatives into NULL."""
    c = _c(x)
    return F.when(c >= 0, c)
