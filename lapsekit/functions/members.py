"""Member-record clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Reference year used to turn a typed birth year into an age.
AGE_REFERENCE_YEAR = 2017
#: Plausible age range; anything outside becomes NULL.
AGE_MIN, AGE_MAX = 10, 100
#: Age band upper bounds (exclusive) and labels: young < 25 <= adult < 40 <= middle_age < 60 <= senior.
AGE_BANDS = ((25, "young"), (40, "adult"), (60, "middle_age"))
AGE_BAND_TOP = "senior"


def clean_age(bd, ref_year: int = AGE_REFERENCE_YEAR) -> Column:
    """Birth years ``1900..ref_year`` become ``ref_year - bd``; then ages outside 10..100 become NULL.

    The order matters: 2010 -> 7 -> NULL, 1916 -> 101 -> NULL, 1917 -> 100.
    """
    b = F.col(bd) if isinstance(bd, str) else bd
    age = F.when((b >= 1900) & (b <= ref_year), F.lit(ref_year) - b).otherwise(b)
    return F.when((age >= AGE_MIN) & (age <= AGE_MAX), age).cast("int")


def age_band(age) -> Column:
    """Label an age as young / adult / middle_age / senior; NULL stays NULL."""
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for upper, label in AGE_BANDS:
        expr = expr.when(a < upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_TOP))
