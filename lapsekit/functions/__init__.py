"""Column expressions shared by the operators (no Python UDFs)."""

from lapsekit.functions.dates import (
    date_literal,
    day_gap,
    parse_yyyymmdd,
    yyyymmdd_int,
)
from lapsekit.functions.numeric import nonneg_or_null, plus_one_ratio, safe_ratio
from lapsekit.functions.members import age_band, clean_age

__all__ = [
    "age_band",
    "clean_age",
    "date_literal",
    "day_gap",
    "nonneg_or_null",
    "parse_yyyymmdd",
    "plus_one_ratio",
    "safe_ratio",
    "yyyymmdd_int",
]
