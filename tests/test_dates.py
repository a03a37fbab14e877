"""The integer ``yyyyMMdd`` parser against Python's calendar, valid and invalid values."""

from __future__ import annotations

import datetime as dt

from lapsekit.functions.dates import parse_yyyymmdd


def _expected(v):
    if v is None or not 10000101 <= v <= 99991231:
        return None
    try:
        return dt.date(v // 10000, (v // 100) % 100, v % 100)
    except ValueError:
        return None


def test_parse_yyyymmdd_matches_calendar(spark):
    # made-up day numbers: real days, impossible days, wrong digit counts, NULL
    values = [20170131, 20170229, 20160229, 20000229, 19000229, 19700101, 20171301, 20170100, 20170132,
              20170431, 20170430, 2017013, 201701311, 10000101, 99991231, 9991231, 0, 1, -20170131, None]
    values += [20170000 + m * 100 + d for m in range(0, 14) for d in (0, 1, 28, 29, 30, 31, 32)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: r.d for r in df.select("v", parse_yyyymmdd("v").alias("d")).collect()}
    for v in values:
        assert got[v] == _expected(v), v
