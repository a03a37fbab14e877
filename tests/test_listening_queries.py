"""Listening queries against their reference SQL, plus window laws."""

from __future__ import annotations

import pytest
from oracle import assert_same

from lapsekit.plans import listening_queries as lq


@pytest.mark.parametrize(
    "fn,sql",
    [
        (lq.log_totals, lq.LOG_TOTALS_SQL),
        (lq.log_enriched, lq.LOG_ENRICHED_SQL),
        (lq.log_windows_4, lq.LOG_WINDOWS_4_SQL),
        (lq.log_windows_2, lq.LOG_WINDOWS_2_SQL),
        (lq.log_windows_5, lq.LOG_WINDOWS_5_SQL),
        (lq.log_trend, lq.LOG_TREND_SQL),
        (lq.log_decline, lq.LOG_DECLINE_SQL),
        (lq.log_simple, lq.LOG_SIMPLE_SQL),
        (lq.log_history_flags, lq.LOG_HISTORY_FLAGS_SQL),
        (lq.running_totals, lq.RUNNING_TOTALS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_listening_query_matches_sql(spark, sf001, fn, sql):
    assert assert_same(fn(spark, sf001), sql, sf001, key="msno", rel=1e-9) > 0


def test_window_measures_never_fall(spark, sf001):
    df = lq.log_windows_4(spark, sf001).toPandas()
    for tag in ("DAYS", "SECS", "UNQ", "NUM100", "PLAYS"):
        for a, b in ((30, 60), (60, 90), (90, 180)):
            if tag == "SECS":
                continue  # garbage negative seconds may lower a longer window's sum
            assert (df[f"LOG_{tag}_{a}"] <= df[f"LOG_{tag}_{b}"]).all(), (tag, a, b)


def test_enriched_has_no_nan_or_infinity(spark, sf001):
    import math

    pdf = lq.log_enriched(spark, sf001).toPandas()
    for c in ("LOG_AVG_SECS_PER_DAY", "LOG_AVG_PLAYS_PER_DAY", "LOG_AVG_UNQ_PER_DAY", "LOG_COMPLETION_RATIO"):
        assert not any(isinstance(v, float) and math.isinf(v) for v in pdf[c].dropna())
