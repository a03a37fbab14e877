"""Profiling and audit queries against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same

from lapsekit.operators import profiling
from lapsekit.operators.profiling import column_role_check
from lapsekit.plans import profile_queries as prq


@pytest.mark.parametrize(
    "fn,sql,key",
    [
        (prq.key_uniqueness, prq.KEY_UNIQUENESS_SQL, "table_name"),
        (prq.total_nulls, prq.TOTAL_NULLS_SQL, "table_name"),
        (prq.missing_values, prq.MISSING_VALUES_SQL, "column_name"),
        (prq.cat_summary, prq.CAT_SUMMARY_SQL, None),
        (prq.num_summary, prq.NUM_SUMMARY_SQL, ["table_name", "column_name"]),
        (prq.column_roles, prq.COLUMN_ROLES_SQL, "column_name"),
        (prq.column_role_check, prq.COLUMN_ROLE_CHECK_SQL, "column_name"),
        (prq.table_profile, prq.TABLE_PROFILE_SQL, ["table_name", "column_name"]),
        (prq.date_ranges, prq.DATE_RANGES_SQL, ["table_name", "column_name"]),
        (prq.negative_gap_counts, prq.NEGATIVE_GAP_COUNTS_SQL, "gap"),
        (prq.churn_rate_by_missing, prq.CHURN_RATE_BY_MISSING_SQL, "age_missing"),
        (prq.age_edges, prq.AGE_EDGES_SQL, ["edge", "bd"]),
        (prq.top_users_by_tx, prq.TOP_USERS_BY_TX_SQL, "msno"),
        (prq.leakage_audit, prq.LEAKAGE_AUDIT_SQL, "feature"),
        (prq.key_union, prq.KEY_UNION_SQL, "msno"),
        (prq.null_pattern_check, prq.NULL_PATTERN_CHECK_SQL, ["flag", "checked_column"]),
    ],
    ids=lambda x: getattr(x, "__name__", None) if callable(x) else None,
)
def test_profile_query_matches_sql(spark, sf001, fn, sql, key):
    assert assert_same(fn(spark, sf001), sql, sf001, key=key, rel=1e-9) > 0


def test_roles_listed_twice_nowhere_or_without_column(spark):
    table = spark.createDataFrame([("u", i, float(i)) for i in range(12)], "key string, n int, size double")
    found = {r[0]: tuple(r)[1:] for r in column_role_check(table, {"drop": ["key"], "numeric": ["n", "N"], "categorical": ["n", "lost", "lost"]}).collect()}
    assert found == {
        "key": (1, "ok", "categorical"), "n": (2, "overlap", "numeric"), "size": (0, "unlisted", "numeric"), "N": (1, "missing", None), "lost": (2, "overlap", None)}


def test_key_audit_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(profiling, "ROWS_A_PART", 100)
    rows = spark.range(1000).selectExpr("string(id % 400) AS msno", "IF(id % 2 = 0, 0.0D, -0.0D) AS x", "id % 400 AS n")
    assert profiling._spread(rows).rdd.getNumPartitions() == 12
    assert tuple(profiling.key_audit({"t": rows}).first()) == ("t", 1000, 400, 0, 600, 600, False)


def test_null_patterns_hold(spark, sf001):
    assert all(r.holds for r in prq.null_pattern_check(spark, sf001).collect())
