"""Compare a Spark result with reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from lapsekit.sources.tables import SOURCE_TABLES


def run_sql(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _equal(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, key=None, ignore=(), rel=1e-9) -> int:
    """Assert the Spark DataFrame and the SQL result hold the same rows; returns the row count."""
    got = spark_df.toPandas()
    exp = run_sql(sql, tables_dir)
    cols = [c for c in got.columns if c not in ignore]
    missing = [c for c in cols if c not in exp.columns]
    assert not missing, f"columns missing from SQL result: {missing}"
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if key:
        keys = [key] if isinstance(key, str) else list(key)
        got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
        exp = exp.sort_values(keys, kind="mergesort").reset_index(drop=True)
    else:
        def _key(v):
            v = _norm(v)
            if isinstance(v, float) and v == int(v):
                v = int(v)
            return str(v)

        def srt(df):
            k = df[cols].apply(lambda r: "|".join(_key(x) for x in r), axis=1)
            return df.assign(_k=k).sort_values("_k").reset_index(drop=True)
        got, exp = srt(got[cols]), srt(exp[cols])
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            if not _equal(a, b, rel=rel):
                bad.append((c, i, a, b))
                break
    assert not bad, f"mismatches (column, row, spark, sql): {bad[:10]}"
    return len(got)
