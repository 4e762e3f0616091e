"""Compare a Spark result with a DuckDB reference query as multisets, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("txns", "accounts", "segment_dim", "scenarios", "income_shocks")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 3):+024.3f}"))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel=1e-7, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def mismatches(spark_rows: list[tuple], ref_rows: list[tuple], limit: int = 5) -> list[str]:
    if len(spark_rows) != len(ref_rows):
        return [f"row count {len(spark_rows)} != reference {len(ref_rows)}"]
    problems = []
    for a, b in zip(sorted(spark_rows, key=_sort_key), sorted(ref_rows, key=_sort_key)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != reference {b}")
            if len(problems) >= limit:
                break
    return problems


def compare(spark_df, root: str, sql: str) -> list[str]:
    ref = duckdb_result(root, sql)
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    return mismatches(got, _rows(ref, cols))
