"""Helpers that compare a Spark result with the DuckDB reference statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["dim_accounts", "dim_users", "fact_user_sessions", "fact_stage_attempts", "fact_session_clients", "fact_attempt_sessions"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, t + ".parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notnull(df[columns]), None)
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    import datetime as _dt

    def fix(v):
        if isinstance(v, _dt.datetime) and v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
            return v
        return v

    return sorted((tuple(fix(v) for v in r) for r in rows), key=_key)


def _eq(a, b) -> bool:
    import datetime as _dt

    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, _dt.datetime) and isinstance(b, _dt.date) and not isinstance(b, _dt.datetime):
        return a.date() == b
    if isinstance(b, _dt.datetime) and isinstance(a, _dt.date) and not isinstance(a, _dt.datetime):
        return b.date() == a
    return a == b


def diff(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, columns: list[str]) -> str | None:
    """None when equal as multisets of rows (doubles to 1e-9), else a short description."""
    missing = [c for c in columns if c not in ref_pdf.columns]
    if missing:
        return f"reference lacks columns {missing}"
    a = rows_of(spark_pdf, columns)
    b = rows_of(ref_pdf, columns)
    if len(a) != len(b):
        return f"row count {len(a)} != reference {len(b)}; first spark {a[:3]} ref {b[:3]}"
    for ra, rb in zip(a, b):
        if not all(_eq(x, y) for x, y in zip(ra, rb)):
            return f"row differs: spark {ra} ref {rb}"
    return None
