"""Helpers for comparing a job's DataFrame with DuckDB SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "pollwise" / "plans" / "sql"
TABLES = ("session_polls", "statement_polls", "progress_polls", "log_pages", "listing_pages", "id_requests", "orders")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def expected_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        delta = v - dt.datetime(1970, 1, 1)
        return ("ts", (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def canon_rows(rows) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_canon(x) for x in r)] += 1
    return out


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the job and the SQL give the same columns and the same multiset of rows."""
    cols, rows = duck_rows(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: {spark_df.columns} vs {cols}"
    a, b = canon_rows(spark_rows(spark_df)), canon_rows(rows)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    return (f"rows differ: job {sum(a.values())}, sql {sum(b.values())}; "
            f"only job {list(only_a.items())[:limit]}; only sql {list(only_b.items())[:limit]}")
