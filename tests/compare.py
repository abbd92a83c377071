"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}") if isinstance(x, float) else (1, str(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the two results; an empty list means they match."""
    s_cols = spark_df.columns
    rel_ = con.sql(sql)
    d_cols = list(rel_.columns)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    s_rows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    d_rows = sorted((tuple(_norm(v) for v in r) for r in rel_.fetchall()), key=_key)
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} duckdb={len(d_rows)}")
    for a, b in zip(s_rows, d_rows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"first differing row:\n spark ={a}\n duckdb={b}")
            break
    return problems
