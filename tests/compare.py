"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("grid_areas", "supply_hourly", "forecast_log", "landed_files",
          "index_pages", "holidays", "factor_docs", "events")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each stored table as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return {_norm(k): _norm(x) for k, x in zip(v["key"], v["value"])}
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 4):.4f}")
    if isinstance(v, int):
        return (1, f"{v:020d}")
    return (1, repr(v))


def _close(a, b, tol) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[dict]:
    return [_norm(r.asDict(recursive=True)) for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, [_norm(v) for v in row])) for row in cur.fetchall()]


def assert_same_rows(left: list[dict], right: list[dict], columns=None, tol=1e-6, ordered=False):
    """Rows equal as multisets (or in order), floats within ``tol``."""
    if columns is None:
        columns = list(left[0].keys()) if left else (list(right[0].keys()) if right else [])
    lt = [tuple(r.get(c) for c in columns) for r in left]
    rt = [tuple(r.get(c) for c in columns) for r in right]
    assert len(lt) == len(rt), f"row counts differ: {len(lt)} vs {len(rt)}"
    if not ordered:
        lt = sorted(lt, key=lambda r: [_sort_key(x) for x in r])
        rt = sorted(rt, key=lambda r: [_sort_key(x) for x in r])
    for a, b in zip(lt, rt):
        assert _close(list(a), list(b), tol), f"row differs:\n  {a}\n  {b}"
