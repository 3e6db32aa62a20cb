"""Compare a Spark result with DuckDB SQL over the same parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

os.environ.setdefault("TZ", "UTC")

_EPOCH = dt.datetime(1970, 1, 1)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return v


def canonical(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(_sort_key(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(sql: str, folder: str, columns: list[str] | None = None) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{folder}/{f}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return rows


def diff(spark_df, sql: str, folder: str) -> str | None:
    """None when equal, else a short description of the difference."""
    cols = spark_df.columns
    left = canonical(spark_df.collect())
    right = canonical(duck_rows(sql, folder, cols))
    if len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right)):
        return None
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:3]
    only_r = [r for r in right if r not in ls][:3]
    return f"rows spark={len(left)} duck={len(right)}; only spark {only_l}; only duck {only_r}"


def strip_sql_comments(sql: str) -> str:
    return re.sub(r"--[^\n]*", "", sql)
