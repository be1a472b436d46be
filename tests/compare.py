"""Helpers that compare Spark results with DuckDB statements and with each other."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(folder: str, sql: str, extra_views: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(left, right, ordered: bool = False):
    a, b = normalise(left), normalise(right)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff_rows(left, right, limit: int = 5):
    a, b = set(normalise(left)), set(normalise(right))
    return {"only_left": sorted(a - b, key=_key)[:limit], "only_right": sorted(b - a, key=_key)[:limit],
            "n_left": len(left), "n_right": len(right)}
