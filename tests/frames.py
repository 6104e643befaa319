"""Row-multiset comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalize_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize_rows(con.execute(sql).fetchall())


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"rows got={len(got)} want={len(want)}; extra={extra}; missing={missing}"
