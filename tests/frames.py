"""Comparing a Spark result with a reference result, order-insensitively,
with a relative tolerance on floating-point values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def register_tables(con: duckdb.DuckDBPyConnection, data_dir: str) -> None:
    from pathlib import Path

    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE OR REPLACE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    register_tables(con, data_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif v == "NaN":
            out.append((2, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, int):
            out.append((1, f"{v:020d}" if v >= 0 else f"-{-v:020d}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_rows_match(actual_cols, actual, expected_cols, expected, rel=1e-7, abs_tol=1e-9, key_cols=None):
    assert [c.lower() for c in actual_cols] == [c.lower() for c in expected_cols], (actual_cols, expected_cols)
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if key_cols:
        idx = [[c.lower() for c in actual_cols].index(k.lower()) for k in key_cols]
        keyf = lambda r: _sort_key([r[i] for i in idx])
    else:
        # sort on non-float columns first, so float noise cannot reorder rows
        idx = [i for i, v in enumerate(a[0] if a else []) if not isinstance(v, float) or v == "NaN"]
        keyf = lambda r: _sort_key([r[i] for i in idx] + list(r))
    a.sort(key=keyf)
    e.sort(key=keyf)
    bad = []
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
