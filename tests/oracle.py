"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from starlens.sources.schemas import OTHER_SCHEMAS, STAR_TABLES


def duckdb_rows(tables_dir: str, sql: str, extra_tables=()):
    con = duckdb.connect()
    for name in (*STAR_TABLES, *OTHER_SCHEMAS, *extra_tables):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, ordered=False):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if ordered:
        for i, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y), f"row {i}: {x} != {y}"
    else:
        for x, y in zip(canonical(a), canonical(e)):
            assert _close(x, y), f"{x} != {y}"


def _close(x, y):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif u != v:
            return False
    return True
