"""Helpers for comparing a Spark result with plain SQL run by DuckDB."""

from __future__ import annotations

import importlib
import math
import os
import pkgutil
from datetime import date, datetime
from decimal import Decimal

import duckdb

import orderlens.plans
import orderlens.streaming
from orderlens import schema


def duck_rows(root: str, sql: str, tables=None):
    """Rows and column names of `sql` over the Parquet tables of `root`."""
    con = duckdb.connect()
    for name in tables or [t.name for t in schema.ALL_TABLES]:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, (datetime, date)):
        return ("t", v.isoformat())
    if v is None:
        return ("n", None)
    return ("v", v)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, (int, Decimal)):
            out.append((1, f"{Decimal(v):040.10f}"))
        else:
            out.append((1, str(v)))
    return out


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_same_rows(actual, expected, ordered=False):
    """Multiset equality (or ordered equality) with float tolerance."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e)), f"{a} != {e}"


def find_job(name):
    for package in (orderlens.plans, orderlens.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            job = getattr(module, name, None)
            if callable(job):
                return job
    raise LookupError(name)
