"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb
import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v) + 0.0
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


_FLOAT = "<float>"


def _split(row):
    """(non-float part, float part) of a normalised row."""
    key = tuple(_FLOAT if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def _close(a: tuple, b: tuple, rel: float, abs_: float) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_) for x, y in zip(a, b))


def diff_rows(left, right, rel: float = 1e-9, abs_: float = 1e-9):
    """Rows of ``left`` and of ``right`` that have no partner in the other (floats within tolerance)."""
    groups_l, groups_r = defaultdict(list), defaultdict(list)
    for r in left:
        k, f = _split(tuple(_norm(v) for v in r))
        groups_l[k].append(f)
    for r in right:
        k, f = _split(tuple(_norm(v) for v in r))
        groups_r[k].append(f)
    only_l, only_r = [], []
    for k in set(groups_l) | set(groups_r):
        a, b = sorted(groups_l.get(k, [])), sorted(groups_r.get(k, []))
        rest = list(b)
        for f in a:
            hit = next((i for i, g in enumerate(rest) if _close(f, g, rel, abs_)), None)
            if hit is None:
                only_l.append((k, f))
            else:
                rest.pop(hit)
        only_r.extend((k, g) for g in rest)
    return only_l, only_r


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(sdf, con, sql: str, rel: float = 1e-9) -> int:
    """Assert equal column names and equal row multisets (floats within a relative tolerance)."""
    cols, drows = duck_rows(con, sql)
    assert list(sdf.columns) == cols, (sdf.columns, cols)
    srows = spark_rows(sdf)
    only_s, only_d = diff_rows(srows, drows, rel)
    if only_s or only_d:
        raise AssertionError(f"{len(srows)} spark rows vs {len(drows)} duckdb rows\n"
                             f"only in spark: {only_s[:5]}\nonly in duckdb: {only_d[:5]}")
    return len(srows)
