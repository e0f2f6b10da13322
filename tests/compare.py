"""Compare a Spark result with a DuckDB result as multisets of rows.

Floats are compared with a relative tolerance: engines may add or divide in
a different order and differ in the last bits.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame

REL_TOL = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "NaN" if math.isnan(v) else float(f"{v:.5g}")))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    return a == b


def assert_same_rows(df: DataFrame, con, sql: str) -> None:
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, duckdb {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"spark row {g} != duckdb row {w}"
