"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row, cols):
    out = []
    for c in cols:
        v = row[c]
        out.append((v is None, repr(v) if not isinstance(v, (int, float)) else v))
    return out


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9):
    cols, expected = duckdb_rows(root, sql)
    got = [{c: _norm(r[c]) for c in spark_df.columns} for r in spark_df.collect()]
    expected = [{c: _norm(r[c]) for c in cols} for r in expected]
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    keys = [c for c in cols]
    got.sort(key=lambda r: _sort_key(r, keys))
    expected.sort(key=lambda r: _sort_key(r, keys))
    for g, e in zip(got, expected):
        for c in cols:
            assert _close(g[c], e[c], rel, abs_), (c, g, e)
