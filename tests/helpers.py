"""Shared helpers for the tests: building readings and comparing frames."""

from __future__ import annotations

import math

import duckdb

from gaitlab.schema import READING_SCHEMA


def readings(spark, rows):
    """Readings from (arrival_ms, x, y, z, user, device, gt) tuples (made up for the tests)."""
    def num(v):
        return None if v is None else float(v)

    full = [(i, t, None, num(x), num(y), num(z), u, d.split("_")[0], d, g)
            for i, (t, x, y, z, u, d, g) in enumerate(rows)]
    return spark.createDataFrame(full, READING_SCHEMA)


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def duck(data_dir, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def assert_same_rows(spark_df, duck_rows, columns, key=None):
    """Compare a Spark result with DuckDB rows as multisets (floats within 1e-9 relative)."""
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), (len(got), len(want))
    k = key or (lambda r: tuple("" if v is None else str(v) if not isinstance(v, float) else "" for v in r))
    ki = [i for i, c in enumerate(columns) if c in (key or [])] if isinstance(key, list) else None
    if ki is not None:
        sk = lambda r: tuple(str(r[i]) for i in ki)
    else:
        sk = lambda r: tuple(str(v) if not isinstance(v, float) else f"{v:.6g}" for v in r)
    got.sort(key=sk)
    want.sort(key=sk)
    for g, w in zip(got, want):
        assert close(list(g), list(w)), (g, w)
