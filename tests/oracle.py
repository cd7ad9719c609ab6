"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
import datetime as dt

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row, keys):
    return tuple((v is None, str(v)) for v in (row[k] for k in keys))


def assert_matches(df, root: str, sql: str, keys: list[str], rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    """Same columns, same row count and equal values (doubles within tolerance) matched on ``keys``."""
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, duck = duckdb_rows(root, sql)
    assert cols == df.columns, (cols, df.columns)
    duck_rows = [tuple(_norm(v) for v in r) for r in duck]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    idx = [cols.index(k) for k in keys]
    a = sorted(spark_rows, key=lambda r: _sort_key(r, idx))
    b = sorted(duck_rows, key=lambda r: _sort_key(r, idx))
    for x, y in zip(a, b):
        assert _close(x, y, rel, abs_tol), (x, y)
