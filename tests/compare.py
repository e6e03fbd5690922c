"""Compare a Spark result with the DuckDB reading of its reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from kedai.catalog import LANDED_TABLES


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in LANDED_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (decimal.Decimal,)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, root: str, sql: str, key_cols=None):
    cols, expected = duck_rows(root, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    idx = [cols.index(k) for k in key_cols] if key_cols else range(len(cols))

    def sort_key(r):
        return _key([r[i] for i in idx]) + _key(r)

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"\nspark:  {g}\nduckdb: {e}\ncols: {cols}"
