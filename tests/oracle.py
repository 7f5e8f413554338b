"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

SHOP_TABLES = ("users", "products", "interactions", "event_context", "user_context", "reviews",
               "raw_interactions", "signups", "sale_interactions")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray):
        return [_norm_value(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return sorted((_norm_value(a), _norm_value(b)) for a, b in v)
        return [_norm_value(x) for x in v]
    if isinstance(v, dict):
        return sorted((k, _norm_value(x)) for k, x in v.items())
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype(np.int64).item()
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        return _norm_value(ts)
    if hasattr(v, "as_tuple") and hasattr(v, "quantize"):  # Decimal
        return float(v)
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if not isinstance(v, (int, float)) else (1, v) for v in row)


def assert_same(spark_df, sql: str, data_dir: str, keys=None, tol: float = 1e-6):
    """Same multiset of rows, floats within ``tol`` (relative or absolute)."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = duck(data_dir).sql(sql).df()
    assert list(want.columns) == columns, (list(want.columns), columns)
    g = rows(got, columns)
    w = rows(want, columns)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if keys:
        idx = [columns.index(k) for k in keys]
        g.sort(key=lambda r: _key([r[i] for i in idx]))
        w.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        g.sort(key=_key)
        w.sort(key=_key)
    for a, b in zip(g, w):
        for col, x, y in zip(columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (col, a, b)
                assert abs(x - y) <= tol * max(1.0, abs(y)), (col, a, b)
            else:
                assert x == y, (col, a, b)
