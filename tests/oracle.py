"""Compare a Spark result with a DuckDB SQL statement of it over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import Row

RAW_TABLES = ["coord_trips", "green_trips", "yellow_trips", "rideshare_trips",
              "taxi_zones", "centroid_sets"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return str(a) == str(b)


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in tuple(r)) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False):
    cols = df.columns
    got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for name, a, b in zip(cols, g, w):
            assert _close(a, b, rel, abs_tol), f"{name}: {str(a)[:300]} != {str(b)[:300]} in {str(g)[:300]}"


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(spark_rows(df), columns=df.columns)
