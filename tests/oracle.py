"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat().replace("T", " ") if hasattr(v, "hour") else v.isoformat()
    return v


def _rows(values) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in values]
    rows = [tuple(x.isoformat().replace("T", " ") if hasattr(x, "hour") else x for x in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> None:
    """Same columns, same number of rows and equal rows (order ignored)."""
    expected = con.sql(sql)
    assert list(result.columns) == list(expected.columns), (result.columns, expected.columns)
    got = _rows(result.collect())
    want = _rows(expected.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)
