"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{places}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{places}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalized(rows, places: int = 12) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, con, sql: str, places: int = 12, show: int = 5) -> str:
    """'' when the row multisets match (floats to ``places`` significant digits)."""
    got = normalized(spark_rows(spark_df), places)
    want = normalized(con.execute(sql).fetchall(), places)
    if got == want:
        return ""
    extra = list((got - want).elements())[:show]
    missing = list((want - got).elements())[:show]
    return (
        f"rows spark={sum(got.values())} sql={sum(want.values())}; "
        f"only in spark: {extra}; only in sql: {missing}"
    )
