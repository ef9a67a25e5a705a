"""Compare a Spark DataFrame with a DuckDB query over the same Parquet extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(values) -> list:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def assert_same(df, sql: str, source_dir: str) -> None:
    """Same columns and the same multiset of rows (order-insensitive)."""
    rel = duck(source_dir).sql(sql)
    assert df.columns == rel.columns
    got, want = rows(df.collect()), rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
