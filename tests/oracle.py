"""Run a reference SQL statement on DuckDB and compare its rows with a Spark DataFrame."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

from tunefold.sources.tables import SCHEMAS


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, root: str, sql: str) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duckdb_rows(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    a, b = normalised(spark_rows), normalised(duck)
    assert len(a) == len(b), (len(a), len(b), a[:5], b[:5])
    for x, y in zip(a, b):
        assert x == y, (x, y)
