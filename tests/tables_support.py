"""Table folders, and comparison of query results with plain SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

TABLES = ("wiki_pages", "revision_history", "dump_index", "title_searches", "range_requests")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    return path


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized_rows(tuple(r) for r in df.collect())


def sql_rows(base: str, sql: str) -> list[tuple]:
    return normalized_rows(duck(base).execute(sql).fetchall())


def assert_same(df, base: str, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(base, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
