"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("passengers", "manifest_lines", "scoring_requests", "outcomes", "orders")


class Rows:
    """Column names and Python rows of a DuckDB result."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_frame(folder: str, sql: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Rows(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating, float)):
        f = float(v)
        return "NaN" if math.isnan(f) else round(f, 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(records) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in records]


def _key(row: tuple):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return False


def _local_to_utc(v):
    # PySpark returns timestamps as naive datetimes in the process's local time zone.
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def assert_same_rows(spark_df: DataFrame, expected: Rows, *, rel: float = 1e-9) -> None:
    """Same columns (in order) and the same rows as a multiset."""
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, expected.columns)
    a = sorted(_rows(tuple(_local_to_utc(x) for x in r) for r in spark_df.collect()), key=_key)
    b = sorted(_rows(expected.rows), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"row differs:\n got      {x}\n expected {y}"
