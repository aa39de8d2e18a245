"""Comparison helpers: run a Spark job and its reference SQL and compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "bo_station_feed", "gt_station_feed", "hn_station_feed", "station_tracking_fact",
    "station_dimension_prev", "country_reference", "source_object_registry",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_result(df):
    return df.columns, normalize(df.collect())


def sql_result(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, normalize(rel.fetchall())


def assert_same(df, con, sql: str, label: str = "") -> None:
    cols_s, rows_s = spark_result(df)
    cols_d, rows_d = sql_result(con, sql)
    assert [c.lower() for c in cols_s] == [c.lower() for c in cols_d], (label, cols_s, cols_d)
    if rows_s != rows_d:
        only_s = list((rows_s - rows_d).elements())[:5]
        only_d = list((rows_d - rows_s).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(rows_s.values())} spark rows vs {sum(rows_d.values())} sql rows\n"
            f"only spark: {only_s}\nonly sql: {only_d}"
        )
