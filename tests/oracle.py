"""Compare a Spark result with reference SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["shipment_landings", "carrier_landings", "warehouse_landings"]


def duck(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return str(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return str(pd.Timestamp(v))
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in df[columns].itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, sql: str, source_dir: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the DuckDB query give the same rows; return the count."""
    got_pd = spark_df.toPandas()
    want_pd = duck(sql, source_dir)
    columns = list(got_pd.columns)
    assert list(want_pd.columns) == columns, (list(want_pd.columns), columns)
    got, want = rows_of(got_pd, columns), rows_of(want_pd, columns)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
