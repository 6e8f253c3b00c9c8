"""Comparing a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LANDED = ("stock_daily", "valuation", "index_constituents", "index_daily", "fetch_log")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _text(v) -> str | None:
    """Dates and timestamps as one text form; other values as str."""
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    return str(v)


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col) or col.dtype == object:
            out[c] = col.astype(object).map(_text)
        elif pd.api.types.is_bool_dtype(col):
            out[c] = col.astype(object)
        else:
            out[c] = pd.to_numeric(col, errors="coerce").astype(float)
    return out


def compare(result: DataFrame, folder: str, sql: str, rtol: float = 1e-9, atol: float = 1e-9) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows; else a description."""
    got = _normal(result.toPandas())
    want = _normal(duckdb_frame(folder, sql))
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    text = [c for c in got.columns if got[c].dtype == object]
    nums = [c for c in got.columns if c not in text]
    # order by text keys, then by rounded numbers, so tiny float noise cannot reorder rows
    def order(f):
        k = f.copy()
        for c in nums:
            k[c] = k[c].round(6)
        return f.loc[k.sort_values(list(got.columns), na_position="first").index].reset_index(drop=True)
    g, w = order(got), order(want)
    for c in text:
        bad = ~((g[c] == w[c]) | (g[c].isna() & w[c].isna()))
        if bad.any():
            i = int(np.flatnonzero(bad.to_numpy())[0])
            return f"column {c} differs at row {i}: {g.iloc[i].to_dict()} vs {w.iloc[i].to_dict()}"
    for c in nums:
        a, b = g[c].to_numpy(), w[c].to_numpy()
        ok = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
        if not ok.all():
            i = int(np.flatnonzero(~ok)[0])
            return f"column {c} differs at row {i}: {g.iloc[i].to_dict()} vs {w.iloc[i].to_dict()}"
    return None
