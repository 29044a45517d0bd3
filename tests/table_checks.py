"""The test tables, in DuckDB too, and order-insensitive comparison of results."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def _value(v):
    if v is None or v is pd.NA or v is np.ma.masked:
        return None
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return str(v.as_unit("us"))
    if hasattr(v, "item") and not isinstance(v, (str, bytes, np.ndarray)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in list(v))
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    return v


def rows(df: pd.DataFrame, columns=None):
    df = df[list(columns)] if columns is not None else df
    out = []
    for rec in df.astype(object).itertuples(index=False):
        out.append(tuple(repr(_value(x)) for x in rec))
    return sorted(out)


def assert_same(spark_df, duck_df):
    left = spark_df.toPandas()
    cols = list(left.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"columns missing from reference: {missing}"
    duck_df = duck_df.copy()
    for c in cols:
        sample = left[c].dropna()
        if len(sample) and isinstance(sample.iloc[0], dt.date) and not isinstance(sample.iloc[0], dt.datetime):
            duck_df[c] = pd.to_datetime(duck_df[c]).dt.date
    a, b = rows(left, cols), rows(duck_df, cols)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} in reference"
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"only in result: {list(sa - sb)[:3]}; only in reference: {list(sb - sa)[:3]}")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con
