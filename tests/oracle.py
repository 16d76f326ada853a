"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _text(x):
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return None
    if isinstance(x, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(x).isoformat()
    return str(x)


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            v = s.astype(float)
            out[c] = [None if pd.isna(x) else float(np.round(x, digits)) for x in v]
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = [None if pd.isna(x) else pd.Timestamp(x).isoformat() for x in s]
        else:
            out[c] = [_text(x) for x in s]
    out = out.astype(object).where(pd.notna(out), None)
    return out.sort_values(list(out.columns), key=lambda col: col.map(lambda x: (x is None, str(x) if not isinstance(x, float) else f"{x:030.10f}"))).reset_index(drop=True)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _normalise(got, digits), _normalise(want, digits)
    diff = [(i, a, b) for i, (a, b) in enumerate(zip(g.itertuples(index=False), w.itertuples(index=False))) if tuple(a) != tuple(b)]
    assert not diff, (len(diff), str(diff[:2])[:1500])
