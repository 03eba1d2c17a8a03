"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["application_train", "application_test", "credit_card_balance",
          "score_requests", "prediction_log", "tree_nodes"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        t = pd.Timestamp(v)
        t = t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t
        return t.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of(frame: pd.DataFrame, columns, places: int) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in row) for row in frame[list(columns)].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, places: int = 6):
    got = spark_df.toPandas()
    want = duckdb_frame(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = rows_of(got, got.columns, places)
    w = rows_of(want, want.columns, places)
    assert len(g) == len(w), (len(g), len(w))
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, diffs[:5]
