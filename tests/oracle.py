"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("ratings", "movies", "plays", "uploads", "song_ids", "rating_text", "catalog_text")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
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
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, str) and pd.isna(x)) else x) if not isinstance(x, (list, tuple)) else x for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, x if x is not None else 0) if not isinstance(x, str) else (False, x) for x in r))


def compare(spark_df, sql: str, data_dir: str, tol: float = 1e-6) -> tuple[int, int]:
    expected = duck(data_dir).sql(sql).df()
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (ra, rb)
            else:
                assert x == y, (ra, rb)
    return len(a), len(b)
