"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("country_seed", "indicator_seed", "observations", "obs_pages", "doc_pages", "doc_texts", "doc_chunks",
          "vectors", "vector_batch", "api_requests", "questions", "reply_tokens")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").isoformat() if v.tzinfo else v.tz_localize("UTC").isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).tz_localize("UTC").isoformat() if getattr(v, "tzinfo", None) is None else \
            pd.Timestamp(v).tz_convert("UTC").isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: repr(t))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    cols = spark_df.columns
    got = spark_df.toPandas()
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    a, b = rows(got, cols), rows(duck_df, cols)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]
