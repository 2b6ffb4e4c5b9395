"""Comparison helpers: run a SQL statement in DuckDB over the same tables and
compare it with a Spark result, row for row."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("loan_extract", "bureau_extract", "segment_label")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df) -> list[tuple]:
    if isinstance(df, pd.DataFrame):
        records = df.astype(object).where(pd.notna(df), None).itertuples(index=False, name=None)
        return [tuple(_norm(v) for v in r) for r in records]
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9,
                     check_names: bool = True):
    got = rows_of(spark_df)
    want = rows_of(expected)
    if check_names:
        assert list(spark_df.columns) == list(expected.columns), (spark_df.columns,
                                                                 list(expected.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"
