"""Comparing a Spark result with rows from DuckDB or from a brute-force computation."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, time

import duckdb
import pandas as pd

from quotestream.sources.tables import table_path


def duck_rows(tables_dir: str, sql: str, tables=("quote_ticks", "feed_lines", "symbols")) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con.sql(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if type(value) is date:  # DuckDB hands dates over as timestamps at midnight
        return datetime.combine(value, time())
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _rows(frame: pd.DataFrame, columns) -> list[tuple]:
    frame = frame[list(columns)].astype(object).where(frame[list(columns)].notna(), None)
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns, rel=1e-9) -> None:
    """Both frames hold the same multiset of rows, doubles equal within ``rel``."""
    got = sorted(_rows(actual, columns), key=repr)
    want = sorted(_rows(expected, columns), key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    exact = [c for c in columns if not any(isinstance(_norm(v), float) for v in expected[c].head(50))]
    if len(exact) == len(columns):
        assert Counter(got) == Counter(want)
        return
    idx = [list(columns).index(c) for c in exact]

    def key(row):
        return repr(tuple(row[i] for i in idx))

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert all(_close(x, y, rel) for x, y in zip(g, w)), f"{g} != {w}"
