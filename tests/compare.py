"""Result comparison for tests: DuckDB reference SQL against Spark frames."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["txn_log", "txn_wire", "upload_files", "count_changelog", "count_requests", "chargebacks"]


class Rows:
    """Result rows of reference SQL: column names and plain Python tuples."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows

    def select(self, columns):
        idx = [self.columns.index(c) for c in columns]
        return [tuple(r[i] for i in idx) for r in self.rows]


def duck(sql: str, base_dir: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Rows(columns, cur.fetchall())


def _plain(v):
    """A cell as plain Python: nested rows/arrays to lists and dicts, times to UTC."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_plain(x) for x in v]
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan") if math.isnan(v) else (1, f"{v:+.6e}")
        if isinstance(v, (int, bool)):
            return (1, f"{v:+030d}")
        return (2, json.dumps(v, sort_keys=True, default=str))
    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)
    return a == b


def assert_same_rows(spark_df, expected: Rows, columns: list[str] | None = None):
    """Multiset equality of rows, floats within a tolerance; null and NaN stay distinct."""
    columns = columns or spark_df.columns
    got = sorted((tuple(_plain(r[c]) for c in columns) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_plain(v) for v in row) for row in expected.select(columns)), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
