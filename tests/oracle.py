"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same_rows(df, con, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """Same column names and the same multiset of rows (floats compared with a tight tolerance)."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_sql(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s_rows = sorted(([r[i] for i in keep] for r in s_rows), key=_key)
    d_rows = sorted(([r[i] for i in keep] for r in d_rows), key=_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    bad = [(a, b) for a, b in zip(s_rows, d_rows) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} sql={bad[0][1]}"
