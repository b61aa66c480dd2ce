"""Helpers comparing a Spark DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("run_requests", "bar_downloads", "bar_files", "trades")


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        return v.item()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, con, sql, key, rel=1e-9, abs_=1e-9, ordered=False):
    """Differences between the Spark rows and the reference rows (empty when equal).

    Rows are matched on ``key`` unless ``ordered``, where row order must agree.
    Doubles compare within the given tolerances.
    """
    columns = list(spark_df.columns)
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duckdb(con, sql, columns)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if not ordered:
        idx = [columns.index(k) for k in key]
        got = sorted(got, key=lambda r: _sort_key([r[i] for i in idx]))
        want = sorted(want, key=lambda r: _sort_key([r[i] for i in idx]))
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if not _close(a, b, rel, abs_):
                problems.append(f"{c}: {a!r} != {b!r} in row {g[:3]}")
                break
        if len(problems) > 10:
            break
    return problems
