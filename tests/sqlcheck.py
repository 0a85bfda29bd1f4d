"""Compare a Spark DataFrame with the rows of check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("sale_records", "landing_lines", "landing_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else
                v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if v is None:
        return ("", None)
    return (type(v).__name__, v)


def _key(row):
    return tuple((t, "" if x is None else (round(x, 6) if t == "n" else str(x)))
                 for t, x in row)


def _close(a, b) -> bool:
    (ta, xa), (tb, xb) = a, b
    if xa is None or xb is None:
        return xa is None and xb is None
    if ta == "n" and tb == "n":
        return math.isclose(xa, xb, rel_tol=1e-9, abs_tol=1e-6)
    return ta == tb and xa == xb


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    """Same column names and the same multiset of rows (numbers compared with tolerance)."""
    con = duck(folder)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert spark_df.columns == expected_cols
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
