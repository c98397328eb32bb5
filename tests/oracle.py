"""Compare a Spark DataFrame with the result of SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ["shop_orders", "user_snapshots", "product_snapshots", "prior_dim_product"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, _dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, _dt.date):
        return ("t", v.isoformat())
    if isinstance(v, float):
        return ("f", v)
    if v is None:
        return ("", "")
    if isinstance(v, bool):
        return ("b", int(v))
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def _key(row):
    # Sort on exact columns first, then on floats rounded to 6 places.
    exact = tuple(x for x in row if x[0] != "f")
    approx = tuple(round(x[1], 6) if x[0] == "f" and not math.isnan(x[1]) else 0 for x in row)
    return (exact, approx)


def _same(a, b, rel=1e-9, abs_tol=1e-12):
    if a[0] == "f" or b[0] == "f":
        if a == ("", "") or b == ("", ""):
            return a == b
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches(df, source_dir: str, sql: str, max_show: int = 5) -> int:
    """Assert that ``df`` and ``sql`` give the same multiset of rows; return the row count."""
    cols, expected = duckdb_rows(source_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp)
           if len(g) != len(e) or not all(_same(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_show]}"
    return len(got)
