"""Row comparison between Spark results, expected rows and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("book_lines", "movie_rows", "genome_lines", "edge_lines")


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def normalize(rows, digits=None) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_rows(df, expected, digits=9):
    """``df`` holds exactly ``expected`` (a list of tuples), in any order."""
    got = normalize([tuple(r) for r in df.collect()], digits)
    want = normalize(expected, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_as_sql(df, root: str, sql: str, digits=6):
    """``df`` and the DuckDB result of ``sql`` hold the same rows."""
    assert_rows(df, duck_rows(root, sql), digits)
