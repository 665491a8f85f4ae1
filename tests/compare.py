"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from retail_kpis.model import OPTIONAL_SCHEMAS, RAW_SCHEMAS


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    optional = [t for t in OPTIONAL_SCHEMAS if os.path.exists(os.path.join(folder, f"{t}.parquet"))]
    for table in [*RAW_SCHEMAS, *optional]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, dt.date)):
        return ("v", int(v) if isinstance(v, decimal.Decimal) else v)
    return ("v", v)


def normalised(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalised(df.collect())
    want = normalised(expected)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
