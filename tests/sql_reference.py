"""Comparison of a Spark result with the result of reference SQL in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from riskpath.sources.tables import TABLE_NAMES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')"
        )
    return con


def _norm(v, digits: int):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    return v


def normalized_rows(rows, columns, digits: int = 6):
    return sorted(
        (tuple(_norm(r[c], digits) for c in columns) for r in rows),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def assert_matches_sql(df, tables_dir: str, sql: str, digits: int = 6):
    """The Spark result equals the DuckDB result of ``sql`` (as multisets, doubles rounded)."""
    columns = df.columns
    got = normalized_rows([r.asDict() for r in df.collect()], columns, digits)
    con = duck(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = [dict(zip(names, r)) for r in res.fetchall()]
    assert set(columns) <= set(names), (columns, names)
    want = normalized_rows(want_rows, columns, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
