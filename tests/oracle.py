"""Compare a Spark query with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from matchlake.plans.reference_sql import statement
from matchlake.sources.tables import RAW_TABLES


def duckdb_rows(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(statement(name))
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches_reference(df, folder: str, name: str, order_by: tuple = ()) -> None:
    """Same columns and the same bag of rows; with `order_by`, the same order of those keys."""
    cols, expected = duckdb_rows(folder, name)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if order_by:
        idx = [cols.index(c) for c in order_by]
        assert [tuple(_norm(r[i]) for i in idx) for r in got] == \
               [tuple(_norm(r[i]) for i in idx) for r in expected]
    a, b = normalised(got), normalised(expected)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
