"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from martlens.sources.raw import RAW_TABLES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value, digits: int):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value + 0.0
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _canon(value.item(), digits)
    return value


def _key(row, digits: int = 9):
    """Sort key: floats bucketed to ``digits`` significant digits, so float noise
    between engines does not reorder rows; the values themselves are compared
    with a tolerance."""
    return tuple((v is None, str(type(v)),
                  float(f"{v:.{digits}g}") if isinstance(v, float) else
                  (v if v is not None else 0)) for v in row)


def _close(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0 ** -digits, abs_tol=10.0 ** -digits)
    return a == b


def rows_of_spark(frame, digits=9):
    return sorted((tuple(_canon(v, digits) for v in r) for r in frame.collect()),
                  key=lambda r: _key(r, digits))


def rows_of_duck(con, sql, digits=9):
    return sorted((tuple(_canon(v, digits) for v in r) for r in con.execute(sql).fetchall()),
                  key=lambda r: _key(r, digits))


def assert_same(frame, con, sql, digits=9):
    got = rows_of_spark(frame, digits)
    want = rows_of_duck(con, sql, digits)
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    assert [c.lower() for c in frame.columns] == [c[0].lower() for c in cols], \
        (frame.columns, [c[0] for c in cols])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_close(a, b, digits) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
