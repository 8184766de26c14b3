"""Compare a Spark result with a DuckDB run of the query's check SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("game_events", "event_upload_lines", "refresh_runs")


def duck(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(records, columns):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(records, columns):
    return rows_of(records, columns)


def assert_same(df, folder: str, sql: str, columns=None):
    cols, got = spark_rows(df)
    if columns is not None:
        assert cols == list(columns), f"columns {cols} != {list(columns)}"
    expected = duck_rows(duck(folder, sql), cols)
    got.sort(key=_key)
    expected.sort(key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"\n got {a}\n exp {b}"
