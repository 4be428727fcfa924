"""Helpers that compare a Spark result with DuckDB's answer as multisets."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["location_events", "event_lines", "presence", "room_timelines", "period_updates",
          "timeline_csv", "period_requests", "timeline_requests", "room_capacities"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    cols = [c.lower() for c in rel.columns]
    assert cols == [c.lower() for c in columns], (cols, columns)
    return normalise(rel.fetchall())


def assert_same(left, right, label=""):
    if left == right:
        return
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:5]
    only_r = [r for r in right if r not in ls][:5]
    raise AssertionError(f"{label}: {len(left)} vs {len(right)} rows;\n only spark: {only_l}\n only sql: {only_r}")
