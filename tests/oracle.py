"""Run expected-answer SQL in DuckDB over the input tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("raw_customer", "raw_orders", "raw_lineitem", "order_changes", "table_catalog",
          "table_events", "data_files", "query_log", "table_inputs", "nation")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, base_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck(base_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = rows_of(df)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert got == exp, _diff(got, exp)
    else:
        assert as_bag(got) == as_bag(exp), _diff(as_bag(got), as_bag(exp))


def _diff(got, exp) -> str:
    gs, es = set(got), set(exp)
    return (f"{len(got)} rows vs {len(exp)} expected; only ours {sorted(gs - es, key=repr)[:5]}; "
            f"only expected {sorted(es - gs, key=repr)[:5]}")
