"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("log_lines", "worker_lines", "app_events", "generator_runs")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_rows, duck_rows, label: str = "") -> None:
    a = normalized(tuple(r) for r in spark_rows)
    b = normalized(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = sorted(sa - sb, key=str)[:5]
        only_duck = sorted(sb - sa, key=str)[:5]
        raise AssertionError(
            f"{label}: {len(a)} spark rows vs {len(b)} reference rows; "
            f"only in spark: {only_spark}; only in reference: {only_duck}"
        )
