"""Comparing Spark results with rows computed by DuckDB from the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):  # a struct in DuckDB, a row in Spark
        return ("list", tuple(_norm(x) for x in v.values()))
    return ("val", v)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck, ordered: bool = False) -> None:
    got = [tuple(r) for r in spark_rows]
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        b = [tuple(_norm(v) for v in r) for r in duck]
        assert a == b
        return
    a, b = normalise(got), normalise(duck)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    if a != b:
        seen = set(a)
        missing = [r for r in b if r not in seen][:5]
        extra = [r for r in a if r not in set(b)][:5]
        raise AssertionError(f"rows only in DuckDB: {missing}; rows only in Spark: {extra}")
