"""JSON containment and searches that forgive typing errors, against plain Python; all products are made up."""

from __future__ import annotations

import re

import pytest

from stockroom import jobs
from stockroom.schema import SCHEMAS
from stockroom.sources.tables import Tables


def _products(spark, **columns) -> Tables:
    n = len(next(iter(columns.values())))
    names = [f.name for f in SCHEMAS["product"]]
    rows = [tuple(columns[c][i] if c in columns else i if c == "id" else None for c in names) for i in range(n)]
    return Tables(spark, frames={"product": spark.createDataFrame(rows, SCHEMAS["product"])})


def test_own_specifications_match(spark, sf0001):
    whole = jobs.product_spec_contains(spark, sf0001, {}).count()
    assert whole > jobs.product_spec_contains(spark, sf0001, {"packageheight": 2, "care": {}}).count() >= 0


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _words(text: str | None) -> set[str]:
    return {w.lower() for w in re.findall(r"[^\W_]+", text or "")}


def _forgiving(names: dict, query: str) -> list[tuple]:
    wanted = _words(query)
    errors = {i: [min((_distance(q, w) for w in _words(name)), default=9) for q in wanted] for i, name in names.items()}
    return sorted((sum(e), i) for i, e in errors.items() if e and max(e) <= 2)


def test_search_forgives_errors_in_stored_names(spark, sf0001):
    names = {r["id"]: r["name"] for r in spark.read.parquet(f"{sf0001}/product.parquet").select("id", "name").collect()}
    rows = jobs.product_search_typos(spark, sf0001).collect()
    assert [(r["errors"], r["productid"]) for r in rows] == _forgiving(names, "комбенизон сний")
