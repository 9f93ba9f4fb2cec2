"""Laws of the jobs whose results have no single SQL statement: generators, sketches,
snapshots, the resumable upsert, column checks and the audit."""

from __future__ import annotations

import bisect
import json
import os

import pytest

from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.plans import generate, loads, quality
from stockroom.sources.storage import TableSet
from stockroom.sources.tables import Tables
from tests.compare import duck_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_generated_stock_is_repeatable_and_valid(spark, sf0001):
    t = Tables(spark, sf0001)
    first = _rows(generate.generate_stock(t, seed=3))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = _rows(generate.generate_stock(Tables(spark, sf0001), seed=3))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second
    offers = {tuple(r) for r in t["offer_price"].select("productid", "vendorid").distinct().collect()}
    bins = {r[0] for r in t["storage_bin"].select("id").collect()}
    assert [b for b, *_ in first] == sorted(bins)
    assert all((p, v) in offers and 1 <= n <= 101 for _, p, v, n in first)
    assert first != _rows(generate.generate_stock(t, seed=4))


def test_generated_products_follow_their_rules(spark, sf0001):
    t = Tables(spark, sf0001)
    products, links = generate.generate_products(t, 50, 9, "2023-01-01")
    rows = products.collect()
    top = t["product"].agg(F.max("id")).first()[0]
    assert sorted(r["id"] for r in rows) == list(range(top + 1, top + 51))
    attrs = {(r["kind"], r["code"]): r["name"] for r in t["product_attr"].collect()}
    makers = {r["id"] for r in t["maker"].collect()}
    for r in rows:
        assert r["name"] == f'{attrs[("type", r["producttypeid"])]} {attrs[("colour", r["colorid"])]}'
        assert ("size", r["productsizeid"]) in attrs and r["vendorid"] in makers
        assert 1 <= r["unitcost"] <= 5001 and r["unitcost"] == int(r["unitcost"])
        assert r["productcode"] == ("A" + str(r["id"]) + "BCDEFG")[:7]
    allowed = {(r["code"], c) for r in t["product_attr"].collect() if r["kind"] == "type" for c in r["category_ids"] or []}
    by_type = {r["id"]: r["producttypeid"] for r in rows}
    assert all((by_type[p], c) in allowed for p, c in links.collect())
    assert _rows(products) == _rows(generate.generate_products(t, 50, 9, "2023-01-01")[0])


def test_generated_orders_follow_the_date_mix(spark, sf0001):
    t = Tables(spark, sf0001)
    lines = generate.generate_order_lines(t, 200, 5)
    headers = generate.generate_order_headers(t, 200, 5, lines)
    heads = {r["id"]: r for r in headers.collect()}
    assert sorted(heads) == list(range(1, 201))
    for i, r in heads.items():
        pos = (i - 1) % 100 + 1
        expected = "2022-11-05" if pos <= 24 else "2022-12-18" if pos <= 49 else "2023-01-12" if pos <= 69 else "2022-12-05"
        assert str(r["orderdate"]) == expected
        assert r["ordernumber"] == f"ASDFG{i}"
        assert r["orderstatus"] == {"11": "Доставлен", "12": "Оплачен"}.get(expected[5:7], "Подтвержден")
    per_order = {}
    for line in lines.collect():
        per_order.setdefault(line["salesorderid"], []).append(line["unitcost"])
    assert all(len(v) == 5 for v in per_order.values())
    for i, costs in per_order.items():
        want = None if any(c is None for c in costs) else sum(costs)
        assert heads[i]["price"] == want


def test_generated_bins(spark, sf0001):
    rows = jobs.generate_sites_bins(spark, sf0001).collect()
    assert len(rows) == len({r["binid"] for r in rows})
    for r in rows:
        b = r["binid"] - (r["warehouseid"] - 1) * 100
        assert 1 <= b <= 100 and r["bin"] == f"A{r['warehouseid']}B{b}"
        assert r["isstore"] == ((r["warehouseid"] - 1) % 3 < 2)


def test_line_value_quantiles_within_one_percent(spark, sf001):
    sql = """
    WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC,
        coalesce(list_position(['Новый','Подтвержден','Оплачен','Доставлен','Отменен'], orderstatus), 0) DESC) AS rn
        FROM shop_order) WHERE rn = 1)
    SELECT CAST(date_trunc('month', c.orderdate) AS DATE) AS month, l.unitcost * l.productcount AS v
    FROM (SELECT DISTINCT * FROM order_line) l JOIN cur c ON c.id = l.salesorderid
    WHERE l.productcount > 0 AND c.orderstatus IN ('Оплачен', 'Доставлен') AND l.unitcost IS NOT NULL
    """
    values = {}
    for month, v in duck_rows(sf001, sql):
        values.setdefault(month, []).append(float(v))
    got = jobs.line_value_quantiles(spark, sf001).collect()
    assert {r["month"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["month"]])
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = bisect.bisect_left(vs, float(r[col]))
            hi = bisect.bisect_right(vs, float(r[col]))
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_search_text_matches_a_direct_computation(spark, sf001):
    got = {r["id"]: r["search_text"] for r in jobs.product_search_text(spark, sf001).collect()}
    for pid, name, desc, spec in duck_rows(sf001, "SELECT id, name, description, specifications FROM product"):
        try:
            obj = json.loads(spec) if spec is not None else None
        except ValueError:
            obj = None
        parts = [name, desc]
        if isinstance(obj, dict):
            parts += [obj.get(k) if isinstance(obj.get(k), str) else None for k in ("style", "material")]
        assert got[pid] == " ".join(p for p in parts if p is not None)


def test_upsert_takes_changes_in_any_batches(spark, sf001, scratch):
    feed = Tables(spark, sf001)["shop_order"]
    whole = _rows(loads.upsert_order_changes(spark, feed, os.path.join(scratch, "whole")))
    # Changes cut in the middle of a year, newest first, then everything again.
    root = os.path.join(scratch, "parts")
    early = F.col("changed_at") < "2023-07-01"
    loads.upsert_order_changes(spark, feed.where(~early), root)
    assert _rows(loads.upsert_order_changes(spark, feed.where(early), root)) == whole
    assert _rows(loads.upsert_order_changes(spark, feed, root)) == whole


def test_upsert_writes_a_file_for_each_bucket(spark, sf001, scratch):
    feed = Tables(spark, sf001)["shop_order"].repartition(8)
    table = loads.upsert_order_changes(spark, feed, os.path.join(scratch, "files"), bucket_width=1000)
    buckets = table.select(F.floor(F.col("id") / 1000)).distinct().count()
    assert len(table.inputFiles()) == buckets


def test_unreadable_manifests_stop_a_merge(spark, scratch):
    root = os.path.join(scratch, "broken")
    os.makedirs(os.path.join(root, "_manifests", "v"))
    # A manifest damaged for the test.
    with open(os.path.join(root, "_manifests", "v", "part-0.txt"), "w") as file:
        file.write("not a record")
    with pytest.raises(ValueError):
        TableSet(spark, root).current()


def test_restore_refuses_a_snapshot_that_does_not_match(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    snap = os.path.join(scratch, "snap")
    loads.export_snapshot(t, snap, names=("maker", "promo_code"))
    # Extra rows appended to one table after export make its count disagree with the manifest.
    t["maker"].limit(1).write.mode("append").parquet(os.path.join(snap, "maker"))
    live = TableSet(spark, os.path.join(scratch, "live"))
    ok, _ = loads.restore_snapshot(spark, snap, live)
    assert not ok and live.current() is None


def test_column_checks_find_made_up_violations(spark):
    # Made-up master rows: an over-long category name and an over-long promo code.
    frames = {
        "category_tree": spark.createDataFrame([(1, 0, "x" * 51, None)], "id long, parentid long, name string, fullname string"),
        "promo_code": spark.createDataFrame([(1, "TOOLONGCODE", None, None, 5)],
                                            "id long, promocode string, fromdate date, todate date, discountpercent short"),
    }
    t = Tables(spark, frames=frames)
    rules = {k: quality.COLUMN_RULES[k] for k in frames}
    got = {(r["table_name"], r["rule"], r["column"]) for r in quality.check_columns(t, rules).collect()}
    assert got == {("category_tree", "max_length", "name"), ("promo_code", "max_length", "promocode")}


def test_audit_refuses_dirty_data(spark, sf0001):
    summary = jobs.quality_audit(spark, sf0001).collect()
    assert summary and not summary[0]["published"]
    assert sum(r["violations"] for r in summary) > 0


def test_attribute_name_length_depends_on_kind(spark):
    # Made-up attribute rows: a 30-character type name breaks its limit, a size name does not.
    attrs = spark.createDataFrame(
        [("type", 1, "x" * 30, None, None), ("size", 1, "y" * 30, None, None)],
        "kind string, code long, name string, age string, category_ids array<long>",
    )
    t = Tables(spark, frames={"product_attr": attrs})
    got = [(r["key"], r["rule"]) for r in
           quality.check_columns(t, {"product_attr": quality.COLUMN_RULES["product_attr"]}).collect()]
    assert got == [("type|1", "max_length")]


def test_buyer_sketch_stays_within_its_error_bounds(spark, sf001):
    exact = {r["productid"]: r["buyers"] for r in jobs.approx_buyers_per_product(spark, sf001).collect()}
    sketch = {r["productid"]: r["buyers"] for r in jobs.approx_buyers_per_product(spark, sf001, rsd=0.01).collect()}
    assert set(sketch) == set(exact)
    errors = [abs(sketch[p] - n) / n for p, n in exact.items() if n]
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
