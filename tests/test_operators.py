"""Operators and functions on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from stockroom.functions.codes import display_name, product_code
from stockroom.functions.terms import terms
from stockroom.functions.text import email_key, split_full_name, text_concat, text_substring
from stockroom.operators.orders import current_orders
from stockroom.operators.writes import assign_consecutive_ids, delete_by_keys, insert_ignore, update_by_key
from stockroom.plans.orders import line_price

TS = dt.datetime


def test_insert_ignore_skipped_rows_block_nothing(spark):
    # Made-up accounts; B clashes with A on email and is skipped, so C (same id as B) goes in.
    rows = spark.createDataFrame([
        (1, "a@x", TS(2024, 1, 1)), (2, "A@X ", TS(2024, 1, 2)), (2, "c@x", TS(2024, 1, 3)),
        (3, " a@X", TS(2024, 1, 4)), (1, "e@x", TS(2024, 1, 5)), (4, None, TS(2024, 1, 6)),
        (5, None, TS(2024, 1, 7)),
    ], "id long, email string, created_at timestamp_ntz")
    keys = {"id": F.col("id"), "email": email_key(F.col("email"))}
    inserted = insert_ignore(None, rows, keys, ["created_at", "id"])
    got = sorted((r["id"], r["email"]) for r in inserted.collect())
    assert got == [(1, "a@x"), (2, "c@x"), (4, None), (5, None)]
    again = insert_ignore(inserted, rows, keys, ["created_at", "id"])
    assert again.count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_consecutive_ids_have_no_gaps_and_follow_the_order(spark, partitions):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"), F.lit("x").alias("v"))
    out = assign_consecutive_ids(df, ["k"], partitions=partitions).collect()
    pairs = sorted((r["k"], r["seq"]) for r in out)
    assert [s for _, s in pairs] == list(range(1, 501))


def test_update_sees_old_row_and_delete_by_key(spark):
    target = spark.createDataFrame([(1, 10, 1), (2, 20, 2), (3, 30, 3)], "id long, a long, b long")
    changes = spark.createDataFrame([(1, 100), (3, 300)], "id long, a long")
    out = update_by_key(target, changes, ["id"], {"a": F.col("new_a"), "b": F.col("a")})
    assert sorted(map(tuple, out.collect())) == [(1, 100, 10), (2, 20, 2), (3, 300, 30)]
    left = delete_by_keys(target, changes, ["id"])
    assert [r["id"] for r in left.collect()] == [2]


def test_current_order_prefers_later_status_on_equal_times(spark):
    t0 = TS(2023, 1, 1, 10)
    versions = spark.createDataFrame([
        (1, "Оплачен", t0), (1, "Подтвержден", t0), (1, "Новый", TS(2023, 1, 1, 9)),
        (2, "Возврат", t0), (2, "Новый", t0),
    ], "id long, orderstatus string, changed_at timestamp_ntz")
    got = {r["id"]: r["orderstatus"] for r in current_orders(versions).collect()}
    assert got == {1: "Оплачен", 2: "Новый"}


SPECS = [
    ('{"h": 15}', True), ('{"h": 15.0}', True), ('{"h": "15"}', False), ('{"g": 15}', False),
    ("null", False), ("{broken", False), (None, False), ("[15]", False), ('{"h": null}', False),
]


def test_codes_names_and_text(spark):
    df = spark.createDataFrame([(999_999,), (1_000_000,), (7,)], "id long")
    codes = [r[0] for r in df.select(product_code(F.col("id"))).collect()]
    assert codes == ["A999999", "B0000LFLS", "A7BCDEF"]
    row = spark.createDataFrame([("Куртка ", None, "abcdef")], "t string, c string, s string").select(
        display_name(F.col("t"), F.col("c")), text_concat("t", "c", F.lit("!")), text_substring(F.col("s"), 0, 3)
    ).first()
    assert tuple(row) == ("Куртка  ", "Куртка !", "ab")


@pytest.mark.parametrize("name,first,last", [
    ("Ivanova Anna", "Ivanova", "Anna"), ("Single", "", "Single"), (" Lead", "", "Lead"),
    ("A B C", "A", "B C"), ("Ёжиков Пётр", "Ёжиков", "Пётр"),
])
def test_name_split(spark, name, first, last):
    f, l = split_full_name(F.col("fullname"))
    row = spark.createDataFrame([(name,)], "fullname string").select(f, l).first()
    assert tuple(row) == (first, last)


@pytest.mark.parametrize("cost,count,pct,price", [
    ("0.25", 1, 50, "0.13"), ("0.25", -1, 50, "-0.13"), ("100.00", 3, 0, "300.00"),
    ("10.01", 1, 100, "0.00"), ("19.99", 2, 15, "33.98"),
])
def test_line_price_rounds_halves_away_from_zero(spark, cost, count, pct, price):
    df = spark.createDataFrame([(Decimal(cost), count, pct)], "c decimal(15,2), n smallint, p int")
    got = df.select(line_price(F.col("c"), F.col("n"), F.col("p"))).first()[0]
    assert got == Decimal(price)


def test_terms_are_lower_cased_letter_and_digit_runs(spark):
    row = spark.createDataFrame([("Тёплый, КАПЮШОН-42 ёлка_Ель",)], "s string").select(terms(F.col("s"))).first()
    assert row[0] == ["тёплый", "капюшон", "42", "ёлка", "ель"]


def test_ceiling_lookup_matches_brute_force(spark):
    from stockroom.operators.lookup import ceiling_lookup

    # Far more tasks than keys, so that most probes find their key several runs ahead.
    probe_values = [0, 1, 5, 9, 10, 11, 37, 40, 55, 99, 100, 250, None, *range(1000, 1100), *[2000] * 50]
    key_values = [5, 10, 10, 38, 41, 99, 9999, None]
    probes = spark.createDataFrame([(i, v) for i, v in enumerate(probe_values)], "n long, v long")
    keys = spark.createDataFrame([(100 - i, k) for i, k in enumerate(key_values)], "name long, k long")
    got = {r["n"]: r["ceiling"] and tuple(r["ceiling"]) for r in ceiling_lookup(probes, "v", keys, "k").collect()}
    rows = [(k, 100 - i) for i, k in enumerate(key_values) if k is not None]
    for n, v in enumerate(probe_values):
        want = None if v is None else min((r for r in rows if r[0] >= v), default=None)
        assert got[n] == (want and (want[1], want[0])), (v, got[n], want)
    assert len(got) == len(probe_values)


def test_running_total_of_a_group_that_fills_many_runs(spark):
    from stockroom.operators.running import running_total

    rows = spark.createDataFrame([("hot", i, i % 7) for i in range(500)] + [("cold", 1, None), ("cold", 2, 3)], "g string, i long, n long")
    got = {(r["g"], r["i"]): r["total"] for r in running_total(rows.repartition(5), ["g"], ["i"], "n", "total").collect()}
    assert got == {("cold", 1): None, ("cold", 2): 3, **{("hot", i): sum(k % 7 for k in range(i + 1)) for i in range(500)}}


@pytest.mark.parametrize("ahead", [False, True])
def test_values_are_carried_within_their_group_across_runs(spark, ahead):
    from stockroom.operators.running import carry

    # One group fills several runs with a single value; small groups lie before, behind and between.
    rows = [(g, i, g * 1000 + i if i == at else None) for g, n, at in ((1, 3, 1), (2, 400, 200), (3, 1, 9), (4, 300, 0), (5, 2, 1)) for i in range(n)]
    expected = {(g, i): next((v for h, k, v in rows if h == g and v is not None and (k >= i if ahead else k <= i)), None) for g, i, _ in rows}
    frame = spark.createDataFrame([*rows, (None, 1, 7)], "g long, i long, v long")
    got = carry(frame, ["g"], ["i"], ["v"], ahead=ahead).collect()
    assert {(r["g"], r["i"]): r["v"] for r in got} == expected and len(got) == len(expected)


def test_running_total_leaves_out_rows_without_a_group(spark):
    from stockroom.operators.running import running_total

    rows = spark.createDataFrame([(1, None, 1, 5), (None, 1, 1, 5), (1, 1, 1, 5), (1, 1, 2, 6), (1, 2, 1, 7)], "g long, h long, i long, n long")
    got = sorted(tuple(r) for r in running_total(rows, ["g", "h"], ["i"], "n", "total").collect())
    assert got == [(1, 1, 1, 5, 5), (1, 1, 2, 6, 11), (1, 2, 1, 7, 7)]


def test_queues_meet_unit_by_unit(spark):
    import random
    from collections import Counter

    from stockroom.operators.queues import match_queues

    rng = random.Random(6)
    needs = [(g, i, rng.randint(1, 9)) for g, n in (("a", 200), ("b", 3), ("c", 2)) for i in range(n)]
    supplies = [(g, i, rng.randint(1, 30)) for g, n in (("a", 40), ("b", 9), ("d", 2)) for i in range(n)]
    expected: Counter = Counter()
    for g in "abc":
        units = [i for h, i, n in supplies if h == g for _ in range(n)]
        wanted = [i for h, i, n in needs if h == g for _ in range(n)]
        expected.update((g, need, units[k] if k < len(units) else None) for k, need in enumerate(wanted))
    got = match_queues(spark.createDataFrame(needs, "g string, need long, units long"),
                       spark.createDataFrame(supplies, "g string, shelf long, units long"), ["g"], ["need"], ["shelf"]).collect()
    assert {(r["g"], r["need"], r["shelf"]): r["units"] for r in got} == expected and len(got) == len(expected)


def test_queues_compute_their_rows_once(spark):
    from stockroom.operators.queues import match_queues

    needs = spark.createDataFrame([("a", 1, 2)], "g string, need long, units long")
    supplies = spark.createDataFrame([("a", 1, 1)], "g string, shelf long, units long")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    got = match_queues(needs.coalesce(1).mapInArrow(counted, needs.schema), supplies, ["g"], ["need"], ["shelf"])
    assert {(r["shelf"], r["units"]) for r in got.collect()} == {(1, 1), (None, 1)}
    # Once to find the bounds of the runs and once to store them.
    assert read.value == 2


def test_order_totals_of_odd_orders(spark):
    from stockroom.plans.orders import orders_with_totals
    from stockroom.schema import SCHEMAS
    from stockroom.sources.tables import Tables

    day, rows = dt.date(2023, 5, 1), {name: [] for name in ("promo_code", "customer_account", "offer_price", "order_line", "shop_order")}
    # Orders: one without an id, one stored twice, one without lines, one without a status; the second customer is stored twice.
    for i, status, customer in ((None, "Оплачен", 1), (1, "Оплачен", 1), (1, "Оплачен", 1), (2, "Оплачен", 1), (3, None, 1), (4, "Оплачен", 2)):
        rows["shop_order"].append({"id": i, "orderstatus": status, "customerid": customer, "orderdate": day, "deliverycost": Decimal("5.00"),
                                   "price": Decimal("1.00"), "total": Decimal("2.00"), "changed_at": dt.datetime(2023, 5, 1)})
    rows["customer_account"] = [{"id": 1, "discountpercent": 10}, {"id": 2}, {"id": 2}]
    rows["offer_price"] = [{"productid": 7, "vendorid": 7, "unitcost": Decimal("20.00"), "fromdate": day}]
    for order, line, cost in ((1, 1, "10.00"), (1, 1, "10.00"), (1, 2, None), (3, 1, "10.00"), (4, 1, "10.00"), (None, 1, "10.00")):
        rows["order_line"].append({"salesorderid": order, "orderline": line, "productid": 7, "vendorid": 7, "productcount": 1,
                                   "unitcost": cost and Decimal(cost)})
    tables = Tables(spark, frames={name: spark.createDataFrame(
        [tuple(row.get(f) for f in SCHEMAS[name].names) for row in some], SCHEMAS[name]) for name, some in rows.items()})
    prices = {None: 0, 1: 27, 2: 0, 3: 18, 4: 20}
    for mode, extra in (("full", 5), ("old_price", None)):
        got = orders_with_totals(tables, "2023-12-31", mode).collect()
        assert {r["id"]: (r["price"], r["total"]) for r in got} == {i: (p, 3 if extra is None else p + extra) for i, p in prices.items()}
        assert len(got) == len(prices)


def test_customer_contacts(spark):
    from stockroom.plans.enrich import derive_customer_contacts, derive_vendor_contacts

    names = spark.createDataFrame([(7, "Petrova Olga"), (123456789, "Mono")], "id long, fullname string")
    got = sorted(tuple(r) for r in derive_customer_contacts(names).collect())
    assert got == [
        (7, "Petrova Olga", "Petrova", "Olga", "address of Petrova Olga", "Petrova_Olga@mail.ru", "+74957123456"),
        (123456789, "Mono", "", "Mono", "address of Mono", "Mono@mail.ru", "+74951234567"),
    ]
    vendor = derive_vendor_contacts(spark.createDataFrame([(1, "Acme & Co")], "id long, name string")).first()
    assert tuple(vendor) == (1, "Acme & Co", "", "address of Acme & Co", "Acme_&_Co@mail.ru", "+79998887766")


def test_top_one(spark):
    from stockroom.operators.ordering import top_one

    df = spark.createDataFrame([(3,), (None,), (9,), (1,)], "k long")
    assert top_one(df, "k").first()[0] == 1
    assert top_one(df, "k", descending=True).first()[0] == 9
