"""Catalogue queries on the hand-checked shop (see tests/fixtures.py)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stockroom.operators.ordering import FLAG_ORDER
from stockroom.plans import catalogue
from tests.fixtures import golden_tables, tuples

DAY = "2023-06-01"
COLS = ("product", "vendor", "price", "quantity")


@pytest.fixture(scope="module")
def shop(spark):
    return golden_tables(spark)


def test_city_stock_uses_newest_price_per_offer(shop):
    got = tuples(catalogue.city_stock(shop, "Alpha", as_of=DAY), *COLS)
    assert got == [
        ("Boot", "Acme", Decimal("30.00"), 4),
        ("Coat", "Acme", Decimal("12.00"), 12),
        ("Coat", "Bolt", Decimal("11.00"), 2),
    ]


def test_city_stock_for_one_product(shop):
    got = tuples(catalogue.city_stock(shop, "Alpha", product_id=2, as_of=DAY), *COLS)
    assert got == [("Boot", "Acme", Decimal("30.00"), 4)]


def test_price_on_its_first_day_applies(shop):
    got = tuples(catalogue.city_stock(shop, "Alpha", product_id=1, as_of="2023-02-01"), *COLS)
    assert ("Coat", "Acme", Decimal("12.00"), 12) in got


@pytest.mark.parametrize("name,ids", [("Clothes", {1, 2, 3, 4, 5}), ("Coats", {4, 5}), ("Nothing", set())])
def test_category_subtree(shop, name, ids):
    assert {r["id"] for r in catalogue.category_subtree(shop, name).collect()} == ids


def test_category_listing_counts_stock_once_per_product(shop):
    got = tuples(catalogue.category_listing(shop, "Alpha", "Clothes", as_of=DAY), *COLS)
    assert got == [("Coat", "Acme", Decimal("12.00"), 12), ("Coat", "Bolt", Decimal("11.00"), 2)]


def test_search_price_band(shop):
    rows = catalogue.product_search_page(shop, by_price=True, city="Alpha", min_price=11, max_price=12, as_of=DAY)
    assert tuples(rows, *COLS) == [("Coat", "Bolt", Decimal("11.00"), 2), ("Coat", "Acme", Decimal("12.00"), 12)]


def test_search_page_two(shop):
    rows = catalogue.product_search_page(shop, by_price=True, page=2, per_page=2, city="Alpha", as_of=DAY)
    assert tuples(rows, *COLS) == [("Boot", "Acme", Decimal("30.00"), 4)]


def test_search_without_city_sums_all_known_bins(shop):
    got = sorted(tuples(catalogue.product_search(shop, as_of=DAY), *COLS))
    assert got == [
        ("Boot", "Acme", Decimal("30.00"), 4),
        ("Coat", "Acme", Decimal("12.00"), 112),
        ("Coat", "Bolt", Decimal("11.00"), 2),
    ]


@pytest.mark.parametrize("facet,value,expected", [
    ("product_type", "Coat", {"Coat"}), ("product_type", "Nope", set()), ("season", "Лето", {"Boot"}),
    ("size", "128", {"Coat", "Boot"}), ("colour", "blue", {"Coat", "Boot"}), ("vendor", "Bolt", {"Coat"}),
    ("category", "Shoes", {"Boot"}), ("product_type", "", {"Coat", "Boot"}), ("season", None, {"Coat", "Boot"}),
])
def test_each_facet_alone(shop, facet, value, expected):
    rows = catalogue.product_search(shop, as_of=DAY, **{facet: value}).collect()
    assert {r["product"] for r in rows} == expected


@pytest.mark.parametrize("flags", list(FLAG_ORDER))
def test_pages_concatenate_to_the_sorted_result(shop, flags):
    by_name, by_price, by_vendor = flags
    whole = catalogue.product_search_page(shop, by_name, by_price, by_vendor, city="Alpha", as_of=DAY).collect()
    pages = []
    for page in range(1, 4):
        pages += catalogue.product_search_page(
            shop, by_name, by_price, by_vendor, page=page, per_page=1, city="Alpha", as_of=DAY
        ).collect()
    assert pages == whole


def test_page_past_the_end_is_empty(shop):
    rows = catalogue.product_search_page(shop, page=5, per_page=10, city="Alpha", as_of=DAY)
    assert rows.collect() == []


def test_global_latest_keeps_only_the_newest_price_date(shop):
    got = tuples(catalogue.city_stock(shop, "Alpha", as_of=DAY, price_mode="global_latest"), *COLS)
    assert got == [("Boot", "Acme", Decimal("30.00"), 4), ("Coat", "Acme", Decimal("12.00"), 12)]


def test_all_effective_lists_past_prices_too(shop):
    got = sorted(tuples(catalogue.product_search(shop, city="Alpha", as_of=DAY, price_mode="all_effective"), *COLS))
    assert got == [
        ("Boot", "Acme", Decimal("30.00"), 4), ("Coat", "Acme", Decimal("10.00"), 12),
        ("Coat", "Acme", Decimal("12.00"), 12), ("Coat", "Bolt", Decimal("11.00"), 2),
    ]


def test_counting_per_link(shop):
    got = tuples(catalogue.category_listing(shop, "Alpha", "Clothes", as_of=DAY, count_per_link=True), *COLS)
    assert got == [("Coat", "Acme", Decimal("12.00"), 24), ("Coat", "Bolt", Decimal("11.00"), 4)]
