"""Catalogue queries against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from stockroom import jobs
from stockroom.plans import catalogue
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (jobs.city_stock, catalogue.CITY_STOCK_SQL, True),
    (jobs.category_subtree, catalogue.CATEGORY_SUBTREE_SQL, False),
    (jobs.category_listing, catalogue.CATEGORY_LISTING_SQL, True),
    (jobs.product_search, catalogue.PRODUCT_SEARCH_SQL, False),
    (jobs.product_search_page, catalogue.PRODUCT_SEARCH_PAGE_SQL, True),
    (jobs.listing_below_price_with_size, catalogue.LISTING_BELOW_PRICE_WITH_SIZE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, ordered):
    rows = job(spark, sf001).collect()
    expected = duck_rows(sf001, sql)
    assert rows, "the standard call should return rows"
    assert_same_rows(rows, expected, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd, job, sql, ordered):
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, sql), ordered=ordered)
