"""Sorting search results by user flags and cutting pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sort keys chosen by the (by_name, by_price, by_vendor) flags.
FLAG_ORDER: dict[tuple[bool, bool, bool], tuple[str, ...]] = {
    (False, False, False): ("product", "vendor"),
    (True, False, False): ("product", "vendor"),
    (True, False, True): ("product", "vendor"),
    (True, True, False): ("product", "price", "vendor"),
    (True, True, True): ("product", "vendor", "price"),
    (False, False, True): ("vendor", "product"),
    (False, True, False): ("price", "product", "vendor"),
    (False, True, True): ("vendor", "price", "product"),
}

#: Unique tie-breakers appended to every listing order so pages never overlap.
TIE_BREAK = ("productid", "vendorid", "price")


def flag_sort_keys(by_name: bool | None, by_price: bool | None, by_vendor: bool | None) -> list[Column]:
    """Ascending keys for the flags (None means False), then the unique tie-breakers."""
    keys = FLAG_ORDER[(bool(by_name), bool(by_price), bool(by_vendor))]
    names = list(dict.fromkeys(keys + TIE_BREAK))
    return [F.col(k).asc_nulls_last() for k in names]


def paginate(df: DataFrame, keys: list[Column], page: int | None, per_page: int | None) -> DataFrame:
    """Rows ``(page-1)*per_page+1 .. page*per_page`` in ``keys`` order, else all rows sorted.

    A page is planned as a top-k (each task keeps its first page*per_page rows), so the
    cost does not grow with the table; an unpaged result is a distributed range sort.
    """
    ordered = df.orderBy(*keys)
    if page and per_page and page > 0 and per_page > 0:
        return ordered.offset((page - 1) * per_page).limit(per_page)
    return ordered


def top_one(df: DataFrame, key: str, descending: bool = False) -> DataFrame:
    """The first row by ``key`` (the last with ``descending``), planned as a top-1."""
    order = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_last()
    return df.orderBy(order).limit(1)
