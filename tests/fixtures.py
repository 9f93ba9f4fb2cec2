"""A small hand-checkable shop, built in memory for tests.

Two cities, three sites with one bin each, four products and two vendors.  The
prices include a past, a current and a future price of one offer, and an offer
priced only in the future, so the as-of rules are visible in the results.  All names
and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from stockroom.schema import SCHEMAS
from stockroom.sources.tables import Tables

D = dt.date.fromisoformat


def _money(x: str) -> Decimal:
    return Decimal(x)


def golden_tables(spark: SparkSession) -> Tables:
    rows = {
        "category_tree": [
            (1, 0, "Clothes", "Clothes"), (2, 1, "Girls", "Clothes > Girls"), (3, 1, "Boys", "Clothes > Boys"),
            (4, 2, "Coats", "Clothes > Girls > Coats"), (5, 3, "Coats", "Clothes > Boys > Coats"),
            (6, 0, "Shoes", "Shoes"),
        ],
        "product_attr": [
            ("type", 1, "Coat", None, [4, 5]), ("type", 2, "Boot", None, [6]),
            ("colour", 1, "blue", None, None), ("size", 1, "128", "9 years", None),
        ],
        "storage_bin": [
            (1, "A1B1", 1, "Shop 1", True, "Alpha, 1", "+1", 1, "Alpha"),
            (2, "A2B1", 2, "Depot", False, "Alpha, 2", "+2", 1, "Alpha"),
            (3, "A3B1", 3, "Shop 1", True, "Beta, 1", "+3", 2, "Beta"),
        ],
        "maker": [(1, "Acme", None, "a", "a@x", "1"), (2, "Bolt", "", "b", "b@x", "2")],
        "promo_code": [(1, "SAVE10", D("2023-01-01"), D("2023-12-31"), 10)],
        "product": [
            (1, "A1BCDEF", "Coat", "warm coat with hood", 1, "Зима", 1, 1, '{"style": "x", "packageheight": 15}', [4, 5]),
            (2, "A2BCDEF", "Boot", "rubber boot", 2, "Лето", 1, 1, '{"packageheight": "15"}', [6]),
            (3, "A3BCDEF", "Hat", None, None, None, None, None, None, [2]),
            (4, "A4BCDEF", "Sock", "", None, None, None, None, "null", []),
        ],
        "offer_price": [
            (1, 1, _money("10.00"), D("2023-01-01")), (1, 1, _money("12.00"), D("2023-02-01")),
            (1, 1, _money("99.00"), D("2023-12-01")), (2, 1, _money("11.00"), D("2023-01-15")),
            (1, 2, _money("30.00"), D("2023-02-01")), (1, 3, _money("5.00"), D("2023-12-01")),
        ],
        "bin_stock": [(1, 1, 1, 5), (1, 1, 2, 7), (1, 2, 1, 2), (2, 1, 2, 4), (1, 1, 3, 100), (3, 1, 1, 9),
                      (1, 1, 1, 5)],
    }
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return Tables(spark, frames=frames)


def tuples(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]
