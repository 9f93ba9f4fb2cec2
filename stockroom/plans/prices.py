"""Price history and stock valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators import pricing
from stockroom.operators.stock import distinct_stock, offer_totals
from stockroom.sources.tables import Tables


def price_as_of(t: Tables, as_of) -> DataFrame:
    """Every offer's price in force on ``as_of`` with the date it took effect.

    Several distinct prices on the newest date each give a row; offers whose every
    price starts after ``as_of`` give none; prices of 0.00 are kept.
    """
    return pricing.prices_in_force(t["offer_price"], as_of).select(
        "productid", "vendorid", "price", "fromdate"
    )


def price_rank(t: Tables) -> DataFrame:
    """Each distinct price row ranked newest first within its offer (ties share a rank)."""
    return pricing.rank_prices(t["offer_price"]).select(
        "vendorid", "productid", "unitcost", "fromdate", F.col("rnk").cast("int")
    )


def stock_by_offer(t: Tables) -> DataFrame:
    """Units of every offer over all of its bins, known or not; zero totals kept."""
    return offer_totals(t["bin_stock"])


def price_change_log(t: Tables) -> DataFrame:
    """Each offer's daily prices in date order with the change against the previous day."""
    return pricing.price_changes(t["offer_price"])


def stock_value_by_city(t: Tables, as_of) -> DataFrame:
    """Units and value of the stock held in each city at the prices in force on ``as_of``.

    Stock is first summed per (city, offer), so the join to prices carries one row per
    offer and city, not one per bin.
    """
    bins = t["storage_bin"].select(F.col("id").alias("binid"), "cityid")
    # Repeats are collapsed inside each task before any shuffle; the (city, offer)
    # sum is partial too, and its result is joined to prices on the offer key.
    stock = distinct_stock(t["bin_stock"])
    held = (
        stock.join(bins, "binid")
        .groupBy("cityid", "productid", "vendorid")
        .agg(F.sum(F.col("productcount").cast("bigint")).alias("units"))
    )
    priced = pricing.prices_in_force(t["offer_price"], as_of, ties="lowest").select(
        "productid", "vendorid", "price"
    )
    valued = held.join(priced, ["productid", "vendorid"], "left")
    per_city = valued.groupBy("cityid").agg(
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("price")).cast("decimal(38,2)").alias("value"),
        F.sum(F.when(F.col("price").isNull(), F.col("units")).otherwise(F.lit(0))).alias("unpriced"),
    )
    names = t["storage_bin"].groupBy("cityid").agg(F.min("cityname").alias("cityname"))
    return per_city.join(names, "cityid").select(
        "cityid", "cityname", "units", F.coalesce("value", F.lit(0).cast("decimal(38,2)")).alias("value"),
        "unpriced",
    )


def price_list_changes(t: Tables, from_day, to_day) -> DataFrame:
    """Offers whose price in force on ``to_day`` differs from the one on ``from_day``.

    Both days use the lowest price on the newest date in force.  An offer priced on
    only one of the days appears with NULL on the other side.  Both lookups are
    clustered on the offer key, so the comparison join adds no shuffle.
    """
    def on(day, name):
        return pricing.prices_in_force(t["offer_price"], day, ties="lowest").select(
            "productid", "vendorid", F.col("price").alias(name)
        )

    both = on(from_day, "old_price").join(on(to_day, "new_price"), ["productid", "vendorid"], "full")
    changed = both.where(~F.col("old_price").eqNullSafe(F.col("new_price")))
    pct = F.when(
        F.col("old_price").isNotNull() & (F.col("old_price") != 0) & F.col("new_price").isNotNull(),
        (F.col("new_price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double") * F.lit(100.0),
    )
    return changed.select("productid", "vendorid", "old_price", "new_price", pct.alias("change_pct"))


PRICE_LIST_CHANGES_SQL = """
WITH p1 AS (SELECT o.productid, o.vendorid, min(o.unitcost) AS price FROM offer_price o
            JOIN (SELECT productid, vendorid, max(fromdate) AS d FROM offer_price WHERE fromdate <= DATE '2023-01-01'
                  GROUP BY 1, 2) n ON o.productid = n.productid AND o.vendorid = n.vendorid AND o.fromdate = n.d
            GROUP BY 1, 2),
p2 AS (SELECT o.productid, o.vendorid, min(o.unitcost) AS price FROM offer_price o
       JOIN (SELECT productid, vendorid, max(fromdate) AS d FROM offer_price WHERE fromdate <= DATE '2023-06-30'
             GROUP BY 1, 2) n ON o.productid = n.productid AND o.vendorid = n.vendorid AND o.fromdate = n.d
       GROUP BY 1, 2)
SELECT coalesce(p1.productid, p2.productid) AS productid, coalesce(p1.vendorid, p2.vendorid) AS vendorid,
       p1.price AS old_price, p2.price AS new_price,
       CASE WHEN p1.price IS NOT NULL AND p1.price <> 0 AND p2.price IS NOT NULL
            THEN (CAST(p2.price AS DOUBLE) - CAST(p1.price AS DOUBLE)) / CAST(p1.price AS DOUBLE) * 100 END AS change_pct
FROM p1 FULL JOIN p2 ON p1.productid = p2.productid AND p1.vendorid = p2.vendorid
WHERE p1.price IS DISTINCT FROM p2.price
"""


PRICE_AS_OF_SQL = """
WITH op AS (SELECT DISTINCT productid, vendorid, unitcost, fromdate FROM offer_price
            WHERE fromdate <= DATE '2023-06-30'),
newest AS (SELECT productid, vendorid, max(fromdate) AS d FROM op GROUP BY 1, 2)
SELECT DISTINCT op.productid, op.vendorid, op.unitcost AS price, op.fromdate
FROM op JOIN newest n ON op.productid = n.productid AND op.vendorid = n.vendorid AND op.fromdate = n.d
"""

PRICE_RANK_SQL = """
SELECT vendorid, productid, unitcost, fromdate,
       CAST(rank() OVER (PARTITION BY productid, vendorid ORDER BY fromdate DESC) AS INTEGER) AS rnk
FROM (SELECT DISTINCT * FROM offer_price) t
"""

STOCK_BY_OFFER_SQL = """
SELECT productid, vendorid, CAST(sum(productcount) AS BIGINT) AS quantity
FROM (SELECT DISTINCT productid, vendorid, binid, productcount FROM bin_stock) s
GROUP BY 1, 2
"""

PRICE_CHANGE_LOG_SQL = """
WITH daily AS (SELECT productid, vendorid, fromdate, min(unitcost) AS price FROM offer_price GROUP BY 1, 2, 3),
lagged AS (SELECT *, lag(price) OVER (PARTITION BY productid, vendorid ORDER BY fromdate) AS previous FROM daily)
SELECT productid, vendorid, fromdate, price, previous,
       CASE WHEN previous IS NULL OR previous = 0 THEN NULL
            ELSE (CAST(price AS DOUBLE) - CAST(previous AS DOUBLE)) / CAST(previous AS DOUBLE) * 100 END AS change_pct
FROM lagged
"""

STOCK_VALUE_BY_CITY_SQL = """
WITH stock AS (SELECT DISTINCT s.productid, s.vendorid, s.binid, s.productcount, b.cityid
               FROM bin_stock s JOIN storage_bin b ON b.id = s.binid),
newest AS (SELECT productid, vendorid, max(fromdate) AS d FROM offer_price
           WHERE fromdate <= DATE '2023-06-30' GROUP BY 1, 2),
priced AS (SELECT o.productid, o.vendorid, min(o.unitcost) AS price FROM offer_price o
           JOIN newest n ON o.productid = n.productid AND o.vendorid = n.vendorid AND o.fromdate = n.d
           GROUP BY 1, 2)
SELECT s.cityid, (SELECT min(cityname) FROM storage_bin b WHERE b.cityid = s.cityid) AS cityname,
       CAST(sum(s.productcount) AS BIGINT) AS units,
       CAST(coalesce(sum(s.productcount * p.price), 0) AS DECIMAL(38,2)) AS value,
       CAST(sum(CASE WHEN p.price IS NULL THEN s.productcount ELSE 0 END) AS BIGINT) AS unpriced
FROM stock s LEFT JOIN priced p ON p.productid = s.productid AND p.vendorid = s.vendorid
GROUP BY s.cityid
"""
