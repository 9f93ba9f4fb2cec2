"""Effective-dated offer prices: the as-of lookup, price ranks and price changes.

An offer is a (productid, vendorid) pair.  A price row applies from its fromdate
onward, so the price in force on a day D is the one with the greatest
fromdate <= D.  Every lookup here returns rows clustered on the offer key, so
joining them to stock totals or anything else keyed by offer adds no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFFER = ("productid", "vendorid")


def as_of_date(value: str | dt.date | None = None) -> Column:
    """The lookup day as a DATE column; today when no day is given."""
    if value is None:
        return F.current_date()
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def prices_in_force(offer_price: DataFrame, as_of: str | dt.date | None = None,
                    ties: str = "all") -> DataFrame:
    """Price of every offer on day ``as_of``: productid, vendorid, price, fromdate.

    Only rows with fromdate <= as_of are read (the filter reaches the Parquet scan).
    Within each offer the newest date wins.  With ``ties='all'`` every distinct
    unitcost on that date gives its own row; with ``ties='lowest'`` the lowest one is
    kept.  Offers with no price in force give no row.

    Repeated price rows are collapsed first by a partial aggregate inside each task
    (copies of the newest row would all survive a rank filter), so the window over
    each offer sees one row per distinct (date, price); its rank filter is planned as
    a window group limit that keeps only the newest rows per task before its shuffle.
    """
    in_force = offer_price.where(F.col("fromdate") <= as_of_date(as_of)) \
        .select(*OFFER, "unitcost", "fromdate").dropDuplicates()
    newest = Window.partitionBy(*OFFER).orderBy(F.col("fromdate").desc())
    top = in_force.withColumn("_rnk", F.rank().over(newest)).where(F.col("_rnk") == 1)
    if ties == "lowest":
        # Same partitioning as the window, so this aggregate adds no shuffle.
        return top.groupBy(*OFFER).agg(
            F.min("unitcost").alias("price"), F.max("fromdate").alias("fromdate")
        )
    if ties != "all":
        raise ValueError(f"unknown ties mode {ties!r}")
    return top.select(*OFFER, F.col("unitcost").alias("price"), "fromdate")


def prices_on_dates(offer_price: DataFrame, days: DataFrame, day_col: str = "day") -> DataFrame:
    """Lowest price in force of every offer on each of several days.

    ``days`` holds (productid, vendorid, day) requests.  Each request is joined to the
    offer's price rows up to that day, and the newest (then lowest) one is kept:
    productid, vendorid, day, price.  Requests with no price in force get NULL.
    """
    req = days.select(*OFFER, day_col).distinct()
    prices = offer_price.select(*OFFER, "fromdate", "unitcost").dropDuplicates()
    cand = req.join(prices, list(OFFER)).where(
        F.col("fromdate") <= F.col(day_col)
    )
    newest = Window.partitionBy(*OFFER, day_col).orderBy(F.col("fromdate").desc())
    priced = (
        cand.withColumn("_rnk", F.rank().over(newest)).where(F.col("_rnk") == 1)
        .groupBy(*OFFER, day_col).agg(F.min("unitcost").alias("price"))
    )
    return req.join(priced, [*OFFER, day_col], "left")


def prices_around(offer_price: DataFrame, requests: DataFrame) -> DataFrame:
    """For each requested (productid, vendorid, day): ``price`` in force, ``next_date`` of a price after it, ``next_price``.

    The lowest price of a date counts.  Requests and prices of an offer are merged into one row
    a day and read off in date order, so no request is paired with a whole price history.
    """
    dated = offer_price.select(*OFFER, F.col("fromdate").alias("day"), "unitcost", F.lit(False).alias("_asked"))
    asked = requests.select(*OFFER, "day", F.lit(None).cast("decimal(15,2)").alias("unitcost"), F.lit(True).alias("_asked"))
    days = dated.unionByName(asked).groupBy(*OFFER, "day").agg(
        F.min("unitcost").alias("_cost"), F.max("_asked").alias("_asked"))
    on_day = F.when(F.col("_cost").isNotNull(), F.struct("day", "_cost"))
    by_day = Window.partitionBy(*OFFER).orderBy("day")
    return days.select(
        *OFFER, "day", "_asked",
        F.last("_cost", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("price"),
        F.first(on_day, ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("_next"),
    ).where("_asked").select(*OFFER, "day", "price", F.col("_next.day").alias("next_date"), F.col("_next._cost").alias("next_price"))


def rank_prices(offer_price: DataFrame) -> DataFrame:
    """Each distinct price row with its rank among the offer's rows, newest first.

    Rows of one offer on the same date share a rank and ranks can skip (SQL RANK).
    Repeats are collapsed inside each task before the window's shuffle on the offer.
    """
    distinct = offer_price.dropDuplicates()
    newest = Window.partitionBy(*OFFER).orderBy(F.col("fromdate").desc())
    return distinct.withColumn("rnk", F.rank().over(newest))


def price_changes(offer_price: DataFrame) -> DataFrame:
    """Successive daily prices of each offer with the change against the previous one.

    The day's price is the lowest unitcost on that date.  ``change_pct`` is a double,
    NULL for the first date or when the previous price is 0.
    """
    daily = offer_price.groupBy(*OFFER, "fromdate").agg(F.min("unitcost").alias("price"))
    by_date = Window.partitionBy(*OFFER).orderBy("fromdate")
    prev = F.lag("price").over(by_date)
    return daily.select(
        *OFFER, "fromdate", "price", prev.alias("previous")
    ).withColumn(
        "change_pct",
        F.when(
            F.col("previous").isNotNull() & (F.col("previous") != 0),
            (F.col("price") - F.col("previous")).cast("double")
            / F.col("previous").cast("double") * F.lit(100.0),
        ),
    )
