"""Seeded bulk generation of sites, bins, stock, products and orders.

Each generated entity draws its random values from a hash of (seed, purpose, entity
key), so output depends only on the parameters and never on partitioning, task
order or retries.  Picking "a random row of table X" is done by numbering X's rows
1..k in a fixed order and equi-joining on a drawn number, which keeps the work
distributed: there is no driver-side list and no cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.codes import display_name, product_code
from stockroom.functions.draws import uniform_int
from stockroom.operators.pricing import prices_on_dates
from stockroom.operators.writes import assign_consecutive_ids
from stockroom.plans.enrich import type_category_links
from stockroom.schema import SEASON_ANY
from stockroom.sources.tables import Tables

SITES_PER_CITY = 3
STORES_PER_CITY = 2
BINS_PER_SITE = 100

# Order date mix within every run of 100 order ids: (first position, last position, date).
ORDER_DATE_MIX = (
    (1, 24, "2022-11-05"),
    (25, 49, "2022-12-18"),
    (50, 69, "2023-01-12"),
    (70, 100, "2022-12-05"),
)
# Status by order month: November orders are delivered, December orders paid, others confirmed.
STATUS_BY_MONTH = {11: "Доставлен", 12: "Оплачен"}
STATUS_OTHER = "Подтвержден"
DELIVERY_SLOT = "14:00-18:00"
DELIVERY_COST = "199.00"
LINES_PER_ORDER = 5
ORDER_NUMBER_PREFIX = "ASDFG"
PRICE_RANGE = (1, 5001)
STOCK_RANGE = (1, 101)


def numbered(df: DataFrame, order: list[str], col: str = "pick") -> tuple[DataFrame, int]:
    """Rows numbered 1..k in ``order`` (unique) and k."""
    out = assign_consecutive_ids(df, order, id_col=col)
    return out, out.count()


def generate_sites_bins(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(sites, bins): three sites per city, two stores and a depot, each with 100 bins.

    Site ids are (cityid - 1) * 3 + k and bin ids (warehouseid - 1) * 100 + b, so they
    are computed, not counted; bin labels are 'A<warehouse>B<n>' and never cut.
    """
    cities = t["storage_bin"].select("cityid", "cityname").distinct()
    k = F.explode(F.sequence(F.lit(1), F.lit(SITES_PER_CITY))).alias("k")
    sites = cities.select("cityid", "cityname", k).select(
        "cityid",
        ((F.col("cityid") - 1) * SITES_PER_CITY + F.col("k")).alias("warehouseid"),
        (F.col("k") <= STORES_PER_CITY).alias("isstore"),
        F.when(F.col("k") <= STORES_PER_CITY, F.concat(F.lit("Магазин "), F.col("k").cast("string")))
        .otherwise(F.lit("Склад")).alias("warehousename"),
        F.concat(F.col("cityname"), F.lit(", "), F.when(F.col("k") <= STORES_PER_CITY, "ул. Торговая, ")
                 .otherwise("ул. Складская, "), F.col("k").cast("string")).alias("address"),
    )
    b = F.explode(F.sequence(F.lit(1), F.lit(BINS_PER_SITE))).alias("b")
    bins = sites.select("cityid", "warehouseid", "isstore", b).select(
        "cityid", "warehouseid", "isstore",
        ((F.col("warehouseid") - 1) * BINS_PER_SITE + F.col("b")).alias("binid"),
        F.concat(F.lit("A"), F.col("warehouseid").cast("string"), F.lit("B"), F.col("b").cast("string")).alias("bin"),
    )
    return sites, bins


def generate_stock(t: Tables, seed: int) -> DataFrame:
    """One uniformly drawn offer per bin with a quantity drawn from 1..101."""
    offers, k = numbered(t["offer_price"].select("productid", "vendorid").distinct(), ["productid", "vendorid"])
    bins = t["storage_bin"].select(F.col("id").alias("binid")).distinct()
    draws = bins.select(
        "binid",
        uniform_int(seed, "stock-offer", F.col("binid"), 1, k).alias("pick"),
        uniform_int(seed, "stock-count", F.col("binid"), *STOCK_RANGE).cast("int").alias("productcount"),
    )
    return draws.join(offers, "pick").select("binid", "productid", "vendorid", "productcount")


def generate_products(t: Tables, n: int, seed: int, as_of: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """(products with their offer and price, category links) for ``n`` new products.

    Ids continue after the largest existing id.  Type, colour, size and vendor are
    drawn uniformly from their code lists; the price is a whole amount in 1..5001.
    """
    start = (t["product"].agg(F.max("id")).first()[0] or 0) + 1
    attrs = t["product_attr"].select("kind", "code", "name").dropDuplicates(["kind", "code"])
    attrs, _ = numbered(attrs, ["kind", "code"])
    spans = {r["kind"]: (r["lo"], r["hi"]) for r in
             attrs.groupBy("kind").agg(F.min("pick").alias("lo"), F.max("pick").alias("hi")).collect()}
    makers, n_makers = numbered(t["maker"].select(F.col("id").alias("vendorid")), ["vendorid"])

    ids = t.spark.range(start, start + n).select(F.col("id").cast("bigint"))
    picks = [ids["id"]]
    for kind in ("type", "colour", "size"):
        lo, hi = spans.get(kind, (None, None))
        draw = uniform_int(seed, f"product-{kind}", F.col("id"), lo, hi) if lo is not None else F.lit(None)
        picks.append(draw.alias(f"pick_{kind}"))
    picks.append(uniform_int(seed, "product-vendor", F.col("id"), 1, max(n_makers, 1)).alias("pick_vendor"))
    picks.append(uniform_int(seed, "product-price", F.col("id"), *PRICE_RANGE).alias("cost"))
    drawn = ids.select(*picks)

    def attr(kind: str, code_col: str, name_col: str) -> DataFrame:
        return attrs.where(F.col("kind") == kind).select(
            F.col("pick").alias(f"pick_{kind}"), F.col("code").alias(code_col), F.col("name").alias(name_col)
        )

    rows = (
        drawn.join(attr("type", "producttypeid", "type_name"), "pick_type", "left")
        .join(attr("colour", "colorid", "colour_name"), "pick_colour", "left")
        .join(attr("size", "productsizeid", "size_name"), "pick_size", "left")
        .join(makers.withColumnRenamed("pick", "pick_vendor"), "pick_vendor", "left")
    )
    products = rows.select(
        "id", product_code(F.col("id")).alias("productcode"),
        display_name(F.col("type_name"), F.col("colour_name")).alias("name"),
        "producttypeid", "colorid", "productsizeid", F.lit(SEASON_ANY).alias("season"), "vendorid",
        F.col("cost").cast("decimal(15,2)").alias("unitcost"),
        F.lit(as_of).cast("date").alias("fromdate"),
    )
    links = type_category_links(products.select("id", "producttypeid"), t["product_attr"])
    return products, links


def _order_date(pos: F.Column) -> F.Column:
    out = F.lit(None).cast("date")
    for lo, hi, day in reversed(ORDER_DATE_MIX):
        out = F.when(pos.between(lo, hi), F.lit(day).cast("date")).otherwise(out)
    return out


def _dated_orders(t: Tables, n: int) -> DataFrame:
    """Order ids 1..n with the date of their position within each run of 100 ids."""
    pos = F.pmod(F.col("id") - 1, F.lit(100)) + 1
    return t.spark.range(1, n + 1).select(F.col("id").cast("bigint"), _order_date(pos).alias("orderdate"))


def generate_order_lines(t: Tables, n: int, seed: int) -> DataFrame:
    """Five lines for each of ``n`` orders: uniformly drawn stocked offers at their price on the order date."""
    offers, n_offers = numbered(t["bin_stock"].select("productid", "vendorid").distinct(), ["productid", "vendorid"])
    line_no = F.explode(F.sequence(F.lit(1), F.lit(LINES_PER_ORDER))).alias("orderline")
    lines = _dated_orders(t, n).select(F.col("id").alias("salesorderid"), "orderdate", line_no).select(
        "salesorderid", "orderdate", F.col("orderline").cast("int"),
        uniform_int(seed, "order-offer", F.col("salesorderid") * 16 + F.col("orderline"), 1, max(n_offers, 1))
        .alias("pick"),
    ).join(offers, "pick").drop("pick")
    prices = prices_on_dates(t["offer_price"], lines.select("productid", "vendorid", F.col("orderdate").alias("day")))
    return lines.join(
        prices.withColumnRenamed("day", "orderdate"), ["productid", "vendorid", "orderdate"], "left"
    ).select(
        "salesorderid", "orderline", "productid", "vendorid", F.col("price").cast("decimal(13,2)").alias("unitcost"),
        F.lit(1).cast("smallint").alias("productcount"), F.lit(0).cast("smallint").alias("discountpercent"),
    )


def generate_order_headers(t: Tables, n: int, seed: int, lines: DataFrame) -> DataFrame:
    """Headers of ``n`` orders with uniformly drawn customers.

    The price sums the order's ``lines`` (NULL if one has no price) and the total adds the delivery cost.
    """
    customers, n_customers = numbered(t["customer_account"].select(F.col("id").alias("customerid")), ["customerid"])
    pick = uniform_int(seed, "order-customer", F.col("id"), 1, max(n_customers, 1))
    heads = _dated_orders(t, n).withColumn("pick", pick).join(customers, "pick", "left").drop("pick")
    month = F.month("orderdate")
    status = F.lit(STATUS_OTHER)
    for m, label in STATUS_BY_MONTH.items():
        status = F.when(month == m, F.lit(label)).otherwise(status)
    sums = lines.groupBy("salesorderid").agg(
        F.sum("unitcost").alias("_sum"), F.max(F.col("unitcost").isNull().cast("int")).alias("_missing")
    )
    price = F.when(F.col("_missing") == 1, F.lit(None)).otherwise(F.col("_sum")).cast("decimal(15,2)")
    cost = F.lit(DELIVERY_COST).cast("decimal(13,2)")
    return heads.join(sums.withColumnRenamed("salesorderid", "id"), "id", "left").select(
        "id", F.concat(F.lit(ORDER_NUMBER_PREFIX), F.col("id").cast("string")).alias("ordernumber"),
        "orderdate", status.alias("orderstatus"), "customerid",
        F.date_add("orderdate", 1).alias("deliverydate"), F.lit(DELIVERY_SLOT).alias("deliverytimeinterval"),
        cost.alias("deliverycost"), price.alias("price"), (price + cost).cast("decimal(15,2)").alias("total"),
    )


GENERATE_SITES_BINS_SQL = """
WITH cities AS (SELECT DISTINCT cityid FROM storage_bin),
sites AS (SELECT cityid, (cityid - 1) * 3 + k AS warehouseid, k <= 2 AS isstore
          FROM cities, range(1, 4) t(k))
SELECT cityid, warehouseid, isstore, (warehouseid - 1) * 100 + b AS binid,
       'A' || CAST(warehouseid AS VARCHAR) || 'B' || CAST(b AS VARCHAR) AS bin
FROM sites, range(1, 101) u(b)
"""
