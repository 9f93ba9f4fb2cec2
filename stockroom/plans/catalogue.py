"""Catalogue queries: what is in stock where, and at what price.

All listings share one plan shape: de-duplicate stock, restrict it to the wanted
bins and products with semi joins, sum units per offer, join the offer's price in
force (both sides are clustered on the offer key, so that join adds no shuffle),
then add product and vendor names.  Filters on products are applied to the stock
rows before the aggregate so the shuffle carries only rows that can survive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.hierarchy import category_subtree as _subtree_nodes
from stockroom.operators.hierarchy import products_in_subtree, subtree_ids
from stockroom.operators.joins import label_offers, small_result
from stockroom.operators.ordering import flag_sort_keys, paginate
from stockroom.operators.pricing import OFFER, as_of_date, prices_in_force
from stockroom.operators.stock import city_bins, distinct_stock, offer_totals, stock_by_offer, stock_in_bins
from stockroom.sources.tables import Tables

LISTING_COLUMNS = ("productid", "product", "vendorid", "vendor", "price", "quantity")
Day = str | dt.date | None


def _given(value):
    """Text filters are off when NULL or empty."""
    return None if value is None or value == "" else value


PRICE_MODES = ("latest", "global_latest", "all_effective")


def _prices(t: Tables, as_of: Day, price_mode: str) -> DataFrame:
    """Prices to list per offer: productid, vendorid, price, fromdate.

    'latest' (the default) is each offer's price in force.  'all_effective' lists every
    distinct price already in force, past ones included, and 'global_latest' keeps
    only offers priced on the newest price date of the whole listing; both are the
    shop's legacy answers.
    """
    if price_mode == "all_effective":
        return (
            t["offer_price"].where(F.col("fromdate") <= as_of_date(as_of))
            .select(*OFFER, F.col("unitcost").alias("price"), "fromdate").dropDuplicates([*OFFER, "price"])
        )
    if price_mode in ("latest", "global_latest"):
        return prices_in_force(t["offer_price"], as_of)
    raise ValueError(f"price_mode must be one of {PRICE_MODES}")


def _listing(t: Tables, stock: DataFrame | None, as_of: Day, maker: DataFrame | None = None,
             price_mode: str = "latest", held: DataFrame | None = None) -> DataFrame:
    """Listing rows from raw stock rows already narrowed to the wanted bins and products
    (or from units per offer already summed, ``held``)."""
    held = offer_totals(stock) if held is None else held
    # Only the prices of stocked offers are ranked.
    offered = t["offer_price"].join((held if stock is None else stock).select(*OFFER), list(OFFER), "left_semi")
    rows = held.join(_prices(t.with_table("offer_price", offered), as_of, price_mode), list(OFFER))
    if price_mode == "global_latest":
        # An equi-join on the single newest date, not a cross join with it.
        newest = rows.agg(F.max("fromdate").alias("fromdate"))
        rows = rows.join(newest, "fromdate")
    rows = rows.select(*OFFER, "quantity", "price")
    rows = label_offers(rows, t["product"], t["maker"] if maker is None else maker)
    return rows.select(
        F.col("productid").cast("bigint"), "product", F.col("vendorid").cast("bigint"), "vendor",
        F.col("price").cast("decimal(15,2)"), F.col("quantity").cast("bigint"),
    )


def _by_name(df: DataFrame) -> DataFrame:
    return df.orderBy("product", "vendor", "productid", "vendorid", "price")


def city_stock(t: Tables, city: str, product_id: int = 0, as_of: Day = None,
               price_mode: str = "latest") -> DataFrame:
    """Every offer stocked in ``city`` with its units there and its price in force.

    ``product_id`` 0 lists all products.  Sorted by product name, then vendor name,
    in binary order.
    """
    stock = t["bin_stock"]
    if product_id:
        stock = stock.where(F.col("productid") == F.lit(product_id))
    stock = stock_in_bins(stock, city_bins(t["storage_bin"], city=city))
    return _by_name(_listing(t, stock, as_of, price_mode=price_mode))


def category_subtree(t: Tables, name: str) -> DataFrame:
    """Every category named exactly ``name`` and all of its descendants (unordered)."""
    return _subtree_nodes(t.spark, t["category_tree"], name)


def _products_under(t: Tables, category: str) -> DataFrame:
    return products_in_subtree(t["product"], subtree_ids(t.spark, t["category_tree"], category))


def _held_per_link(t: Tables, stock: DataFrame, category: str) -> DataFrame:
    """Units per offer counting each stock row once per product link inside the subtree,
    the legacy answer (a product linked twice counts twice)."""
    links = t["product"].select(F.col("id").alias("productid"), F.explode("category_ids").alias("id"))
    inside = links.join(small_result(subtree_ids(t.spark, t["category_tree"], category)), "id", "left_semi") \
        .distinct()
    return stock_by_offer(distinct_stock(stock).join(inside.select("productid"), "productid"))


def _category_rows(t: Tables, city: str, category: str, as_of: Day, count_per_link: bool = False,
                   price_mode: str = "latest") -> DataFrame:
    stock = stock_in_bins(t["bin_stock"], city_bins(t["storage_bin"], city=city))
    if count_per_link:
        return _listing(t, None, as_of, price_mode=price_mode, held=_held_per_link(t, stock, category))
    stock = stock.join(_products_under(t, category), "productid", "left_semi")
    return _listing(t, stock, as_of, price_mode=price_mode)


def category_listing(t: Tables, city: str, category: str, as_of: Day = None, count_per_link: bool = False,
                     price_mode: str = "latest") -> DataFrame:
    """Offers stocked in ``city`` whose product is linked into the ``category`` subtree.

    A product with several links in the subtree counts its stock once (a semi join on
    the product id) unless ``count_per_link``.  Sorted by product name, then vendor name.
    """
    return _by_name(_category_rows(t, city, category, as_of, count_per_link, price_mode))


def _attribute_products(t: Tables, kind: str, name: str, code_col: str) -> DataFrame:
    attrs = t["product_attr"].where((F.col("kind") == kind) & (F.col("name") == F.lit(name)))
    return attrs.select(F.col("code").alias(code_col))


def product_search(t: Tables, city: str | None = None, category: str | None = None,
                   min_price=None, max_price=None, vendor: str | None = None,
                   product_type: str | None = None, season: str | None = None,
                   size: str | None = None, colour: str | None = None, as_of: Day = None,
                   price_mode: str = "latest") -> DataFrame:
    """Faceted search over stocked offers; every facet is optional.

    Without a city, stock in every known bin counts.  Attribute facets match the
    attribute's name exactly; an unknown value gives no rows.  The price band applies
    only when ``max_price`` is positive and is tested on the price in force.
    Unordered.
    """
    city, category, vendor = _given(city), _given(category), _given(vendor)
    product_type, season, size, colour = map(_given, (product_type, season, size, colour))

    stock = t["bin_stock"]
    bins = t["storage_bin"]
    stock = stock_in_bins(stock, city_bins(bins, city=city) if city else bins.select(F.col("id").alias("binid")))

    products = None
    if season is not None or product_type is not None or size is not None or colour is not None:
        products = t["product"]
        if season is not None:
            products = products.where(F.col("season") == F.lit(season))
        for kind, value, code_col in (("type", product_type, "producttypeid"),
                                      ("size", size, "productsizeid"),
                                      ("colour", colour, "colorid")):
            if value is not None:
                products = products.join(_attribute_products(t, kind, value, code_col), code_col, "left_semi")
        products = products.select(F.col("id").alias("productid"))
    if category is not None:
        under = _products_under(t, category)
        products = under if products is None else products.join(under, "productid", "left_semi")
    if products is not None:
        stock = stock.join(products, "productid", "left_semi")

    maker = t["maker"]
    if vendor is not None:
        maker = maker.where(F.col("name") == F.lit(vendor))
        stock = stock.join(maker.select(F.col("id").alias("vendorid")), "vendorid", "left_semi")

    rows = _listing(t, stock, as_of, maker=maker, price_mode=price_mode)
    if max_price is not None and max_price > 0:
        band = F.col("price") <= F.lit(max_price)
        if min_price is not None:
            band = band & (F.col("price") >= F.lit(min_price))
        rows = rows.where(band)
    return rows


def product_search_page(t: Tables, by_name: bool | None = None, by_price: bool | None = None,
                        by_vendor: bool | None = None, page: int | None = None,
                        per_page: int | None = None, **filters) -> DataFrame:
    """Faceted search sorted by the chosen flags, cut to one page when both are positive."""
    rows = product_search(t, **filters)
    return paginate(rows, flag_sort_keys(by_name, by_price, by_vendor), page, per_page)


def listing_below_price_with_size(t: Tables, city: str, category: str, as_of: Day = None,
                                  below=1000) -> DataFrame:
    """Category listing rows cheaper than ``below`` with the product's size and age.

    Sizes come from product_attr rows of kind 'size'; products without a known size
    drop out.  Sorted by price, then productid and vendorid.
    """
    listing = _category_rows(t, city, category, as_of).where(F.col("price") < F.lit(below))
    sizes = (
        t["product_attr"].where(F.col("kind") == "size")
        .select(F.col("code").alias("productsizeid"), F.col("name").alias("size"), "age")
        .dropDuplicates(["productsizeid"])
    )
    product_size = t["product"].select(F.col("id").alias("productid"), "productsizeid")
    rows = listing.join(product_size, "productid").join(sizes, "productsizeid")
    return rows.select(
        "productid", "product", "vendor", "price", "quantity", "size", "age", "vendorid"
    ).orderBy("price", "productid", "vendorid")


# Reference SQL (DuckDB dialect) for the standard demonstration calls, used by the
# test-suite to check the DataFrame plans against an independent engine.
_CITY1 = "(SELECT min(cityname) FROM storage_bin WHERE cityid = 1)"
_PRICED = """
op AS (SELECT DISTINCT productid, vendorid, unitcost, fromdate FROM offer_price
       WHERE fromdate <= DATE '2023-06-30'),
newest AS (SELECT productid, vendorid, max(fromdate) AS d FROM op GROUP BY 1, 2),
priced AS (SELECT DISTINCT op.productid, op.vendorid, op.unitcost AS price
           FROM op JOIN newest n ON op.productid = n.productid AND op.vendorid = n.vendorid
           AND op.fromdate = n.d),
stock AS (SELECT DISTINCT productid, vendorid, binid, productcount FROM bin_stock)"""
_SUBTREE = """
sub(id, seen) AS (
  SELECT id, [id] FROM category_tree WHERE name = 'Одежда для девочек'
  UNION ALL
  SELECT c.id, list_append(s.seen, c.id) FROM sub s JOIN category_tree c ON c.parentid = s.id
  WHERE NOT list_contains(s.seen, c.id)),
under AS (SELECT DISTINCT p.id AS productid FROM product p, unnest(p.category_ids) AS u(cid)
          WHERE u.cid IN (SELECT id FROM sub))"""
_LISTING = """
SELECT h.productid, p.name AS product, h.vendorid, m.name AS vendor, pr.price, h.quantity
FROM held h JOIN priced pr ON pr.productid = h.productid AND pr.vendorid = h.vendorid
JOIN product p ON p.id = h.productid JOIN maker m ON m.id = h.vendorid"""

CITY_STOCK_SQL = f"""
WITH {_PRICED},
held AS (SELECT productid, vendorid, CAST(sum(productcount) AS BIGINT) AS quantity FROM stock
         WHERE binid IN (SELECT id FROM storage_bin WHERE cityname = {_CITY1}) GROUP BY 1, 2)
{_LISTING}
ORDER BY product, vendor, productid, vendorid, price
"""

CATEGORY_SUBTREE_SQL = """
WITH RECURSIVE sub(id, seen) AS (
  SELECT id, [id] FROM category_tree WHERE name = 'Обувь'
  UNION ALL
  SELECT c.id, list_append(s.seen, c.id) FROM sub s JOIN category_tree c ON c.parentid = s.id
  WHERE NOT list_contains(s.seen, c.id))
SELECT id, parentid, fullname FROM category_tree WHERE id IN (SELECT id FROM sub)
"""

CATEGORY_LISTING_SQL = f"""
WITH RECURSIVE {_SUBTREE}, {_PRICED},
held AS (SELECT productid, vendorid, CAST(sum(productcount) AS BIGINT) AS quantity FROM stock
         WHERE binid IN (SELECT id FROM storage_bin WHERE cityname = {_CITY1})
           AND productid IN (SELECT productid FROM under) GROUP BY 1, 2)
{_LISTING}
ORDER BY product, vendor, productid, vendorid, price
"""

_SEARCH_SQL = f"""
WITH RECURSIVE {_SUBTREE}, {_PRICED},
held AS (SELECT productid, vendorid, CAST(sum(productcount) AS BIGINT) AS quantity FROM stock
         WHERE binid IN (SELECT id FROM storage_bin) {{where}} GROUP BY 1, 2)
SELECT * FROM ({_LISTING}) r {{band}}
"""

PRODUCT_SEARCH_SQL = _SEARCH_SQL.format(
    where="""AND productid IN (SELECT productid FROM under)
           AND productid IN (SELECT p.id FROM product p JOIN product_attr a
                             ON a.kind = 'colour' AND a.code = p.colorid AND a.name = 'синий')""",
    band="WHERE price <= 1000",
)

PRODUCT_SEARCH_SQL_UNFILTERED = _SEARCH_SQL.format(where="", band="")

PRODUCT_SEARCH_PAGE_SQL = PRODUCT_SEARCH_SQL_UNFILTERED + """
ORDER BY price, product, vendor, productid, vendorid LIMIT 20 OFFSET 20
"""

LISTING_BELOW_PRICE_WITH_SIZE_SQL = f"""
WITH RECURSIVE {_SUBTREE}, {_PRICED},
held AS (SELECT productid, vendorid, CAST(sum(productcount) AS BIGINT) AS quantity FROM stock
         WHERE binid IN (SELECT id FROM storage_bin WHERE cityname = {_CITY1})
           AND productid IN (SELECT productid FROM under) GROUP BY 1, 2),
sizes AS (SELECT code, any_value(name) AS size, any_value(age) AS age FROM product_attr
          WHERE kind = 'size' GROUP BY code)
SELECT l.productid, l.product, l.vendor, l.price, l.quantity, s.size, s.age, l.vendorid
FROM ({_LISTING}) l JOIN product p ON p.id = l.productid JOIN sizes s ON s.code = p.productsizeid
WHERE l.price < 1000
ORDER BY l.price, l.productid, l.vendorid
"""

CITY_STOCK_GLOBAL_LATEST_SQL = f"""
WITH {_PRICED},
held AS (SELECT productid, vendorid, CAST(sum(productcount) AS BIGINT) AS quantity FROM stock
         WHERE binid IN (SELECT id FROM storage_bin WHERE cityname = {_CITY1}) GROUP BY 1, 2),
n AS (SELECT max(op.fromdate) AS d FROM op JOIN held h ON h.productid = op.productid AND h.vendorid = op.vendorid)
SELECT DISTINCT h.productid, p.name AS product, h.vendorid, m.name AS vendor, op.unitcost AS price, h.quantity
FROM held h JOIN op ON op.productid = h.productid AND op.vendorid = h.vendorid AND op.fromdate = (SELECT d FROM n)
JOIN product p ON p.id = h.productid JOIN maker m ON m.id = h.vendorid
"""

CATEGORY_LISTING_PER_LINK_SQL = f"""
WITH RECURSIVE {_SUBTREE}, {_PRICED},
links AS (SELECT productid, count(*) AS n FROM (
            SELECT DISTINCT p.id AS productid, u.cid FROM product p, unnest(p.category_ids) AS u(cid)
            WHERE u.cid IN (SELECT id FROM sub)) GROUP BY 1),
held AS (SELECT s.productid, s.vendorid, CAST(sum(s.productcount) * any_value(l.n) AS BIGINT) AS quantity
         FROM stock s JOIN links l ON l.productid = s.productid
         WHERE s.binid IN (SELECT id FROM storage_bin WHERE cityname = {_CITY1}) GROUP BY 1, 2)
{_LISTING}
"""
