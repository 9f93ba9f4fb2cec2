"""Site, vendor and order reports.

Each report narrows a fact table (stock, prices or order lines) with pushed-down
equality filters first and joins the fixed-size site, product and vendor tables
afterwards, so the work is proportional to the rows that match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.joins import label_offers
from stockroom.operators.orders import current_orders, distinct_lines
from stockroom.operators.pricing import prices_in_force
from stockroom.operators.stock import city_bins, distinct_stock
from stockroom.sources.tables import Tables


def products_by_age_size(t: Tables, category_id: int, age: str, size: str) -> DataFrame:
    """Products linked directly to ``category_id`` whose size has this name and age."""
    sizes = t["product_attr"].where(
        (F.col("kind") == "size") & (F.col("name") == F.lit(size)) & (F.col("age") == F.lit(age))
    ).select(F.col("code").alias("productsizeid"))
    return (
        t["product"].where(F.array_contains("category_ids", F.lit(category_id)))
        .join(sizes, "productsizeid", "left_semi").select("id", "name")
    )


def product_availability(t: Tables, city_id: int, vendor_id: int, product_name: str) -> DataFrame:
    """One row per bin in the city holding the vendor's product of that exact name."""
    named = t["product"].where(F.col("name") == F.lit(product_name)).select(
        F.col("id").alias("productid"), F.col("name").alias("product")
    )
    stock = (
        distinct_stock(t["bin_stock"].where(F.col("vendorid") == F.lit(vendor_id)))
        .join(city_bins(t["storage_bin"], city_id=city_id), "binid", "left_semi")
    )
    vendor = t["maker"].select(F.col("id").alias("vendorid"), F.col("name").alias("vendor"))
    return stock.join(named, "productid").join(vendor, "vendorid").select(
        "product", "vendor", "productid", "binid", "productcount"
    )


def _sites(t: Tables) -> DataFrame:
    return t["storage_bin"].select("warehouseid", "warehousename", "address", "cityid", "isstore") \
        .dropDuplicates(["warehouseid"])


def warehouse_addresses(t: Tables, city_id: int, name: str) -> DataFrame:
    """Sites of a city carrying exactly this site name, with their addresses."""
    named = t["storage_bin"].where((F.col("cityid") == F.lit(city_id)) & (F.col("warehousename") == F.lit(name)))
    # Bins of one site may carry different names, so the name is looked for before the site's rows become one.
    return named.select("warehouseid", "warehousename", "address").dropDuplicates(["warehouseid"])


def stores_with_product(t: Tables, city_id: int, product_name: str) -> DataFrame:
    """Stores (never depots) of a city with units of a product of that exact name."""
    named = t["product"].where(F.col("name") == F.lit(product_name)).select(F.col("id").alias("productid"))
    held = (
        t["bin_stock"].where(F.col("productcount") > 0).join(named, "productid", "left_semi")
        .select("binid")
    )
    bins = t["storage_bin"].where(
        (F.col("cityid") == F.lit(city_id)) & F.col("isstore")
    ).select(F.col("id").alias("binid"), "warehouseid", "warehousename", "address")
    return bins.join(held, "binid", "left_semi").dropDuplicates(["warehouseid"]) \
        .select("warehouseid", "warehousename", "address")


def product_bins(t: Tables, city_id: int, warehouse_id: int, product_id: int) -> DataFrame:
    """Bins of one site holding a product (any vendor, any count)."""
    held = t["bin_stock"].where(F.col("productid") == F.lit(product_id)).select("binid")
    bins = t["storage_bin"].where(
        (F.col("cityid") == F.lit(city_id)) & (F.col("warehouseid") == F.lit(warehouse_id))
    ).select(F.col("id").alias("binid"), "bin")
    return bins.join(held, "binid", "left_semi")


def product_vendors(t: Tables, product_id: int) -> DataFrame:
    """Vendors with a price row for the product."""
    offers = t["offer_price"].where(F.col("productid") == F.lit(product_id)).select(F.col("vendorid").alias("id"))
    return t["maker"].join(offers, "id", "left_semi").select(F.col("id").alias("vendorid"), "name")


def vendor_products(t: Tables, vendor_id: int) -> DataFrame:
    """Products with a price row from the vendor."""
    offers = t["offer_price"].where(F.col("vendorid") == F.lit(vendor_id)).select(F.col("productid").alias("id"))
    return t["product"].join(offers, "id", "left_semi").select(F.col("id").alias("productid"), "name")


def store_assortment(t: Tables, city_id: int, warehouse_id: int, as_of) -> DataFrame:
    """A site's price list: each offer stocked there with its price in force on ``as_of``."""
    bins = city_bins(t["storage_bin"], city_id=city_id, warehouse_id=warehouse_id)
    offers = t["bin_stock"].join(bins, "binid", "left_semi").select("productid", "vendorid").distinct()
    stocked = t["offer_price"].join(offers, ["productid", "vendorid"], "left_semi")  # only their prices are ranked
    priced = offers.join(prices_in_force(stocked, as_of), ["productid", "vendorid"])
    return label_offers(priced, t["product"], t["maker"]).select(
        "productid", "product", "vendorid", "vendor", F.col("price").alias("unitcost")
    )


def _stock_report(t: Tables, stock: DataFrame, bins: DataFrame) -> DataFrame:
    sites = bins.select(
        F.col("id").alias("binid"), "bin", "cityname", "warehouseid", "warehousename", "isstore"
    )
    names = t["product"].select(F.col("id").alias("productid"), F.col("name").alias("product"))
    return distinct_stock(stock).join(sites, "binid").join(names, "productid").select(
        "product", "productid", "vendorid", "cityname", "warehouseid", "warehousename", "isstore",
        "binid", "bin", "productcount",
    )


def vendor_stock_report(t: Tables, vendor_id: int) -> DataFrame:
    """One vendor's stock across every city, site and bin."""
    stock = t["bin_stock"].where(F.col("vendorid") == F.lit(vendor_id))
    return _stock_report(t, stock, t["storage_bin"])


def store_stock_report(t: Tables, city_id: int, warehouse_id: int) -> DataFrame:
    """All stock at one site, bin by bin, across vendors."""
    bins = t["storage_bin"].where(
        (F.col("cityid") == F.lit(city_id)) & (F.col("warehouseid") == F.lit(warehouse_id))
    )
    stock = t["bin_stock"].join(bins.select(F.col("id").alias("binid")), "binid", "left_semi")
    return _stock_report(t, stock, bins)


def order_details(t: Tables, order_id: int) -> DataFrame:
    """Lines of one order with product and vendor names, stored unit cost and discount."""
    lines = distinct_lines(t["order_line"].where(F.col("salesorderid") == F.lit(order_id)))
    number = (
        t["shop_order"].where(F.col("id") == F.lit(order_id))
        .select(F.col("id").alias("salesorderid"), "ordernumber").dropDuplicates(["salesorderid"])
    )
    return label_offers(lines.join(number, "salesorderid"), t["product"], t["maker"]).select(
        "ordernumber", "orderline", "product", "vendor", "unitcost", "productcount", "discountpercent"
    )


def customer_orders(t: Tables, customer_id: int) -> DataFrame:
    """Orders whose current version belongs to the customer."""
    versions = t["shop_order"].select("id", "changed_at", "orderstatus", "customerid", "ordernumber")
    return current_orders(versions).where(F.col("customerid") == F.lit(customer_id)).select("id", "ordernumber")


_P1 = "(SELECT * FROM product WHERE id = 1)"

PRODUCTS_BY_AGE_SIZE_SQL = f"""
WITH p1 AS {_P1},
args AS (SELECT p1.category_ids[1] AS cid, a.age, a.name AS size FROM p1
         JOIN product_attr a ON a.kind = 'size' AND a.code = p1.productsizeid LIMIT 1)
SELECT DISTINCT p.id, p.name FROM product p, args
WHERE list_contains(p.category_ids, args.cid)
  AND p.productsizeid IN (SELECT code FROM product_attr a WHERE a.kind = 'size'
                          AND a.name = args.size AND a.age = args.age)
"""

PRODUCT_AVAILABILITY_SQL = """
SELECT p.name AS product, m.name AS vendor, s.productid, s.binid, s.productcount
FROM (SELECT DISTINCT productid, vendorid, binid, productcount FROM bin_stock WHERE vendorid = 7) s
JOIN product p ON p.id = s.productid AND p.name = (SELECT name FROM product WHERE id = 1)
JOIN maker m ON m.id = s.vendorid
WHERE s.binid IN (SELECT id FROM storage_bin WHERE cityid = 1)
"""

WAREHOUSE_ADDRESSES_SQL = """
SELECT warehouseid, any_value(warehousename) AS warehousename, any_value(address) AS address
FROM storage_bin
WHERE cityid = 1 AND warehousename = (SELECT min(warehousename) FROM storage_bin WHERE warehouseid = 1)
GROUP BY warehouseid
"""

STORES_WITH_PRODUCT_SQL = """
SELECT warehouseid, any_value(warehousename) AS warehousename, any_value(address) AS address
FROM storage_bin b
WHERE b.cityid = 1 AND b.isstore AND b.id IN (
  SELECT binid FROM bin_stock WHERE productcount > 0
    AND productid IN (SELECT id FROM product WHERE name = (SELECT name FROM product WHERE id = 1)))
GROUP BY warehouseid
"""

PRODUCT_BINS_SQL = """
SELECT id AS binid, bin FROM storage_bin
WHERE cityid = 1 AND warehouseid = 1 AND id IN (SELECT binid FROM bin_stock WHERE productid = 1)
"""

PRODUCT_VENDORS_SQL = """
SELECT id AS vendorid, name FROM maker WHERE id IN (SELECT vendorid FROM offer_price WHERE productid = 1)
"""

VENDOR_PRODUCTS_SQL = """
SELECT id AS productid, name FROM product WHERE id IN (SELECT productid FROM offer_price WHERE vendorid = 7)
"""

STORE_ASSORTMENT_SQL = """
WITH offers AS (SELECT DISTINCT productid, vendorid FROM bin_stock
                WHERE binid IN (SELECT id FROM storage_bin WHERE cityid = 1 AND warehouseid = 1)),
op AS (SELECT DISTINCT productid, vendorid, unitcost, fromdate FROM offer_price WHERE fromdate <= DATE '2023-06-30'),
newest AS (SELECT productid, vendorid, max(fromdate) AS d FROM op GROUP BY 1, 2),
priced AS (SELECT DISTINCT op.productid, op.vendorid, op.unitcost FROM op JOIN newest n
           ON op.productid = n.productid AND op.vendorid = n.vendorid AND op.fromdate = n.d)
SELECT o.productid, p.name AS product, o.vendorid, m.name AS vendor, pr.unitcost
FROM offers o JOIN priced pr ON pr.productid = o.productid AND pr.vendorid = o.vendorid
JOIN product p ON p.id = o.productid JOIN maker m ON m.id = o.vendorid
"""

_STOCK_REPORT = """
SELECT p.name AS product, s.productid, s.vendorid, b.cityname, b.warehouseid, b.warehousename, b.isstore,
       s.binid, b.bin, s.productcount
FROM (SELECT DISTINCT productid, vendorid, binid, productcount FROM bin_stock) s
JOIN storage_bin b ON b.id = s.binid JOIN product p ON p.id = s.productid
"""

VENDOR_STOCK_REPORT_SQL = _STOCK_REPORT + " WHERE s.vendorid = 7"

STORE_STOCK_REPORT_SQL = _STOCK_REPORT + " WHERE b.cityid = 1 AND b.warehouseid = 1"

_CURRENT = """
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC,
          coalesce(list_position(['Новый','Подтвержден','Оплачен','Доставлен','Отменен'], orderstatus), 0) DESC) AS rn
        FROM shop_order) WHERE rn = 1)"""

CUSTOMER_ORDERS_SQL = f"""
WITH {_CURRENT}
SELECT id, ordernumber FROM cur WHERE customerid = 1
"""

ORDER_DETAILS_SQL = """
WITH o AS (SELECT salesorderid FROM order_line WHERE productid = 1 LIMIT 1)
SELECT s.ordernumber, l.orderline, p.name AS product, m.name AS vendor, l.unitcost, l.productcount,
       l.discountpercent
FROM (SELECT DISTINCT * FROM order_line WHERE salesorderid = (SELECT salesorderid FROM o)) l
JOIN (SELECT DISTINCT id, ordernumber FROM shop_order) s ON s.id = l.salesorderid
JOIN product p ON p.id = l.productid JOIN maker m ON m.id = l.vendorid
"""
