"""The catalogue queries as SQL table functions.

SQL users call ``city_stock``, ``category_subtree`` and ``category_listing`` in
``FROM``, nest them (``category_listing`` itself calls ``category_subtree``) and join
their results.  The functions are Spark SQL functions returning tables, so Catalyst
inlines their bodies into the calling query and optimises the whole statement: a
join between two calls is planned like any other join.

The subtree function walks the whole category closure (the tree is fixed-size
master data) and filters by name afterwards, because a function parameter cannot
be referenced inside a recursive query's anchor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.sources.tables import Tables

CATALOGUE_TABLES = ("storage_bin", "bin_stock", "offer_price", "product", "maker", "category_tree")

LISTING_TYPE = (
    "productid BIGINT, product STRING, vendorid BIGINT, vendor STRING, price DECIMAL(15,2), quantity BIGINT"
)

CATEGORY_SUBTREE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION category_subtree(in_name STRING)
RETURNS TABLE (id BIGINT, parentid BIGINT, fullname STRING)
RETURN
WITH RECURSIVE walk(ancestor_id, id, seen) AS (
  SELECT id, id, array(id) FROM category_tree WHERE id IS NOT NULL
  UNION ALL
  SELECT w.ancestor_id, c.id, array_append(w.seen, c.id)
  FROM walk w JOIN category_tree c ON c.parentid = w.id
  WHERE NOT array_contains(w.seen, c.id))
SELECT DISTINCT t.id, t.parentid, t.fullname
FROM walk w JOIN category_tree s ON s.id = w.ancestor_id JOIN category_tree t ON t.id = w.id
WHERE s.name = in_name
"""

_PRICED = """
priced AS (
  SELECT DISTINCT productid, vendorid, unitcost AS price FROM (
    SELECT productid, vendorid, unitcost,
           rank() OVER (PARTITION BY productid, vendorid ORDER BY fromdate DESC) AS rnk
    FROM offer_price o LEFT SEMI JOIN held h ON h.productid = o.productid AND h.vendorid = o.vendorid
    WHERE fromdate <= in_as_of) r
  WHERE rnk = 1)"""

_LISTING = """
SELECT h.productid, p.name AS product, h.vendorid, m.name AS vendor, pr.price, h.quantity
FROM held h
JOIN priced pr ON pr.productid = h.productid AND pr.vendorid = h.vendorid
JOIN product p ON p.id = h.productid
JOIN maker m ON m.id = h.vendorid"""

CITY_STOCK_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION city_stock(in_city STRING, in_product_id BIGINT, in_as_of DATE)
RETURNS TABLE ({LISTING_TYPE})
RETURN
WITH held AS (
  SELECT s.productid, s.vendorid, CAST(sum(s.productcount) AS BIGINT) AS quantity
  FROM (SELECT DISTINCT productid, vendorid, binid, productcount FROM bin_stock) s
  JOIN (SELECT id FROM storage_bin WHERE cityname = in_city) b ON b.id = s.binid
  WHERE in_product_id = 0 OR s.productid = in_product_id
  GROUP BY s.productid, s.vendorid),
{_PRICED}
{_LISTING}
"""

CATEGORY_LISTING_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION category_listing(in_city STRING, in_category STRING, in_as_of DATE)
RETURNS TABLE ({LISTING_TYPE})
RETURN
WITH under AS (
  SELECT DISTINCT l.productid
  FROM (SELECT id AS productid, explode(category_ids) AS cid FROM product) l
  JOIN category_subtree(in_category) c ON c.id = l.cid),
held AS (
  SELECT s.productid, s.vendorid, CAST(sum(s.productcount) AS BIGINT) AS quantity
  FROM (SELECT DISTINCT productid, vendorid, binid, productcount FROM bin_stock) s
  JOIN (SELECT id FROM storage_bin WHERE cityname = in_city) b ON b.id = s.binid
  JOIN under u ON u.productid = s.productid
  GROUP BY s.productid, s.vendorid),
{_PRICED}
{_LISTING}
"""

#: A nested and joined call: each offer of a category listing next to the same
#: offer's row in the city's whole stock listing.
DEMO_QUERY = """
SELECT l.productid, l.product, l.vendorid, l.vendor, l.price, l.quantity,
       s.quantity AS city_quantity
FROM category_listing(:city, :category, :as_of) l
JOIN city_stock(:city, 0, :as_of) s
  ON s.productid = l.productid AND s.vendorid = l.vendorid AND s.price = l.price
"""


def register_catalogue_functions(spark: SparkSession, t: Tables) -> None:
    """Publish the catalogue tables as temporary views and create the table functions."""
    for name in CATALOGUE_TABLES:
        t[name].createOrReplaceTempView(name)
    for statement in (CATEGORY_SUBTREE_FUNCTION, CITY_STOCK_FUNCTION, CATEGORY_LISTING_FUNCTION):
        spark.sql(statement)


def sql_catalogue_demo(spark: SparkSession, t: Tables, city: str, category: str, as_of: str) -> DataFrame:
    """Register the functions and run the nested, joined demonstration query."""
    register_catalogue_functions(spark, t)
    args = {"city": city, "category": category, "as_of": dt.date.fromisoformat(str(as_of))}
    return spark.sql(DEMO_QUERY, args=args).selectExpr(
        "productid", "product", "vendorid", "vendor", "price", "quantity", "city_quantity"
    )


SQL_CATALOGUE_FUNCTIONS_SQL = """
WITH RECURSIVE sub(id, seen) AS (
  SELECT id, [id] FROM category_tree WHERE name = 'Одежда для девочек'
  UNION ALL
  SELECT c.id, list_append(s.seen, c.id) FROM sub s JOIN category_tree c ON c.parentid = s.id
  WHERE NOT list_contains(s.seen, c.id)),
city AS (SELECT min(cityname) AS name FROM storage_bin WHERE cityid = 1),
op AS (SELECT DISTINCT productid, vendorid, unitcost, fromdate FROM offer_price WHERE fromdate <= DATE '2023-06-30'),
newest AS (SELECT productid, vendorid, max(fromdate) AS d FROM op GROUP BY 1, 2),
priced AS (SELECT DISTINCT op.productid, op.vendorid, op.unitcost AS price FROM op JOIN newest n
           ON op.productid = n.productid AND op.vendorid = n.vendorid AND op.fromdate = n.d),
stock AS (SELECT DISTINCT s.productid, s.vendorid, s.binid, s.productcount FROM bin_stock s
          JOIN storage_bin b ON b.id = s.binid JOIN city ON b.cityname = city.name),
under AS (SELECT DISTINCT p.id AS productid FROM product p, unnest(p.category_ids) AS u(cid)
          WHERE u.cid IN (SELECT id FROM sub)),
held AS (SELECT productid, vendorid, CAST(sum(productcount) AS BIGINT) AS quantity FROM stock GROUP BY 1, 2)
SELECT h.productid, p.name AS product, h.vendorid, m.name AS vendor, pr.price, h.quantity,
       h.quantity AS city_quantity
FROM held h JOIN priced pr ON pr.productid = h.productid AND pr.vendorid = h.vendorid
JOIN product p ON p.id = h.productid JOIN maker m ON m.id = h.vendorid
WHERE h.productid IN (SELECT productid FROM under)
"""
