"""What stands behind each filter value of the catalogue search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.pricing import OFFER, prices_in_force
from stockroom.plans.analytics import product_categories
from stockroom.schema import ATTR_COLUMNS
from stockroom.sources.tables import Tables


def product_facets(t: Tables) -> DataFrame:
    """Distinct (productid, facet, value): attribute names, season, and categories with all that they lie in."""
    product = t["product"]
    facet = lambda rows, name, value: rows.select("productid", F.lit(name).alias("facet"), F.col(value).alias("value"))
    coded = [
        facet(product.select(F.col("id").alias("productid"), F.col(column).alias("code")).join(
            t["product_attr"].where(F.col("kind") == kind).select("code", "name"), "code"), kind, "name")
        for kind, column in ATTR_COLUMNS.items()]
    seasons = facet(product.select(F.col("id").alias("productid"), "season"), "season", "season")
    names = t["category_tree"].select(F.col("id").alias("categoryid"), "name")
    categories = facet(product_categories(t).join(names, "categoryid"), "category", "name")
    return reduce(DataFrame.unionByName, [*coded, seasons, categories]).where("value <> ''").distinct()


def search_facet_counts(t: Tables, as_of) -> DataFrame:
    """Products, offers and price range behind every filter value, for each city.

    Offers are summed up to one row per city and product before they meet the product's many
    filter values; vendors, the one filter on offers, are counted apart.
    """
    bins = t["storage_bin"].select(F.col("id").alias("binid"), "cityname")
    prices = prices_in_force(t["offer_price"], as_of).groupBy(*OFFER).agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    offers = (
        t["bin_stock"].join(bins, "binid").select("cityname", *OFFER).distinct().join(prices, list(OFFER))
        .join(t["product"].select(F.col("id").alias("productid")), "productid", "left_semi")
        .join(t["maker"].select(F.col("id").alias("vendorid"), F.col("name").alias("vendor")), "vendorid")
    )
    prices_of = [F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price")]
    per_product = offers.groupBy("cityname", "productid").agg(F.count(F.lit(1)).alias("offers"), *prices_of)
    per_vendor = offers.where("vendor <> ''").groupBy("cityname", "productid", F.lit("vendor").alias("facet"), F.col("vendor").alias("value")) \
        .agg(F.count(F.lit(1)).alias("offers"), *prices_of)
    rows = per_product.join(product_facets(t), "productid").unionByName(per_vendor)
    return rows.groupBy("cityname", "facet", "value").agg(
        F.count(F.lit(1)).alias("products"), F.sum("offers").alias("offers"), *prices_of)


# Reference SQL (DuckDB dialect) for the standard run, used by the test-suite.
SEARCH_FACET_COUNTS_SQL = """
WITH RECURSIVE up(id, node, seen) AS (
  SELECT id, id, [id] FROM category_tree
  UNION ALL
  SELECT u.id, c.parentid, list_append(u.seen, c.parentid) FROM up u JOIN category_tree c ON c.id = u.node
  WHERE c.parentid IS NOT NULL AND NOT list_contains(u.seen, c.parentid)),
op AS (SELECT *, rank() OVER (PARTITION BY productid, vendorid ORDER BY fromdate DESC) AS r
       FROM offer_price WHERE fromdate <= DATE '2023-06-30'),
o AS (SELECT DISTINCT b.cityname, s.productid, s.vendorid, op.unitcost, m.name AS vendor
      FROM bin_stock s JOIN storage_bin b ON b.id = s.binid
      JOIN op ON op.productid = s.productid AND op.vendorid = s.vendorid AND op.r = 1
      JOIN product p ON p.id = s.productid JOIN maker m ON m.id = s.vendorid),
v AS (SELECT p.id AS productid, a.kind AS facet, a.name AS value FROM product p JOIN product_attr a
        ON (a.kind = 'type' AND a.code = p.producttypeid) OR (a.kind = 'size' AND a.code = p.productsizeid)
        OR (a.kind = 'colour' AND a.code = p.colorid)
      UNION SELECT id, 'season', season FROM product
      UNION SELECT p.id, 'category', c.name FROM (SELECT id, unnest(category_ids) AS cid FROM product) p
        JOIN up ON up.id = p.cid JOIN category_tree c ON c.id = up.node),
r AS (SELECT o.*, v.facet, v.value FROM o JOIN v ON v.productid = o.productid
      UNION ALL SELECT *, 'vendor', vendor FROM o)
SELECT cityname, facet, value, count(DISTINCT productid) AS products, count(DISTINCT (productid, vendorid)) AS offers,
       min(unitcost) AS min_price, max(unitcost) AS max_price
FROM r WHERE value <> '' GROUP BY 1, 2, 3
"""
