"""The catalogue as nested documents for the storefront and outside marketplaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.pricing import OFFER
from stockroom.operators.stock import distinct_stock
from stockroom.plans.catalogue import PRODUCT_SEARCH_SQL_UNFILTERED, product_search
from stockroom.plans.enrich import CATEGORY_PATHS_SQL, attribute_names, category_paths
from stockroom.schema import ATTR_COLUMNS
from stockroom.sources.tables import Tables


def _text_list(values: Column) -> Column:
    return F.array_sort(F.collect_set(values))


def catalogue_feed(t: Tables, as_of) -> DataFrame:
    """One document for each product on sale on ``as_of``: attributes, category paths, cities, and offers by price.

    A product's lists are bounded by the numbers of vendors, cities and categories.
    """
    offers = product_search(t, as_of=as_of)
    by_price = F.array_sort(F.collect_list(F.struct("price", "vendorid", "vendor", "quantity")))
    listed = offers.groupBy("productid").agg(
        F.transform(by_price, lambda o: F.struct(o["vendorid"].alias("vendorid"), o["vendor"].alias("vendor"), o["price"].alias("price"),
                                                 o["quantity"].alias("quantity"))).alias("offers"))
    bins = t["storage_bin"].select(F.col("id").alias("binid"), "cityname")
    cities = distinct_stock(t["bin_stock"]).where("productcount > 0").join(offers.select(*OFFER), list(OFFER), "left_semi") \
        .join(bins, "binid").groupBy("productid").agg(_text_list(F.col("cityname")).alias("cities"))
    paths = category_paths(t).where("fullname is not null").select(F.col("id").alias("categoryid"), "fullname")
    categories = t["product"].select(F.col("id").alias("productid"), F.explode("category_ids").alias("categoryid")) \
        .join(paths, "categoryid").groupBy("productid").agg(_text_list(F.col("fullname")).alias("categories"))
    named = t["product"].withColumnRenamed("id", "productid")
    for kind, code in ATTR_COLUMNS.items():
        named = named.join(attribute_names(t["product_attr"], kind, code, kind), code, "left")
    none = F.array().cast("array<string>")
    return listed.join(named, "productid").join(categories, "productid", "left").join(cities, "productid", "left").select(
        "productid", "name", "description", "season", *ATTR_COLUMNS,
        F.coalesce("categories", none).alias("categories"), F.coalesce("cities", none).alias("cities"), "offers")


# Reference SQL (DuckDB dialect) for the standard run, used by the test-suite.
CATALOGUE_FEED_SQL = f"""
WITH s AS ({PRODUCT_SEARCH_SQL_UNFILTERED}), paths AS ({CATEGORY_PATHS_SQL}),
attr AS (SELECT kind, code, any_value(name) AS name FROM product_attr GROUP BY 1, 2),
cats AS (SELECT productid, list_sort(list(DISTINCT fullname)) AS l
         FROM (SELECT id AS productid, unnest(category_ids) AS cid FROM product) c JOIN paths ON paths.id = c.cid WHERE fullname IS NOT NULL GROUP BY 1),
cities AS (SELECT b.productid, list_sort(list(DISTINCT cityname)) AS l FROM bin_stock b JOIN storage_bin g ON g.id = b.binid
           WHERE productcount > 0 AND (b.productid, b.vendorid) IN (SELECT (productid, vendorid) FROM s) GROUP BY 1)
SELECT p.id AS productid, p.name, p.description, p.season, ty.name AS type, co.name AS colour, si.name AS size,
       coalesce(any_value(cats.l), []) AS categories, coalesce(any_value(cities.l), []) AS cities,
       list({{'vendorid': s.vendorid, 'vendor': s.vendor, 'price': s.price, 'quantity': s.quantity}} ORDER BY s.price, s.vendorid) AS offers
FROM s JOIN product p ON p.id = s.productid
LEFT JOIN attr ty ON ty.kind = 'type' AND ty.code = p.producttypeid LEFT JOIN attr co ON co.kind = 'colour' AND co.code = p.colorid
LEFT JOIN attr si ON si.kind = 'size' AND si.code = p.productsizeid
LEFT JOIN cats ON cats.productid = p.id LEFT JOIN cities ON cities.productid = p.id GROUP BY 1, 2, 3, 4, 5, 6, 7
"""
