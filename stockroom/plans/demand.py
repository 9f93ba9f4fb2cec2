"""What the order feed says about demand: backlog, goods bought together, slow stock, coming prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.orders import lines_with_current_order, sold_lines, status_rank
from stockroom.operators.pricing import OFFER, as_of_date, prices_around, prices_in_force
from stockroom.operators.stock import offer_totals
from stockroom.schema import STATUS_NEW
from stockroom.sources.tables import Tables

#: Order lines whose products one task pairs with each other.
LINES_A_PART = 250_000


def order_backlog_daily(t: Tables) -> DataFrame:
    """Orders in each status at the end of every day from the first change to the last.

    An order adds one to its new status on the day it changes and takes one from the status it
    had, so only changes are shuffled, however many days an order stays as it is.
    """
    changes = t["shop_order"].where(F.col("changed_at").isNotNull())
    daily = changes.groupBy("id", F.to_date("changed_at").alias("day")).agg(
        F.max(F.struct("changed_at", status_rank().alias("rank"), "orderstatus")).alias("last"))
    moves = daily.select("day", F.col("last.orderstatus").alias("to"), F.lag("last.orderstatus").over(
        Window.partitionBy("id").orderBy("day")).alias("from"))
    steps = moves.select("day", F.explode(F.array(
        F.struct(F.col("to").alias("orderstatus"), F.lit(1).alias("step")),
        F.struct(F.col("from").alias("orderstatus"), F.lit(-1).alias("step")))).alias("move")).select("day", "move.*")
    by_day = Window.partitionBy("orderstatus").orderBy("day")
    last_day = changes.agg(F.to_date(F.max("changed_at"))).scalar()
    levels = (
        steps.where("orderstatus is not null").groupBy("day", "orderstatus").agg(F.sum("step").alias("step"))
        .select("day", "orderstatus", F.sum("step").over(by_day).alias("orders"),
                F.date_sub(F.lead("day").over(by_day), 1).alias("until"))
        .where("orders > 0")
    )
    days = F.explode(F.sequence("day", F.coalesce("until", last_day)))
    return levels.select(days.alias("day"), "orderstatus", F.col("orders").cast("bigint").alias("orders"))


def also_bought_products(t: Tables, k: int = 10) -> DataFrame:
    """For every product the ``k`` others found in most of the same sold orders.

    Each pair is counted once, smaller id first, and turned round afterwards.  An order's lines
    make many more pairs, so orders are paired, and pairs ranked, in parts that stay the same size as the table grows.
    """
    parts = t["order_line"].count() // LINES_A_PART + 1
    bought = sold_lines(t["order_line"], t["shop_order"]).select("salesorderid", "productid") \
        .repartition(parts, "salesorderid").distinct()
    other = bought.select("salesorderid", F.col("productid").alias("otherid"))
    pairs = bought.join(other, "salesorderid").where("productid < otherid") \
        .groupBy("productid", "otherid").agg(F.count(F.lit(1)).alias("orders")).repartition(parts, "productid", "otherid")
    both = pairs.select(F.explode(F.array(
        F.struct("productid", "otherid", "orders"),
        F.struct(F.col("otherid").alias("productid"), F.col("productid").alias("otherid"), "orders"))).alias("p")).select("p.*")
    most = Window.partitionBy("productid").orderBy(F.col("orders").desc(), "otherid")
    return both.withColumn("rnk", F.row_number().over(most)).where(F.col("rnk") <= k) \
        .select("productid", "rnk", "otherid", "orders")


def slow_stock_report(t: Tables, as_of, days: int) -> DataFrame:
    """Offers in stock without a sale in the ``days`` days up to ``as_of``, with the units and value they tie up."""
    stock = t["bin_stock"].join(t["storage_bin"].select(F.col("id").alias("binid")), "binid", "left_semi")
    held = offer_totals(stock).where("quantity > 0")
    sold = (
        sold_lines(t["order_line"], t["shop_order"], ("orderdate",)).where(F.col("orderdate") <= as_of_date(as_of))
        .groupBy(*OFFER).agg(F.max("orderdate").alias("last_sold"))
    )
    slow = held.join(sold, list(OFFER), "left").where(
        F.col("last_sold").isNull() | (F.col("last_sold") <= F.date_sub(as_of_date(as_of), days)))
    prices = prices_in_force(t["offer_price"], as_of, ties="lowest").select(*OFFER, "price")
    return slow.join(prices, list(OFFER), "left").select(
        *OFFER, F.col("quantity").alias("units"), "last_sold",
        (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,2)").alias("value"))


def new_order_price_outlook(t: Tables) -> DataFrame:
    """For each line of an order still to be confirmed, its price on the order date and the next one after it."""
    lines = lines_with_current_order(t["order_line"], t["shop_order"], ("orderdate", "orderstatus")) \
        .where(F.col("orderstatus") == STATUS_NEW).select("salesorderid", "orderline", *OFFER, "orderdate")
    around = prices_around(t["offer_price"], lines.withColumnRenamed("orderdate", "day")).withColumnRenamed("day", "orderdate")
    return lines.join(around, [*OFFER, "orderdate"], "left").select(
        "salesorderid", "orderline", *OFFER, "orderdate", "price", "next_date", "next_price")


# Reference SQL (DuckDB dialect) for the standard runs, used by the test-suite.
_RANK = "coalesce(list_position(['Новый','Подтвержден','Оплачен','Доставлен','Отменен'], orderstatus), 0)"
_CURRENT = f"""
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, {_RANK} DESC) AS rn
        FROM shop_order) WHERE rn = 1),
sold AS (SELECT DISTINCT l.*, c.orderdate FROM order_line l JOIN cur c ON c.id = l.salesorderid
         WHERE l.productcount > 0 AND c.orderstatus IN ('Оплачен', 'Доставлен'))"""

ORDER_BACKLOG_DAILY_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
              FROM shop_order),
state AS (SELECT d.day, o.id, arg_max(o.orderstatus, (o.changed_at, {_RANK}, o.orderstatus)) AS orderstatus
          FROM days d JOIN shop_order o ON o.changed_at::DATE <= d.day GROUP BY 1, 2)
SELECT day, orderstatus, count(*) AS orders FROM state GROUP BY 1, 2
"""

ALSO_BOUGHT_PRODUCTS_SQL = f"""
WITH {_CURRENT},
b AS (SELECT DISTINCT salesorderid, productid FROM sold),
p AS (SELECT x.productid, y.productid AS otherid, count(*) AS orders
      FROM b x JOIN b y ON x.salesorderid = y.salesorderid AND x.productid <> y.productid GROUP BY 1, 2)
SELECT productid, rnk, otherid, orders
FROM (SELECT *, row_number() OVER (PARTITION BY productid ORDER BY orders DESC, otherid) AS rnk FROM p) WHERE rnk <= 10
"""

SLOW_STOCK_REPORT_SQL = f"""
WITH {_CURRENT},
held AS (SELECT productid, vendorid, sum(productcount) AS units FROM (SELECT DISTINCT * FROM bin_stock)
         WHERE binid IN (SELECT id FROM storage_bin) GROUP BY 1, 2 HAVING sum(productcount) > 0),
s AS (SELECT productid, vendorid, max(orderdate) AS last_sold FROM sold WHERE orderdate <= DATE '2023-12-31' GROUP BY 1, 2),
pr AS (SELECT productid, vendorid, arg_min(unitcost, (-epoch(fromdate), unitcost)) AS price
       FROM offer_price WHERE fromdate <= DATE '2023-12-31' GROUP BY 1, 2)
SELECT productid, vendorid, CAST(units AS BIGINT) AS units, last_sold, CAST(units AS DECIMAL(20,0)) * price AS value
FROM held LEFT JOIN s USING (productid, vendorid) LEFT JOIN pr USING (productid, vendorid)
WHERE last_sold IS NULL OR last_sold <= DATE '2023-12-31' - 180
"""

NEW_ORDER_PRICE_OUTLOOK_SQL = f"""
WITH {_CURRENT},
d AS (SELECT productid, vendorid, fromdate, min(unitcost) AS price FROM offer_price GROUP BY 1, 2, 3),
l AS (SELECT DISTINCT l.salesorderid, l.orderline, l.productid, l.vendorid, c.orderdate
      FROM order_line l JOIN cur c ON c.id = l.salesorderid WHERE c.orderstatus = 'Новый')
SELECT l.*, (SELECT arg_max(price, fromdate) FROM d WHERE d.productid = l.productid AND d.vendorid = l.vendorid
             AND d.fromdate <= l.orderdate) AS price,
       (SELECT min(fromdate) FROM d WHERE d.productid = l.productid AND d.vendorid = l.vendorid
        AND d.fromdate > l.orderdate) AS next_date,
       (SELECT arg_min(price, fromdate) FROM d WHERE d.productid = l.productid AND d.vendorid = l.vendorid
        AND d.fromdate > l.orderdate) AS next_price
FROM l
"""
