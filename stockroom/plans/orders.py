"""Pricing, totalling, purging and shipping of orders.

Order lines are the largest table.  Every plan here de-duplicates the lines and
joins them to the current order state on the order id, with both sides clustered
on that id.  Per-offer prices are one row per offer; adaptive execution broadcasts
them when they are small, and otherwise splits the hot offer's partition of the
lines (the best-selling offer is on a large share of all lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.orders import current_orders, distinct_lines, lines_with_current_order
from stockroom.operators.pricing import OFFER, prices_around, prices_in_force
from stockroom.operators.writes import delete_by_keys, update_by_key
from stockroom.schema import ROW_KEYS, STATUS_CANCELLED, STATUS_CONFIRMED, STATUS_NEW
from stockroom.sources.storage import run_folder, write_table
from stockroom.sources.tables import Tables

ORDER_COLS = ("orderstatus", "orderdate", "customerid", "promocodeid")


#: Parts into which the lines of every offer are dealt; the best-selling one holds a tenth of all lines.
OFFER_PARTS = 16


def _charged_orders(t: Tables, orders: DataFrame) -> DataFrame:
    """Current orders, one row each, with ``pct``, their discount."""
    return order_discounts(t, orders).select(F.col("id").alias("salesorderid"), *ORDER_COLS, "pct")


#: What an order's total needs of each line with its order's discount.
TOTAL_COLS = ("salesorderid", "productid", "vendorid", "unitcost", "productcount", "orderstatus", "pct")


def resolved_lines(t: Tables, as_of, orders: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Distinct lines of known orders with the unit cost to charge and where it came from.

    The stored cost stands from confirmation on; while the order is new, or when no
    cost was stored, the offer's lowest price in force on ``as_of`` is used.  ``orders``
    may give the current orders with further columns, keyed by ``salesorderid``.

    An offer's lines are dealt into parts by order and its price is repeated for each, so
    a best-seller's lines never meet in one task.

    For totals, ``folder`` names a new folder in which the lines are stored with ``TOTAL_COLS``
    first.  Then only those whose stored cost doesn't stand travel to the prices.
    """
    if orders is None:
        lines = lines_with_current_order(t["order_line"], t["shop_order"], ORDER_COLS)
    else:
        lines = distinct_lines(t["order_line"]).join(orders, "salesorderid")
    current = prices_in_force(t["offer_price"], as_of, ties="lowest").select(
        "productid", "vendorid", F.col("price").alias("_current"),
        F.explode(F.sequence(F.lit(0), F.lit(OFFER_PARTS - 1))).alias("_part"),
    )
    keep = F.coalesce((F.col("orderstatus") != F.lit(STATUS_NEW)) & F.col("unitcost").isNotNull(), F.lit(False))
    settled = None
    if folder is not None:
        lines = write_table(lines.select(*TOTAL_COLS), folder)
        settled, lines = lines.where(keep), lines.where(~keep)
    lines = lines.withColumn("_part", F.pmod(F.xxhash64("salesorderid"), F.lit(OFFER_PARTS)).cast("int")) \
        .join(current, ["productid", "vendorid", "_part"], "left").drop("_part")
    if settled is not None:
        lines = lines.unionByName(settled, allowMissingColumns=True)
    cost = F.when(keep, F.col("unitcost").cast("decimal(15,2)")).otherwise(F.col("_current"))
    source = F.when(keep, "stored").when(F.col("_current").isNotNull(), "current").otherwise("none")
    return lines.withColumn("resolved", cost).withColumn("source", source)


def resolve_line_costs(t: Tables, as_of) -> DataFrame:
    return resolved_lines(t, as_of).select(
        "salesorderid", "orderline", "productid", "vendorid", F.col("resolved").alias("unitcost"), "source"
    )


def order_discounts(t: Tables, orders: DataFrame) -> DataFrame:
    """Add ``pct``: the valid promo code's discount plus the personal one, at most 100.

    A promo code counts when the order date lies within its dates (inclusive; a NULL
    bound is open).  Promo codes and customer accounts are joined by unique id.
    """
    promo = t["promo_code"].select(
        F.col("id").alias("promocodeid"), F.col("fromdate").alias("_pfrom"),
        F.col("todate").alias("_pto"), F.col("discountpercent").alias("_promo"),
    )
    personal = t["customer_account"].select(
        F.col("id").alias("customerid"), F.col("discountpercent").alias("_personal")
    )
    out = orders.join(promo, "promocodeid", "left").join(personal, "customerid", "left")
    valid = (
        (F.col("_pfrom").isNull() | (F.col("orderdate") >= F.col("_pfrom")))
        & (F.col("_pto").isNull() | (F.col("orderdate") <= F.col("_pto")))
    )
    promo_pct = F.when(F.col("promocodeid").isNotNull() & valid, F.coalesce(F.col("_promo"), F.lit(0))).otherwise(0)
    personal_pct = F.coalesce(F.col("_personal"), F.lit(0))
    return out.withColumn("pct", F.least(F.lit(100), (promo_pct + personal_pct).cast("int")))


def line_price(unitcost: F.Column, count: F.Column, pct: F.Column) -> F.Column:
    """unitcost * count * (100 - pct) / 100 rounded to cents, halves away from zero."""
    gross = unitcost * count.cast("decimal(10,0)") * (F.lit(100) - pct).cast("decimal(10,0)")
    return F.round(gross / F.lit(100).cast("decimal(10,0)"), 2).cast("decimal(15,2)")


def priced_lines(t: Tables, as_of, orders: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Lines with their price; ``orders`` may give the current orders, so that a caller uses the same versions.

    ``folder`` is that of ``resolved_lines``.
    """
    if orders is None:
        orders = current_orders(t["shop_order"].select("id", "changed_at", *ORDER_COLS))
    lines = resolved_lines(t, as_of, _charged_orders(t, orders), folder)
    return lines.withColumn("price", line_price(F.col("resolved"), F.col("productcount"), F.col("pct")))


def price_order_lines(t: Tables, as_of) -> DataFrame:
    return priced_lines(t, as_of).select(
        "salesorderid", "orderline", F.col("resolved").alias("unitcost"),
        F.col("pct").alias("discountpercent"), "price",
    )


def orders_with_totals(t: Tables, as_of, total_mode: str = "full") -> DataFrame:
    """Current orders with price = sum of priced lines and total = price + delivery.

    An order without lines has price 0.00; a line without a price makes the order's
    price NULL.  The storefront figures are replaced.  ``total_mode='old_price'`` gives
    the legacy total: the stored total plus the stored price, both as they were before the
    update.
    """
    # Stored once: the lines' discounts and the new totals would each pick every order's version anew.
    run = run_folder(t.spark, "orders_with_totals")
    current = write_table(current_orders(t["shop_order"]), f"{run}/current")
    sums = priced_lines(t, as_of, current, f"{run}/lines").groupBy("salesorderid").agg(
        F.sum("price").alias("_sum"), F.max(F.col("price").isNull().cast("int")).alias("_missing")
    )
    changes = sums.select(F.col("salesorderid").alias("id"), "_sum", "_missing")
    joined = current.join(changes, "id", "left")
    price = (
        F.when(F.col("_missing").isNull(), F.lit(0))
        .when(F.col("_missing") == 1, F.lit(None))
        .otherwise(F.col("_sum"))
        .cast("decimal(15,2)")
    )
    if total_mode not in ("full", "old_price"):
        raise ValueError("total_mode must be 'full' or 'old_price'")
    if total_mode == "old_price":
        total = (F.col("total") + F.col("price")).cast("decimal(15,2)")
        return joined.withColumn("total", total).withColumn("price", price).drop("_sum", "_missing")
    total = (F.col("price") + F.coalesce(F.col("deliverycost"), F.lit(0))).cast("decimal(15,2)")
    return joined.withColumn("price", price).withColumn("total", total).drop("_sum", "_missing")


def order_totals(t: Tables, as_of) -> DataFrame:
    return orders_with_totals(t, as_of).select("id", "ordernumber", "price", "total")


def order_line_cost_freeze(t: Tables) -> DataFrame:
    """Distinct order lines with missing unit costs filled for confirmed orders, and ``fixed_on``.

    A missing cost becomes the price in force on the day the order was first confirmed, which is
    then ``fixed_on``.  Stored costs stay, as do lines of unconfirmed orders and of offers without a price.
    """
    lines = distinct_lines(t["order_line"]).withColumns({
        "unitcost": F.col("unitcost").cast("decimal(15,2)"), "fixed_on": F.lit(None).cast("date")})
    confirmed = t["shop_order"].where(F.col("orderstatus") == STATUS_CONFIRMED).groupBy(
        F.col("id").alias("salesorderid")).agg(F.to_date(F.min("changed_at")).alias("day"))
    missing = lines.where("unitcost is null").join(confirmed, "salesorderid").select(*ROW_KEYS["order_line"], *OFFER, "day")
    costs = missing.join(prices_around(t["offer_price"], missing), [*OFFER, "day"]).where("price is not null")
    return update_by_key(lines, costs.select(*ROW_KEYS["order_line"], "price", "day"), list(ROW_KEYS["order_line"]),
                         {"unitcost": F.col("new_price"), "fixed_on": F.col("new_day")})


def cancelled_order_ids(t: Tables) -> DataFrame:
    versions = t["shop_order"].select("id", "changed_at", "orderstatus")
    return current_orders(versions).where(F.col("orderstatus") == F.lit(STATUS_CANCELLED)).select("id")


def purge_cancelled(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(shop_order, order_line) without the orders currently cancelled and their lines.

    Every other row stays as stored, repeats included, and lines of orders absent
    from shop_order are kept.
    """
    doomed = cancelled_order_ids(t)
    orders = delete_by_keys(t["shop_order"], doomed, ["id"])
    lines = delete_by_keys(t["order_line"], doomed.withColumnRenamed("id", "salesorderid"), ["salesorderid"])
    return orders, lines


def classify_shipments(t: Tables) -> DataFrame:
    """Each distinct shipment line marked 'delivery', 'transfer' or 'invalid'."""
    lines = t["shipment_line"].dropDuplicates(list(ROW_KEYS["shipment_line"]))
    to_order = F.col("salesorderid").isNotNull()
    to_bin = F.col("tobinid").isNotNull()
    kind = F.when(to_order & ~to_bin, "delivery").when(to_bin & ~to_order, "transfer").otherwise("invalid")
    return lines.select(
        "shiphdrid", "shipline", kind.alias("kind"), "shipnumber", "shipdate", "fromwarehouseid", "status",
        "frombinid", "productid", "vendorid", "salesorderid", "orderline", "tobinid", "productcount",
    )


#: Shipment statuses after which the units have left their bin.
LEFT_BIN_STATUSES = ("У курьера", "Доставлен")
#: Shipment status after which a transfer's units are in their new bin.
ARRIVED_STATUS = "Доставлен"


def stock_after_shipments(t: Tables) -> DataFrame:
    """Stock per (offer, bin) after the shipments recorded so far.

    Units leave their bin once a shipment is with the courier or delivered (customer
    deliveries and transfers alike) and arrive in the target bin when a transfer is
    delivered; lines that are neither a delivery nor a transfer move nothing.
    Movements are summed per (offer, bin) with a partial aggregate before they meet
    the stock snapshot, so a busy bin or offer is reduced inside each task.
    """
    lines = classify_shipments(t).where(F.col("kind") != "invalid")
    out = lines.where(F.col("status").isin(*LEFT_BIN_STATUSES)).select(
        "productid", "vendorid", F.col("frombinid").alias("binid"),
        F.coalesce(F.col("productcount"), F.lit(0)).cast("bigint").alias("out_units"), F.lit(0).cast("bigint").alias("in_units"),
    )
    arrived = lines.where((F.col("kind") == "transfer") & (F.col("status") == ARRIVED_STATUS)).select(
        "productid", "vendorid", F.col("tobinid").alias("binid"), F.lit(0).cast("bigint").alias("out_units"),
        F.coalesce(F.col("productcount"), F.lit(0)).cast("bigint").alias("in_units"),
    )
    moved = out.unionByName(arrived).groupBy("productid", "vendorid", "binid").agg(
        F.sum("out_units").alias("shipped_out"), F.sum("in_units").alias("received")
    )
    snapshot = t["bin_stock"].dropDuplicates(list(ROW_KEYS["bin_stock"])).select(
        "productid", "vendorid", "binid", F.col("productcount").cast("bigint").alias("units_before")
    )
    rows = snapshot.join(moved, ["productid", "vendorid", "binid"], "full")
    before = F.coalesce(F.col("units_before"), F.lit(0))
    shipped, received = F.coalesce(F.col("shipped_out"), F.lit(0)), F.coalesce(F.col("received"), F.lit(0))
    return rows.select(
        "productid", "vendorid", "binid", before.alias("units_before"), shipped.alias("shipped_out"),
        received.alias("received"), (before - shipped + received).alias("units_after"),
    )


_CURRENT = """
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC,
          coalesce(list_position(['Новый','Подтвержден','Оплачен','Доставлен','Отменен'], orderstatus), 0) DESC) AS rn
        FROM shop_order) WHERE rn = 1)"""

_RESOLVED = f"""
{_CURRENT},
newest AS (SELECT productid, vendorid, max(fromdate) AS d FROM offer_price
           WHERE fromdate <= DATE '2023-12-31' GROUP BY 1, 2),
nowprice AS (SELECT o.productid, o.vendorid, min(o.unitcost) AS price FROM offer_price o
             JOIN newest n ON o.productid = n.productid AND o.vendorid = n.vendorid AND o.fromdate = n.d
             GROUP BY 1, 2),
res AS (SELECT l.salesorderid, l.orderline, l.productid, l.vendorid, l.productcount,
               c.orderdate, c.customerid, c.promocodeid,
               CASE WHEN c.orderstatus <> 'Новый' AND l.unitcost IS NOT NULL THEN CAST(l.unitcost AS DECIMAL(15,2))
                    ELSE np.price END AS unitcost,
               CASE WHEN c.orderstatus <> 'Новый' AND l.unitcost IS NOT NULL THEN 'stored'
                    WHEN np.price IS NOT NULL THEN 'current' ELSE 'none' END AS source
        FROM (SELECT DISTINCT * FROM order_line) l JOIN cur c ON c.id = l.salesorderid
        LEFT JOIN nowprice np ON np.productid = l.productid AND np.vendorid = l.vendorid),
disc AS (SELECT r.*, CAST(least(100, CASE WHEN r.promocodeid IS NOT NULL AND p.id IS NOT NULL
                           AND (p.fromdate IS NULL OR r.orderdate >= p.fromdate)
                           AND (p.todate IS NULL OR r.orderdate <= p.todate)
                      THEN coalesce(p.discountpercent, 0) ELSE 0 END + coalesce(ca.discountpercent, 0)) AS INTEGER) AS pct
         FROM res r LEFT JOIN promo_code p ON p.id = r.promocodeid
         LEFT JOIN customer_account ca ON ca.id = r.customerid),
hund AS (SELECT *, CAST(unitcost * 100 AS BIGINT) * productcount * (100 - pct) AS x FROM disc),
priced AS (SELECT *, CAST(CAST(sign(x) * ((abs(x) + 50) // 100) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS price
           FROM hund)"""

RESOLVE_LINE_COSTS_SQL = f"""
WITH {_RESOLVED}
SELECT salesorderid, orderline, productid, vendorid, unitcost, source FROM res
"""

PRICE_ORDER_LINES_SQL = f"""
WITH {_RESOLVED}
SELECT salesorderid, orderline, unitcost, pct AS discountpercent, price FROM priced
"""

_TIE_BREAK = """ordernumber, orderdate, orderstatus, customerid, needdelivery NULLS FIRST, deliverydate NULLS FIRST,
        deliverytimeinterval NULLS FIRST, deliverycost NULLS FIRST, price NULLS FIRST, total NULLS FIRST,
        promocodeid NULLS FIRST, pickupwarehouseid NULLS FIRST"""

ORDER_TOTALS_SQL = f"""
WITH {_RESOLVED},
curfull AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC,
          coalesce(list_position(['Новый','Подтвержден','Оплачен','Доставлен','Отменен'], orderstatus), 0) DESC,
          {_TIE_BREAK}) AS rn FROM shop_order) WHERE rn = 1),
s AS (SELECT salesorderid, sum(price) AS s, max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS missing
      FROM priced GROUP BY 1)
SELECT c.id, c.ordernumber,
       CAST(CASE WHEN s.salesorderid IS NULL THEN 0 WHEN s.missing = 1 THEN NULL ELSE s.s END AS DECIMAL(15,2)) AS price,
       CAST(CASE WHEN s.salesorderid IS NULL THEN 0 WHEN s.missing = 1 THEN NULL ELSE s.s END
            + coalesce(c.deliverycost, 0) AS DECIMAL(15,2)) AS total
FROM curfull c LEFT JOIN s ON s.salesorderid = c.id
"""

ORDER_TOTALS_OLD_PRICE_SQL = f"""
SELECT t.id, t.ordernumber, t.price, CAST(c.total + c.price AS DECIMAL(15,2)) AS total
FROM ({ORDER_TOTALS_SQL}) t JOIN (
  SELECT id, total, price, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC,
         coalesce(list_position(['Новый','Подтвержден','Оплачен','Доставлен','Отменен'], orderstatus), 0) DESC,
         {_TIE_BREAK}) AS rn FROM shop_order) c ON c.id = t.id AND c.rn = 1
"""

ORDER_LINE_COST_FREEZE_SQL = """
WITH c AS (SELECT id, min(changed_at)::DATE AS day FROM shop_order WHERE orderstatus = 'Подтвержден' GROUP BY 1),
l AS (SELECT DISTINCT l.salesorderid, l.orderline, l.productid, l.vendorid, l.unitcost, c.day
      FROM order_line l LEFT JOIN c ON c.id = l.salesorderid),
f AS (SELECT l.*, (SELECT arg_min(p.unitcost, (-epoch(p.fromdate), p.unitcost)) FROM offer_price p
                   WHERE p.productid = l.productid AND p.vendorid = l.vendorid AND p.fromdate <= l.day) AS price FROM l)
SELECT salesorderid, orderline, productid, vendorid, coalesce(unitcost, price) AS unitcost,
       CASE WHEN unitcost IS NULL AND price IS NOT NULL THEN day END AS fixed_on
FROM f
"""

ORDER_PURGE_CANCELLED_SQL = f"""
WITH {_CURRENT}
SELECT DISTINCT * FROM order_line
WHERE salesorderid NOT IN (SELECT id FROM cur WHERE orderstatus = 'Отменен')
"""

SHIPMENT_CLASSIFY_SQL = """
SELECT shiphdrid, shipline,
       CASE WHEN salesorderid IS NOT NULL AND tobinid IS NULL THEN 'delivery'
            WHEN tobinid IS NOT NULL AND salesorderid IS NULL THEN 'transfer' ELSE 'invalid' END AS kind,
       shipnumber, shipdate, fromwarehouseid, status, frombinid, productid, vendorid, salesorderid, orderline,
       tobinid, productcount
FROM (SELECT DISTINCT * FROM shipment_line) s
"""

STOCK_AFTER_SHIPMENTS_SQL = """
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM shipment_line) d
           WHERE (salesorderid IS NOT NULL) <> (tobinid IS NOT NULL)),
mv AS (SELECT productid, vendorid, frombinid AS binid, coalesce(productcount, 0) AS o, 0 AS i FROM l
       WHERE status IN ('У курьера', 'Доставлен')
       UNION ALL
       SELECT productid, vendorid, tobinid, 0, coalesce(productcount, 0) FROM l
       WHERE tobinid IS NOT NULL AND status = 'Доставлен'),
m AS (SELECT productid, vendorid, binid, sum(o) AS shipped_out, sum(i) AS received FROM mv GROUP BY 1, 2, 3),
s AS (SELECT DISTINCT productid, vendorid, binid, productcount FROM bin_stock)
SELECT coalesce(s.productid, m.productid) AS productid, coalesce(s.vendorid, m.vendorid) AS vendorid,
       coalesce(s.binid, m.binid) AS binid, CAST(coalesce(s.productcount, 0) AS BIGINT) AS units_before,
       CAST(coalesce(m.shipped_out, 0) AS BIGINT) AS shipped_out, CAST(coalesce(m.received, 0) AS BIGINT) AS received,
       CAST(coalesce(s.productcount, 0) - coalesce(m.shipped_out, 0) + coalesce(m.received, 0) AS BIGINT) AS units_after
FROM s FULL JOIN m ON s.productid = m.productid AND s.vendorid = m.vendorid AND s.binid = m.binid
"""
