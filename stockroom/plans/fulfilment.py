"""Getting goods to customers and stores: pick lists, shipping documents, transfers, courier slots, pickup shelves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.orders import distinct_lines, latest_versions, status_rank
from stockroom.operators.pricing import OFFER, as_of_date
from stockroom.operators.queues import match_queues
from stockroom.operators.running import running_total
from stockroom.operators.stock import distinct_stock
from stockroom.operators.writes import assign_consecutive_ids
from stockroom.schema import (
    ROW_KEYS, SHIPMENT_STATUSES, STATUS_CANCELLED, STATUS_CONFIRMED, STATUS_DELIVERED, STATUS_PAID,
)
from stockroom.sources.storage import run_folder, write_table
from stockroom.sources.tables import Tables

SHIPMENT_NUMBER_PREFIX = "SH-"


def _shipments(t: Tables, only: Column | None = None) -> DataFrame:
    """Distinct shipment lines that go to customers, with their units; ``only`` picks lines before repeats are looked for."""
    lines = t["shipment_line"].where("tobinid is null")
    return (lines if only is None else lines.where(only)).dropDuplicates(list(ROW_KEYS["shipment_line"])) \
        .withColumn("units", F.coalesce("productcount", F.lit(0)).cast("long"))


def order_pick_allocation(t: Tables) -> DataFrame:
    """Units to take from each bin for the open orders' lines, oldest orders first; shortages have no bin.

    Confirmed and paid orders are open.  A line needs what hasn't been shipped yet.  The needed
    units of an offer queue by order date, and its stock by bin; the queues are served unit by unit.
    """
    key = list(ROW_KEYS["order_line"])
    opened = latest_versions(t["shop_order"], "orderdate").where(F.col("orderstatus").isin(STATUS_CONFIRMED, STATUS_PAID)) \
        .select(F.col("id").alias("salesorderid"), "orderdate")
    lines = distinct_lines(t["order_line"]).where("productcount > 0").join(opened, "salesorderid")
    shipped = _shipments(t).groupBy(*key).agg(F.sum("units").alias("shipped"))
    needs = lines.join(shipped, key, "left").select(
        *OFFER, "orderdate", *key, (F.col("productcount") - F.coalesce("shipped", F.lit(0))).alias("units")).where("units > 0")
    bins = t["storage_bin"].select(F.col("id").alias("binid"))
    stock = distinct_stock(t["bin_stock"]).where("productcount > 0").join(bins, "binid", "left_semi") \
        .select(*OFFER, "binid", F.col("productcount").cast("long").alias("units"))
    return match_queues(needs, stock, list(OFFER), ["orderdate", *key], ["binid"]).select(*key, *OFFER, "binid", "units")


def shipment_documents(t: Tables, picks: DataFrame, shipdate) -> tuple[DataFrame, DataFrame]:
    """(headers, lines) of one shipment for each order and site among ``picks``, numbered after the recorded ones.

    ``picks`` comes from ``order_pick_allocation``; rows without a bin are shortages and stay out.
    """
    sites = t["storage_bin"].select(F.col("id").alias("binid"), F.col("warehouseid").alias("fromwarehouseid"))
    picked = picks.join(sites, "binid")
    last = t["shipment_line"].agg(F.coalesce(F.max("shiphdrid"), F.lit(0))).scalar()
    shipment = ["salesorderid", "fromwarehouseid"]
    headers = assign_consecutive_ids(picked.select(*shipment).distinct(), shipment, "shiphdrid")
    headers = headers.select(
        (F.col("shiphdrid") + last).cast("long").alias("shiphdrid"), *shipment, F.lit(shipdate).cast("date").alias("shipdate"),
        F.lit(SHIPMENT_STATUSES[0]).alias("status"),
    ).withColumn("shipnumber", F.concat(F.lit(SHIPMENT_NUMBER_PREFIX), F.col("shiphdrid").cast("string")))
    place = F.row_number().over(Window.partitionBy(*shipment).orderBy("orderline", "binid"))
    lines = picked.withColumn("shipline", place).join(headers, shipment).select(
        "shiphdrid", "shipline", "shipnumber", "shipdate", "fromwarehouseid", "status", F.col("binid").alias("frombinid"), *OFFER,
        "salesorderid", "orderline", F.lit(None).cast("long").alias("tobinid"), F.col("units").cast("int").alias("productcount"))
    return headers.select("shiphdrid", "shipnumber", "shipdate", "fromwarehouseid", "status", "salesorderid"), lines


def store_restock_plan(t: Tables, as_of, days: int) -> DataFrame:
    """Units that each store needs from each depot to cover its sales of the last ``days`` days once more.

    A store needs what it sold beyond its stock.  Depots of its own city give first, then all
    depots give what they have left.  Needs that no depot can meet have no ``fromwarehouseid``.
    """
    offer = list(OFFER)
    sites = t["storage_bin"].groupBy("warehouseid").agg(F.max("isstore").alias("isstore"), F.min("cityid").alias("cityid"))
    # Needs and depots both start from the sites' stock, and four steps from the first match: each is stored once.
    run = run_folder(t.spark, "store_restock_plan")
    held = write_table(
        distinct_stock(t["bin_stock"]).where("productcount > 0")
        .join(t["storage_bin"].select(F.col("id").alias("binid"), "warehouseid"), "binid")
        .groupBy(*offer, "warehouseid").agg(F.sum("productcount").alias("held")), f"{run}/held")
    day = F.col("shipdate")
    recent = F.col("salesorderid").isNotNull() & (day > F.date_sub(as_of_date(as_of), days)) & (day <= as_of_date(as_of))
    sold = _shipments(t, recent) \
        .groupBy(*offer, F.col("fromwarehouseid").alias("warehouseid")).agg(F.sum("units").alias("sold"))
    needs = (
        sold.join(sites.where("isstore"), "warehouseid").join(held, [*offer, "warehouseid"], "left")
        .select(*offer, "cityid", F.col("warehouseid").alias("towarehouseid"), (F.col("sold") - F.coalesce("held", F.lit(0))).alias("units"))
        .where("units > 0")
    )
    depots = held.join(sites.where("not isstore"), "warehouseid").select(
        *offer, "cityid", F.col("warehouseid").alias("fromwarehouseid"), F.col("held").alias("units"))
    near = write_table(match_queues(needs, depots, [*offer, "cityid"], ["towarehouseid"], ["fromwarehouseid"]).drop("cityid"), f"{run}/near")
    open_needs, given = near.where("fromwarehouseid is null").drop("fromwarehouseid"), near.where("fromwarehouseid is not null")
    left = depots.join(given.groupBy(*offer, "fromwarehouseid").agg(F.sum("units").alias("given")), [*offer, "fromwarehouseid"], "left") \
        .select(*offer, "fromwarehouseid", (F.col("units") - F.coalesce("given", F.lit(0))).alias("units")).where("units > 0")
    far = match_queues(open_needs, left, offer, ["towarehouseid"], ["fromwarehouseid"])
    return given.unionByName(far).select(*offer, "towarehouseid", "fromwarehouseid", "units")


def courier_slot_load(t: Tables) -> DataFrame:
    """Orders and units that couriers carry from each city in each delivery slot, and the slot's rank in its city."""
    orders = latest_versions(t["shop_order"], "deliverydate", "deliverytimeinterval").where(
        (F.col("orderstatus") != STATUS_CANCELLED) & F.col("deliverydate").isNotNull() & F.col("deliverytimeinterval").isNotNull())
    sites = t["storage_bin"].select(F.col("warehouseid").alias("fromwarehouseid"), "cityid").distinct()
    parcels = _shipments(t).join(sites, "fromwarehouseid").groupBy("cityid", "salesorderid").agg(F.sum("units").alias("units"))
    slots = parcels.join(orders.withColumnRenamed("id", "salesorderid"), "salesorderid") \
        .groupBy("cityid", "deliverydate", F.col("deliverytimeinterval").alias("slot")) \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"))
    return slots.withColumn("rnk", F.rank().over(Window.partitionBy("cityid").orderBy(F.col("orders").desc())))


def pickup_shelf_peak(t: Tables) -> DataFrame:
    """The most orders that wait at once at each pickup site on each day.

    An order waits from when it is first confirmed or paid until it is next delivered or
    cancelled.  Starts add one to a site's shelf and ends take one off; a running total over
    these changes gives the level at every instant.
    """
    feed = t["shop_order"].select("id", "changed_at", "orderstatus", "pickupwarehouseid").distinct()
    sites = latest_versions(feed, "pickupwarehouseid").where("pickupwarehouseid is not null").select("id", F.col("pickupwarehouseid").alias("warehouseid"))
    at = lambda *statuses: F.when(F.col("orderstatus").isin(*statuses), F.col("changed_at"))
    waits = (
        feed.withColumn("start", F.min(at(STATUS_CONFIRMED, STATUS_PAID)).over(Window.partitionBy("id")))
        .groupBy("id", "start").agg(F.min(F.when(F.col("changed_at") >= F.col("start"), at(STATUS_DELIVERED, STATUS_CANCELLED))).alias("end"))
        .where("start is not null and (end is null or end > start)").join(sites, "id")
    )
    steps = waits.select("warehouseid", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("s")) \
        .select("warehouseid", "s.*").where("at is not null").groupBy("warehouseid", "at").agg(F.sum("step").alias("step"))
    levels = running_total(steps, ["warehouseid"], ["at"], "step", "level")
    days = levels.groupBy("warehouseid", F.to_date("at").alias("day")).agg(
        F.max("level").alias("top"), F.max_by("level", "at").alias("last"), F.min("at").alias("first_at"))
    by_day = Window.partitionBy("warehouseid").orderBy("day")
    # What waited over night counts until the day's first change.
    over_night = F.when(F.col("first_at") > F.col("day").cast("timestamp_ntz"), F.lag("last").over(by_day))
    last_day = t["shop_order"].agg(F.to_date(F.max("changed_at"))).scalar()
    peaks = days.select("warehouseid", "day", F.greatest("top", over_night).alias("peak"), "last",
                        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day)).alias("until"))
    quiet = peaks.where("last > 0 and until > day").select(
        "warehouseid", F.explode(F.sequence(F.date_add("day", 1), "until")).alias("day"), F.col("last").alias("peak"))
    return peaks.select("warehouseid", "day", "peak").unionByName(quiet).where("peak > 0")


# Reference SQL (DuckDB dialect) for the standard runs, used by the test-suite.
_RANK = "coalesce(list_position(['Новый','Подтвержден','Оплачен','Доставлен','Отменен'], orderstatus), 0)"
_SHIPPED = """
ship AS (SELECT DISTINCT ON (shiphdrid, shipline) *, CAST(coalesce(productcount, 0) AS BIGINT) AS n
         FROM shipment_line WHERE tobinid IS NULL)"""

_PICKS = f"""
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, {_RANK} DESC, orderdate DESC) AS rn
        FROM shop_order) WHERE rn = 1),{_SHIPPED},
sent AS (SELECT salesorderid, orderline, sum(n) AS n FROM ship GROUP BY 1, 2),
need AS (SELECT l.salesorderid, l.orderline, l.productid, l.vendorid, c.orderdate, l.productcount - coalesce(s.n, 0) AS units
         FROM (SELECT DISTINCT ON (salesorderid, orderline) * FROM order_line) l JOIN cur c ON c.id = l.salesorderid
         LEFT JOIN sent s ON s.salesorderid = l.salesorderid AND s.orderline = l.orderline
         WHERE l.productcount > 0 AND c.orderstatus IN ('Подтвержден', 'Оплачен') AND l.productcount - coalesce(s.n, 0) > 0),
wanted AS (SELECT productid, vendorid, salesorderid, orderline,
                  row_number() OVER (PARTITION BY productid, vendorid ORDER BY orderdate, salesorderid, orderline, u) AS k
           FROM need, range(CAST(units AS BIGINT)) r(u)),
held AS (SELECT productid, vendorid, binid, row_number() OVER (PARTITION BY productid, vendorid ORDER BY binid, u) AS k
         FROM (SELECT DISTINCT ON (productid, vendorid, binid) * FROM bin_stock), range(CAST(productcount AS BIGINT)) r(u)
         WHERE productcount > 0 AND binid IN (SELECT id FROM storage_bin)),
picks AS (SELECT w.salesorderid, w.orderline, w.productid, w.vendorid, h.binid, count(*) AS units
          FROM wanted w LEFT JOIN held h ON h.productid = w.productid AND h.vendorid = w.vendorid AND h.k = w.k GROUP BY ALL)"""

ORDER_PICK_ALLOCATION_SQL = f"WITH {_PICKS} SELECT * FROM picks"

SHIPMENT_DOCUMENTS_SQL = f"""
WITH {_PICKS},
p AS (SELECT picks.*, warehouseid FROM picks JOIN storage_bin b ON b.id = picks.binid),
h AS (SELECT salesorderid, warehouseid, row_number() OVER (ORDER BY salesorderid, warehouseid)
             + coalesce((SELECT max(shiphdrid) FROM shipment_line), 0) AS id FROM p GROUP BY 1, 2)
SELECT id AS shiphdrid, CAST(row_number() OVER (PARTITION BY id ORDER BY orderline, binid) AS INTEGER) AS shipline, 'SH-' || id AS shipnumber,
       DATE '2024-01-01' AS shipdate, warehouseid, 'В сборке' AS status, binid, productid, vendorid, salesorderid, orderline,
       CAST(NULL AS BIGINT) AS tobinid, CAST(units AS INTEGER) AS productcount
FROM p JOIN h USING (salesorderid, warehouseid)
"""

STORE_RESTOCK_PLAN_SQL = f"""
WITH {_SHIPPED.strip()},
site AS (SELECT warehouseid, bool_or(isstore) AS isstore, min(cityid) AS cityid FROM storage_bin GROUP BY 1),
held AS (SELECT productid, vendorid, warehouseid, sum(productcount) AS n
         FROM (SELECT DISTINCT ON (productid, vendorid, binid) * FROM bin_stock) s JOIN storage_bin b ON b.id = s.binid
         WHERE productcount > 0 GROUP BY 1, 2, 3),
sold AS (SELECT productid, vendorid, fromwarehouseid AS warehouseid, sum(n) AS n FROM ship
         WHERE salesorderid IS NOT NULL AND shipdate > DATE '2023-12-31' - 90 AND shipdate <= DATE '2023-12-31' GROUP BY 1, 2, 3),
need AS (SELECT s.productid, s.vendorid, s.warehouseid, t.cityid, s.n - coalesce(h.n, 0) AS n
         FROM sold s JOIN site t ON t.warehouseid = s.warehouseid AND t.isstore
         LEFT JOIN held h ON h.productid = s.productid AND h.vendorid = s.vendorid AND h.warehouseid = s.warehouseid
         WHERE s.n > coalesce(h.n, 0)),
w1 AS (SELECT productid, vendorid, cityid, warehouseid, row_number() OVER (PARTITION BY productid, vendorid, cityid ORDER BY warehouseid, u) AS k
       FROM need, range(CAST(n AS BIGINT)) r(u)),
d1 AS (SELECT productid, vendorid, cityid, warehouseid AS depot, row_number() OVER (PARTITION BY productid, vendorid, cityid ORDER BY warehouseid, u) AS k
       FROM held JOIN site USING (warehouseid), range(CAST(n AS BIGINT)) r(u) WHERE NOT isstore),
w2 AS (SELECT *, row_number() OVER (PARTITION BY productid, vendorid ORDER BY warehouseid, k) AS j
       FROM w1 ANTI JOIN d1 USING (productid, vendorid, cityid, k)),
d2 AS (SELECT *, row_number() OVER (PARTITION BY productid, vendorid ORDER BY depot, k) AS j
       FROM d1 ANTI JOIN w1 USING (productid, vendorid, cityid, k))
SELECT productid, vendorid, warehouseid AS towarehouseid, depot AS fromwarehouseid, count(*) AS units FROM (
  SELECT productid, vendorid, warehouseid, depot FROM w1 JOIN d1 USING (productid, vendorid, cityid, k)
  UNION ALL SELECT productid, vendorid, w2.warehouseid, d2.depot FROM w2 LEFT JOIN d2 USING (productid, vendorid, j)) GROUP BY ALL
"""

COURIER_SLOT_LOAD_SQL = f"""
WITH {_SHIPPED.strip()},
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, {_RANK} DESC, deliverydate DESC NULLS LAST,
                              deliverytimeinterval DESC NULLS LAST) AS rn FROM shop_order) WHERE rn = 1),
s AS (SELECT cityid, deliverydate, deliverytimeinterval AS slot, count(DISTINCT ship.salesorderid) AS orders, CAST(sum(n) AS BIGINT) AS units
      FROM ship JOIN cur ON cur.id = ship.salesorderid
      JOIN (SELECT DISTINCT warehouseid, cityid FROM storage_bin) b ON b.warehouseid = ship.fromwarehouseid
      WHERE orderstatus <> 'Отменен' AND deliverydate IS NOT NULL AND deliverytimeinterval IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST((SELECT count(*) FROM s x WHERE x.cityid = s.cityid AND x.orders > s.orders) + 1 AS INTEGER) AS rnk FROM s
"""

PICKUP_SHELF_PEAK_SQL = f"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, {_RANK} DESC, pickupwarehouseid DESC NULLS LAST) AS rn
             FROM shop_order) WHERE rn = 1 AND pickupwarehouseid IS NOT NULL),
s AS (SELECT id, min(changed_at) AS a FROM shop_order WHERE orderstatus IN ('Подтвержден', 'Оплачен') GROUP BY 1),
w AS (SELECT s.id, c.pickupwarehouseid AS site, s.a, (SELECT min(changed_at) FROM shop_order o WHERE o.id = s.id AND o.changed_at >= s.a
             AND o.orderstatus IN ('Доставлен', 'Отменен')) AS b FROM s JOIN cur c ON c.id = s.id),
days AS (SELECT CAST(unnest(generate_series((SELECT min(changed_at)::DATE FROM shop_order), (SELECT max(changed_at)::DATE FROM shop_order),
                                            INTERVAL 1 DAY)) AS DATE) AS day),
moments AS (SELECT DISTINCT site, a::DATE AS day, a AS t FROM w UNION SELECT site, day, day::TIMESTAMP FROM days, (SELECT DISTINCT site FROM w))
SELECT site AS warehouseid, day, max(n) AS peak FROM (
  SELECT m.site, m.day, m.t, count(*) AS n FROM moments m JOIN w ON w.site = m.site AND w.a <= m.t AND (w.b IS NULL OR w.b > m.t) GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""
