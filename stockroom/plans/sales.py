"""What the sold lines say: coming demand, the range's classes, orders to audit, customers who return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.lookup import ceiling_lookup
from stockroom.operators.orders import latest_versions, sold_lines_of
from stockroom.operators.pricing import OFFER
from stockroom.operators.running import running_total
from stockroom.schema import SOLD_STATUSES
from stockroom.sources.tables import Tables

MONEY = "decimal(38,2)"


def offer_demand_forecast(t: Tables, weight: float, month) -> DataFrame:
    """Each offer's expected units in ``month`` by exponential smoothing of its monthly sales.

    The level starts as the first month's units, and each later month moves it by ``weight``
    towards its own.  Unrolled, the level is a sum of the months' units with weights that
    depend on their distance to ``month`` alone, so it is one aggregate and months without sales add nothing.
    """
    to = F.trunc(F.lit(month).cast("date"), "month")
    sold = sold_lines_of(t["order_line"], latest_versions(t["shop_order"], "orderdate"))
    monthly = sold.withColumn("month", F.trunc("orderdate", "month")).where(F.col("month") < to).groupBy(*OFFER, "month") \
        .agg(F.sum(F.col("productcount").cast("long")).alias("units")).withColumn("ago", F.months_between(to, "month").cast("int"))
    fading = F.col("units") * F.pow(F.lit(1.0 - weight), F.col("ago") - 1)
    return monthly.groupBy(*OFFER).agg(
        F.max("ago").alias("months"), F.coalesce(F.max(F.when(F.col("ago") == 1, F.col("units"))), F.lit(0).cast("long")).alias("last_units"),
        # The first month counts whole, not by ``weight``.
        (weight * F.sum(fading) + (1 - weight) * F.max_by(fading, "ago")).alias("forecast"))


def _revenue(t: Tables, *group: str) -> DataFrame:
    """Value of the sold lines of each group; a line without a cost is worth nothing."""
    line = F.coalesce("unitcost", F.lit(0)) * F.col("productcount").cast("decimal(10,0)")
    return sold_lines_of(t["order_line"], latest_versions(t["shop_order"])).groupBy(*group).agg(F.sum(line).cast(MONEY).alias("value"))


def offer_abc_classes(t: Tables, a: int, b: int) -> DataFrame:
    """Offers by revenue with its running total: class A makes up the first ``a`` percent, B what follows up to ``b``."""
    ranked = running_total(_revenue(t, *OFFER).withColumn("_behind", -F.col("value")), [], ["_behind", *OFFER], "value", "running")
    total = ranked.agg(F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY)).scalar()
    before = (F.col("running") - F.col("value")) * 100
    label = F.when(before < F.lit(total * a), "A").when(before < F.lit(total * b), "B").otherwise("C")
    return ranked.select(*OFFER, F.col("value").alias("revenue"), F.col("running").cast(MONEY).alias("running"), label.alias("class"))


def order_audit_sample(t: Tables, interval: int, start: int) -> DataFrame:
    """Orders picked by monetary-unit sampling: every ``interval``-th rouble from ``start`` on picks the order it falls in.

    Marks are laid along the running value of all orders; each looks up the first order that reaches it.
    """
    orders = running_total(_revenue(t, "salesorderid"), [], ["salesorderid"], "value", "running").withColumn("running", F.col("running").cast(MONEY))
    total = orders.agg(F.max("running")).first()[0] or 0
    marks = t.spark.range(max(0, int((total - start) // interval) + 1)).select((F.col("id") * interval + start).cast(MONEY).alias("mark"))
    picked = ceiling_lookup(marks, "mark", orders.select("running", "salesorderid", "value"), "running")
    return picked.groupBy("ceiling.salesorderid").agg(
        F.first("ceiling.value").alias("value"), F.first("ceiling.running").alias("running"), F.count(F.lit(1)).alias("marks"))


def customer_cohort_retention(t: Tables) -> DataFrame:
    """For the customers who first bought in a month, how many of them bought again so many months later."""
    newest = latest_versions(t["shop_order"], "orderdate", (-F.col("customerid")).alias("minus_customer"))
    bought = newest.where(F.col("orderstatus").isin(*SOLD_STATUSES)) \
        .select(F.col("minus_customer"), F.trunc("orderdate", "month").alias("month")).distinct()
    cohorts = bought.withColumn("cohort", F.min("month").over(Window.partitionBy("minus_customer")))
    counted = cohorts.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_size", size)


# Reference SQL (DuckDB dialect) for the standard runs, used by the test-suite.
_RANK = "coalesce(list_position(['Новый','Подтвержден','Оплачен','Доставлен','Отменен'], orderstatus), 0)"
_SOLD = f"""
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, {_RANK} DESC, orderdate DESC, customerid) AS rn
        FROM shop_order) WHERE rn = 1 AND orderstatus IN ('Оплачен', 'Доставлен')),
sold AS (SELECT l.*, c.orderdate, coalesce(unitcost, 0) * productcount AS v
         FROM (SELECT DISTINCT ON (salesorderid, orderline) * FROM order_line) l JOIN cur c ON c.id = l.salesorderid WHERE l.productcount > 0)"""

OFFER_DEMAND_FORECAST_SQL = f"""
WITH RECURSIVE {_SOLD},
m AS (SELECT productid, vendorid, date_trunc('month', orderdate)::DATE AS month, sum(productcount) AS units FROM sold
      WHERE orderdate < DATE '2024-01-01' GROUP BY 1, 2, 3),
f AS (SELECT productid, vendorid, min(month) AS month FROM m GROUP BY 1, 2),
s AS (SELECT m.productid, m.vendorid, m.month, 1 AS months, m.units, CAST(m.units AS DOUBLE) AS level FROM m JOIN f USING (productid, vendorid, month)
      UNION ALL
      SELECT s.productid, s.vendorid, (s.month + INTERVAL 1 MONTH)::DATE, months + 1, coalesce(m.units, 0), 0.3 * coalesce(m.units, 0) + 0.7 * level
      FROM s LEFT JOIN m ON m.productid = s.productid AND m.vendorid = s.vendorid AND m.month = s.month + INTERVAL 1 MONTH
      WHERE s.month < DATE '2023-12-01')
SELECT productid, vendorid, months, CAST(units AS BIGINT) AS last_units, level AS forecast FROM s WHERE month = DATE '2023-12-01'
"""

OFFER_ABC_CLASSES_SQL = f"""
WITH {_SOLD},
r AS (SELECT productid, vendorid, sum(v) AS revenue FROM sold GROUP BY 1, 2),
x AS (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, productid, vendorid ROWS UNBOUNDED PRECEDING) AS running, sum(revenue) OVER () AS total FROM r)
SELECT productid, vendorid, revenue, running,
       CASE WHEN (running - revenue) * 100 < 80 * total THEN 'A' WHEN (running - revenue) * 100 < 95 * total THEN 'B' ELSE 'C' END AS class
FROM x
"""

ORDER_AUDIT_SAMPLE_SQL = f"""
WITH {_SOLD},
o AS (SELECT salesorderid, sum(v) AS value FROM sold GROUP BY 1),
x AS (SELECT *, sum(value) OVER (ORDER BY salesorderid ROWS UNBOUNDED PRECEDING) AS running FROM o),
n AS (SELECT *, CAST(floor((running - 50000) / 100000) AS BIGINT) - CAST(floor((running - value - 50000) / 100000) AS BIGINT) AS marks FROM x)
SELECT salesorderid, value, running, marks FROM n WHERE marks > 0
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_SOLD},
b AS (SELECT DISTINCT customerid, date_trunc('month', orderdate)::DATE AS month FROM cur),
c AS (SELECT customerid, min(month) AS cohort FROM b GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months, count(*) AS customers,
       (SELECT count(*) FROM c x WHERE x.cohort = c.cohort) AS cohort_size
FROM b JOIN c USING (customerid) GROUP BY 1, 2
"""
