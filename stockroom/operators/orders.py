"""Order state: the current version of each order and the lines that count as sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.schema import ORDER_STATUSES, ROW_KEYS, SOLD_STATUSES


def status_rank(col: str = "orderstatus") -> Column:
    """Position of a status in the order lifecycle (1-based); unknown labels rank 0."""
    labels = F.array(*[F.lit(s) for s in ORDER_STATUSES])
    return F.coalesce(F.array_position(labels, F.col(col)), F.lit(0)).cast("int")


#: Columns that break any remaining tie between versions, so the pick is deterministic.
TIE_BREAK_COLUMNS = (
    "ordernumber", "orderdate", "orderstatus", "customerid", "needdelivery", "deliverydate",
    "deliverytimeinterval", "deliverycost", "price", "total", "promocodeid", "pickupwarehouseid",
)


def newest_change_first(columns: list[str] | None = None) -> list[Column]:
    """Ordering of an order's versions: latest change first, then later lifecycle status.

    Versions still tied are ordered by their remaining columns, so re-running a merge
    over the same rows always keeps the same version.
    """
    rest = [c for c in TIE_BREAK_COLUMNS if columns is None or c in columns]
    return [F.col("changed_at").desc(), status_rank().desc()] + [F.col(c).asc_nulls_first() for c in rest]


def current_orders(shop_order: DataFrame) -> DataFrame:
    """One row per order id: its version with the greatest changed_at.

    Ties on changed_at go to the status later in the lifecycle, then to the other
    columns present, so callers that project only the columns they need still get a
    deterministic answer and the scan reads only those columns.  Planned as a
    window group limit, so each task keeps only its newest version per order before
    the shuffle on the order id.
    """
    newest = Window.partitionBy("id").orderBy(*newest_change_first(shop_order.columns))
    return (
        shop_order.withColumn("_rn", F.row_number().over(newest))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_versions(shop_order: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per order with ``orderstatus`` and ``columns`` of its newest version.

    Ties go to the status later in the lifecycle, then to the greater values of ``columns`` in
    their order, NULLs last.  A partial aggregate: each task sends one version per order on.
    """
    newest = F.max(F.struct("changed_at", status_rank().alias("_rank"), *columns, F.col("orderstatus").alias("status")))
    return shop_order.groupBy("id").agg(newest.alias("_newest")).select("id", "_newest.*") \
        .drop("changed_at", "_rank").withColumnRenamed("status", "orderstatus")


def sold_lines_of(order_line: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct lines with a positive count of the orders among ``latest`` that are paid or delivered."""
    sold = latest.where(F.col("orderstatus").isin(*SOLD_STATUSES)).withColumnRenamed("id", "salesorderid")
    return distinct_lines(order_line.where(F.col("productcount") > 0)).join(sold, "salesorderid")


def distinct_lines(order_line: DataFrame) -> DataFrame:
    """Order lines with repeats removed (rows with one (salesorderid, orderline) are copies).

    The aggregate de-duplicates inside each task before its shuffle, so a group of
    copies, however large, is collapsed where it is read.
    """
    return order_line.dropDuplicates(list(ROW_KEYS["order_line"]))


def lines_with_current_order(order_line: DataFrame, shop_order: DataFrame,
                             order_cols: tuple[str, ...] = ("orderstatus",)) -> DataFrame:
    """Distinct lines joined to their order's current row; lines of unknown orders drop.

    The lines are de-duplicated with a map-side partial aggregate and then joined on
    the order id to the current-state window of the orders (one row per order, so an
    order with very many lines is a skewed partition that adaptive execution splits).
    """
    cols = list(dict.fromkeys(("id", "changed_at", "orderstatus", *order_cols)))
    current = current_orders(shop_order.select(*cols)).select(
        F.col("id").alias("salesorderid"), *order_cols
    )
    return distinct_lines(order_line).join(current, "salesorderid")


def sold_lines(order_line: DataFrame, shop_order: DataFrame,
               order_cols: tuple[str, ...] = ("orderstatus",)) -> DataFrame:
    """Distinct lines with a positive count whose order is currently paid or delivered."""
    cols = tuple(dict.fromkeys(("orderstatus", *order_cols)))
    lines = order_line.where(F.col("productcount") > 0)
    return lines_with_current_order(lines, shop_order, cols).where(
        F.col("orderstatus").isin(*SOLD_STATUSES)
    )
