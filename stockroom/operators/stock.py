"""Stock locations and stock totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.schema import ROW_KEYS


def distinct_stock(bin_stock: DataFrame) -> DataFrame:
    """Stock rows with repeats removed.

    Rows equal on (productid, vendorid, binid) are copies, so de-duplicating on that
    key is exact; the partial aggregate removes most repeats before the shuffle.
    """
    return bin_stock.dropDuplicates(list(ROW_KEYS["bin_stock"]))


def offer_totals(stock: DataFrame) -> DataFrame:
    """Units per offer of raw (possibly repeated) stock rows; zero totals kept.

    Repeats are removed by an aggregate that first de-duplicates inside each task,
    so even a group of copies holding a large share of all rows is collapsed before
    it is shuffled; the per-offer sum is then again partial before its shuffle.  The
    result is clustered on the offer key, which a following join to the price in
    force (also clustered on the offer) reuses.
    """
    return stock_by_offer(distinct_stock(stock))


def city_bins(storage_bin: DataFrame, city: str | None = None, city_id: int | None = None,
              warehouse_id: int | None = None) -> DataFrame:
    """Bin ids of the known bins in a city (by exact name or id) and optionally one site."""
    bins = storage_bin
    if city is not None:
        bins = bins.where(F.col("cityname") == F.lit(city))
    if city_id is not None:
        bins = bins.where(F.col("cityid") == F.lit(city_id))
    if warehouse_id is not None:
        bins = bins.where(F.col("warehouseid") == F.lit(warehouse_id))
    return bins.select(F.col("id").alias("binid"))


def stock_in_bins(stock: DataFrame, bins: DataFrame) -> DataFrame:
    """Stock rows whose bin is one of ``bins`` (a semi join: a bin never multiplies rows)."""
    return stock.join(bins, "binid", "left_semi")


def stock_by_offer(stock: DataFrame) -> DataFrame:
    """Units per offer (productid, vendorid); a total of 0 is kept.

    A hash aggregate with a map-side partial sum, so a hot offer is reduced to one
    row per task before it is shuffled.
    """
    return stock.groupBy("productid", "vendorid").agg(
        F.sum(F.col("productcount").cast("bigint")).alias("quantity")
    )
