"""Join helpers shared by the catalogue, report and order plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.sources.storage import ensure_checkpoint_dir

#: Largest side, in rows, that the helpers below will ever mark for broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The proof is a count that stops after ``max_rows + 1`` rows, so it costs at most
    one pass over a bounded prefix.  A larger side is returned unmarked and the join
    stays a shuffle join, which adaptive execution can still split when a key is hot.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def small_result(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise a small derived result once and mark it for broadcast if its size allows.

    Used for results bounded by fixed-size master data (category subtrees and the
    category closure), which are computed by iterative plans: checkpointing them to
    the shared checkpoint folder runs the iteration once, cuts its lineage, and lets
    the size proof and every later join read the stored rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return broadcast_if_small(df.checkpoint(eager=True), max_rows)


def product_names(product: DataFrame) -> DataFrame:
    return product.select(F.col("id").alias("productid"), F.col("name").alias("product"))


def vendor_names(maker: DataFrame) -> DataFrame:
    return maker.select(F.col("id").alias("vendorid"), F.col("name").alias("vendor"))


def label_offers(df: DataFrame, product: DataFrame, maker: DataFrame) -> DataFrame:
    """Add product and vendor names to rows keyed by (productid, vendorid).

    Inner joins: an offer whose product or vendor row is missing drops out.  Both
    name tables are keyed by a unique id, so no row is multiplied.
    """
    return df.join(product_names(product), "productid").join(vendor_names(maker), "vendorid")
