"""Structured Streaming jobs over the order change feed and incoming order lines.

Each job reads its source as a file stream, keeps its state in Spark's checkpointed
state store, and lands every micro-batch in a folder named by the batch id.  A batch
replayed after a failure rewrites the same folder, so the landed data never holds a
batch twice; restarting from the checkpoint resumes after the last committed batch.

* ``order_current_stream``: a table in buckets of order ids keeps, per order, the
  version with the newest change (then the later lifecycle status).  Late changes are
  compared with the held version and never win when older.
* ``order_status_daily_stream``: streaming de-duplication of exact repeats (state
  without a watermark, so a repeat arriving any time later is still recognised);
  the distinct changes are landed, and the days that a batch adds to are counted
  anew, late rows in their own day.
* ``order_line_stream_load``: streaming de-duplication on the line key; the first
  arrival of a key is landed and later ones are dropped.

Recognising a repeat however late it arrives means the de-duplication state keeps
every key seen; on a large cluster run these jobs with the RocksDB state store
provider (``spark.sql.streaming.stateStore.providerClass``), which keeps that state
on local disk of the executors and in the checkpoint rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators.orders import status_rank
from stockroom.schema import ROW_KEYS, SCHEMAS
from stockroom.sources.buckets import BucketedTable
from stockroom.sources.storage import TableSet


def read_feed(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files under ``folder`` read as a stream with the declared schema.

    ``folder`` may hold the table as ``<table>.parquet`` (file or directory) or as a
    directory of arriving files named ``<table>*.parquet``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def _with_batch(table: str) -> T.StructType:
    """The table's schema plus the ``batch`` folder column of the landing area."""
    return T.StructType(SCHEMAS[table].fields + [T.StructField("batch", T.IntegerType(), True)])


def _land(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _run(stream: DataFrame, checkpoint: str, landing: str, mode: str) -> None:
    query = (
        stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        .foreachBatch(_land(landing)).trigger(availableNow=True).start()
    )
    query.awaitTermination()


CURRENT_COLUMNS = ("id", "orderstatus", "customerid", "orderdate", "changed_at")


def newest_versions(changes: DataFrame) -> DataFrame:
    """One row per order id: its newest version among ``changes``, a table of ``CURRENT_COLUMNS``."""
    version = F.struct("changed_at", status_rank().alias("rank"), "orderstatus", "customerid", "orderdate")
    newest = changes.groupBy("id").agg(F.max(version).alias("v"))
    return newest.select("id", *[F.col(f"v.{c}").alias(c) for c in CURRENT_COLUMNS[1:]])


def order_current_stream(spark: SparkSession, folder: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge what has arrived of the feed into the table of current orders under ``root``; return the table.

    The table holds one row per order, in buckets of consecutive ids.  A micro-batch rewrites
    only the buckets that it touches and publishes them with its number, so a repeated batch
    is recognised and a later call reads the new files and their buckets only.
    """
    schema = T.StructType([SCHEMAS["shop_order"][c] for c in CURRENT_COLUMNS])
    table = BucketedTable(spark, f"{root}/current", schema, "id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*CURRENT_COLUMNS), newest_versions, batch_id)

    feed = read_feed(spark, folder, "shop_order", max_files_per_trigger)
    feed.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(merge) \
        .trigger(availableNow=True).start().awaitTermination()
    return table.read()


DAILY_COUNTS = "day date, orderstatus string, changes long, orders long"


def order_status_daily_stream(spark: SparkSession, folder: str, root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the de-duplicating change stream; return changes and orders per day and status.

    Each micro-batch counts only the days that it adds to anew, and publishes them beside the
    counts of the other days.  Changes are landed in order of their day, so reading a few days
    back skips most of what was landed before.
    """
    counts = TableSet(spark, f"{root}/counts")
    landed = T.StructType([SCHEMAS["shop_order"][c] for c in ("id", "orderstatus")]).add("batch", T.IntegerType()).add("day", T.DateType())

    def count(batch: DataFrame, batch_id: int) -> None:
        before = counts.current()
        if before and before["meta"]["batch"] >= batch_id:
            return
        _land(f"{root}/landed")(batch.withColumn("day", F.to_date("changed_at")).sortWithinPartitions("day"), batch_id)
        # Batches after this one can't have landed yet.
        rows = spark.read.schema(landed).parquet(f"{root}/landed")
        days = [r[0] for r in rows.where((F.col("batch") == batch_id) & F.col("day").isNotNull()).select("day").distinct().collect()]
        touched = F.col("day").isin(days) | F.col("day").isNull()
        daily = rows.where(touched).groupBy("day", "orderstatus").agg(
            F.count("*").alias("changes"), F.countDistinct("id").alias("orders"))
        if before:
            daily = counts.table("daily").where(~touched).unionByName(daily)
        counts.publish({"daily": daily.coalesce(1)}, meta={"batch": batch_id})

    feed = read_feed(spark, folder, "shop_order", max_files_per_trigger)
    feed.dropDuplicates().writeStream.outputMode("append").option("checkpointLocation", f"{root}/checkpoint") \
        .foreachBatch(count).trigger(availableNow=True).start().awaitTermination()
    return counts.table("daily") if counts.current() else spark.createDataFrame([], DAILY_COUNTS)


def order_line_stream_load(spark: SparkSession, folder: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Land each order line key once; return the loaded lines."""
    feed = read_feed(spark, folder, "order_line", max_files_per_trigger)
    first_arrivals = feed.dropDuplicates(list(ROW_KEYS["order_line"]))
    _run(first_arrivals, f"{root}/checkpoint", f"{root}/landed", "append")
    landed = spark.read.schema(_with_batch("order_line")).parquet(f"{root}/landed")
    return landed.select(*SCHEMAS["order_line"].fieldNames())


# Reference SQL (DuckDB dialect): what each stream holds once the whole feed is consumed.
ORDER_CURRENT_STREAM_SQL = """
SELECT id, orderstatus, customerid, orderdate, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC,
    coalesce(list_position(['Новый','Подтвержден','Оплачен','Доставлен','Отменен'], orderstatus), 0) DESC,
    orderstatus DESC, customerid DESC, orderdate DESC) AS rn
  FROM shop_order) WHERE rn = 1
"""

ORDER_STATUS_DAILY_STREAM_SQL = """
SELECT CAST(changed_at AS DATE) AS day, orderstatus, count(*) AS changes, count(DISTINCT id) AS orders
FROM (SELECT DISTINCT * FROM shop_order) d GROUP BY 1, 2
"""

ORDER_LINE_STREAM_LOAD_SQL = """
SELECT DISTINCT * FROM order_line
"""
