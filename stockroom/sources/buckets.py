"""A table kept in buckets of consecutive ids, so that a merge rewrites only what it touches."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.sources.storage import TableSet

#: Width, in ids, of one bucket.
BUCKET_WIDTH = 100_000


class BucketedTable:
    """Rows with a whole-number id under ``root``; rows without an id share one bucket.

    The table is published by a manifest that names every bucket's folder, so readers see a
    merge whole or not at all.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, width: int = BUCKET_WIDTH):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.tables = TableSet(spark, root)
        self.bucket = F.coalesce(F.floor(F.col(key) / F.lit(width)).cast("string"), F.lit("none"))

    def _meta(self) -> dict:
        return (self.tables.current() or {}).get("meta", {})

    def merge(self, changes: DataFrame, pick: Callable[[DataFrame], DataFrame], batch: int | None = None) -> None:
        """Apply ``pick`` to the changes together with the rows held in their buckets, and store what it returns.

        ``batch`` numbers the merges of a stream: one that was published before is left out.
        """
        meta = self._meta()
        if batch is not None and meta.get("batch", -1) >= batch:
            return
        buckets = dict(meta.get("buckets", {}))
        touched = [r[0] for r in changes.select(self.bucket).distinct().collect()]
        if not touched:
            return
        held = [buckets[b] for b in touched if b in buckets]
        rows = changes.unionByName(self.spark.read.schema(self.schema).parquet(*held)) if held else changes
        # A fresh folder for each attempt: nothing is overwritten, and no manifest names what a failed attempt left.
        version = f"{self.root}/v-{uuid.uuid4().hex}"
        merged = pick(rows).withColumn("id_bucket", self.bucket)
        merged.repartition("id_bucket").write.mode("errorifexists").partitionBy("id_bucket").parquet(version)
        buckets.update({b: f"{version}/id_bucket={b}" for b in touched})
        self.tables.publish({}, meta={"buckets": buckets, "batch": batch})

    def read(self) -> DataFrame:
        buckets = self._meta().get("buckets")
        if not buckets:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*buckets.values())
