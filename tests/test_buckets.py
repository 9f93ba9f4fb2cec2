"""Tables in buckets of ids: a merge leaves the buckets alone that it doesn't touch."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.sources.buckets import BucketedTable

SCHEMA = T.StructType().add("id", T.LongType()).add("units", T.LongType())


def largest(rows):
    return rows.groupBy("id").agg(F.max("units").alias("units"))


def test_merges_rewrite_touched_buckets_only(spark, scratch):
    table = BucketedTable(spark, scratch, SCHEMA, "id", width=10)
    assert table.read().collect() == []
    table.merge(spark.createDataFrame([(1, 5), (12, 5), (None, 1)], SCHEMA), largest, batch=0)
    before = set(table.read().inputFiles())
    table.merge(spark.createDataFrame([(1, 7), (2, 1), (1, 7)], SCHEMA), largest, batch=1)
    assert {tuple(r) for r in table.read().collect()} == {(1, 7), (2, 1), (12, 5), (None, 1)}
    assert len(before & set(table.read().inputFiles())) == 2
    # A batch that was merged before changes nothing, nor does one without rows.
    table.merge(spark.createDataFrame([(1, 99)], SCHEMA), largest, batch=1)
    table.merge(spark.createDataFrame([], SCHEMA), largest, batch=2)
    assert {tuple(r) for r in table.read().collect()} == {(1, 7), (2, 1), (12, 5), (None, 1)}
