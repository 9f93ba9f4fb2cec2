"""Inputs at the edges of the JSON, text, column and stream rules; the rows are made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.functions.terms import terms
from stockroom.plans import quality
from stockroom.sources.tables import Tables
from stockroom.streaming import orders as streams


def test_terms_are_split_before_they_are_lowered(spark):
    row = spark.createDataFrame([("\u0130stanbul 5 ШАПКА-ушанка",)], "s string").select(terms(F.col("s"))).first()
    assert row[0] == ["i\u0307stanbul", "5", "шапка", "ушанка"]


def test_amounts_too_wide_for_their_column_are_reported(spark, scratch):
    wide = spark.createDataFrame([(1, 1, Decimal("12345678901234567.00")), (2, 1, Decimal("5.00"))],
                                 "productid bigint, vendorid bigint, unitcost decimal(20,2)").withColumn("fromdate", F.current_date())
    wide.write.parquet(os.path.join(scratch, "offer_price.parquet"))
    rules = {"offer_price": quality.COLUMN_RULES["offer_price"]}
    found = quality.check_columns(Tables(spark, scratch), rules).where("rule = 'precision'").collect()
    assert [(r["column"], r["value"]) for r in found] == [("unitcost", "12345678901234567.00")]


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_files_and_folders(spark, sf0001, scratch, as_folder):
    source = sf0001
    if as_folder:
        source = os.path.join(scratch, "tables")
        for name in ("shop_order", "order_line"):
            Tables(spark, sf0001)[name].repartition(3).write.parquet(f"{source}/{name}.parquet")
    lines = streams.order_line_stream_load(spark, source, os.path.join(scratch, f"lines{as_folder}"))
    assert lines.count() == Tables(spark, sf0001)["order_line"].dropDuplicates(["salesorderid", "orderline"]).count()
    root = os.path.join(scratch, f"orders{as_folder}")
    first = streams.order_current_stream(spark, source, root, 1)
    orders = Tables(spark, sf0001)["shop_order"].select("id").distinct().count()
    assert first.count() == orders == streams.order_current_stream(spark, source, root).count()


def test_a_clean_batch_is_reported_as_published(spark, sf0001, scratch, monkeypatch):
    none = quality.all_violations(Tables(spark, sf0001)).limit(0)
    monkeypatch.setattr(quality, "all_violations", lambda t: none)
    rows = jobs.quality_audit(spark, sf0001, os.path.join(scratch, "audit")).collect()
    assert [(r["violations"], r["published"]) for r in rows] == [(0, True)]
