"""Stream jobs and SQL table functions against DuckDB; stream restarts and batching."""

from __future__ import annotations

import os
import shutil

import pytest

from stockroom import jobs
from stockroom.plans import sql_functions
from stockroom.streaming import orders as streams
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (jobs.order_current_stream, streams.ORDER_CURRENT_STREAM_SQL),
    (jobs.order_status_daily_stream, streams.ORDER_STATUS_DAILY_STREAM_SQL),
    (jobs.order_line_stream_load, streams.ORDER_LINE_STREAM_LOAD_SQL),
    (jobs.sql_catalogue_functions, sql_functions.SQL_CATALOGUE_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    rows = job(spark, sf001).collect()
    assert rows
    assert_same_rows(rows, duck_rows(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_odd_rows_match_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, sql))


def _split_feed(spark, source: str, table: str, target: str, parts: int) -> list[str]:
    """Write the table as several randomly split files, to arrive one by one in any order."""
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    folders = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        path = os.path.join(target, f"part{i}")
        piece.coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def _stage(spark, sf001, scratch, table, parts):
    """Files named ``<table>-<n>.parquet`` in one arrival folder."""
    staging = os.path.join(scratch, "staging")
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    for i, folder in enumerate(_split_feed(spark, sf001, table, staging, parts)):
        part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(folder, part), os.path.join(arrivals, f"{table}-{i}.parquet"))
    return arrivals


def test_current_stream_in_batches_with_restart(spark, sf001, scratch):
    arrivals = _stage(spark, sf001, scratch, "shop_order", 4)
    root = os.path.join(scratch, "state")
    # First run sees two files per trigger; a second run over the same checkpoint adds nothing.
    first = streams.order_current_stream(spark, arrivals, root, max_files_per_trigger=2).collect()
    again = streams.order_current_stream(spark, arrivals, root, max_files_per_trigger=2).collect()
    expected = duck_rows(sf001, streams.ORDER_CURRENT_STREAM_SQL)
    assert_same_rows(first, expected)
    assert_same_rows(again, expected)


def test_line_stream_exactly_once_across_restart(spark, sf001, scratch):
    arrivals = _stage(spark, sf001, scratch, "order_line", 3)
    root = os.path.join(scratch, "lines")
    streams.order_line_stream_load(spark, arrivals, root, max_files_per_trigger=1)
    # A repeated file arrives after the restart: its keys are already loaded.
    shutil.copy(os.path.join(arrivals, "order_line-0.parquet"), os.path.join(arrivals, "order_line-9.parquet"))
    rows = streams.order_line_stream_load(spark, arrivals, root, max_files_per_trigger=1).collect()
    assert_same_rows(rows, duck_rows(sf001, streams.ORDER_LINE_STREAM_LOAD_SQL))


def test_daily_counts_ignore_repeats_arriving_later(spark, sf001, scratch):
    arrivals = _stage(spark, sf001, scratch, "shop_order", 2)
    root = os.path.join(scratch, "daily")
    streams.order_status_daily_stream(spark, arrivals, root)
    shutil.copy(os.path.join(arrivals, "shop_order-1.parquet"), os.path.join(arrivals, "shop_order-5.parquet"))
    rows = streams.order_status_daily_stream(spark, arrivals, root).collect()
    assert_same_rows(rows, duck_rows(sf001, streams.ORDER_STATUS_DAILY_STREAM_SQL))


def test_late_older_changes_never_replace_newer_state(spark, sf001, scratch):
    feed = spark.read.parquet(os.path.join(sf001, "shop_order.parquet"))
    cut = feed.selectExpr("percentile_approx(changed_at, 0.5)").first()[0]
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    # The newer half arrives in the first file, the older half afterwards.
    for i, part in enumerate((feed.where(feed.changed_at >= cut), feed.where(feed.changed_at < cut))):
        folder = os.path.join(scratch, f"part{i}")
        part.coalesce(1).write.parquet(folder)
        name = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(folder, name), os.path.join(arrivals, f"shop_order-{i}.parquet"))
    rows = streams.order_current_stream(spark, arrivals, os.path.join(scratch, "state"), max_files_per_trigger=1)
    assert_same_rows(rows.collect(), duck_rows(sf001, streams.ORDER_CURRENT_STREAM_SQL))
