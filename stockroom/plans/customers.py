"""Customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import email_key
from stockroom.operators.writes import delete_by_keys
from stockroom.sources.storage import write_table
from stockroom.sources.tables import Tables


def customer_merge_duplicates(t: Tables, out: str) -> DataFrame:
    """Merge accounts with one email key into the oldest, and move their orders to it.

    Writes ``customer_account`` without the removed accounts, ``shop_order`` with moved customer
    ids and ``merged_account``, the map from removed to kept ids, under ``out``.  Accounts
    without an email stay apart.  Returns the kept accounts with what they gained.
    """
    accounts = t["customer_account"]
    keyed = accounts.select("id", "created_at", email_key(F.col("email")).alias("key")).where("key is not null")
    oldest = keyed.groupBy("key").agg(F.min(F.struct("created_at", "id")).getField("id").alias("kept_id"))
    merged = write_table(keyed.join(oldest, "key").where("id <> kept_id").select("id", "kept_id"), f"{out}/merged_account")
    kept = write_table(delete_by_keys(accounts, merged, ["id"]), f"{out}/customer_account")
    owners = merged.withColumnRenamed("id", "customerid")
    orders = t["shop_order"]
    moved = orders.join(owners, "customerid", "left").withColumn("customerid", F.coalesce("kept_id", "customerid"))
    moved = write_table(moved.select(*orders.columns), f"{out}/shop_order")
    gained = merged.groupBy(F.col("kept_id").alias("id")).agg(F.count(F.lit(1)).alias("merged"))
    held = moved.select(F.col("customerid").alias("id"), F.col("id").alias("orderid")).distinct() \
        .groupBy("id").agg(F.count("orderid").alias("orders"))
    return kept.select("id", "email").join(gained, "id", "left").join(held, "id", "left").fillna(0, ["merged", "orders"])


# Reference SQL (DuckDB dialect), used by the test-suite.
CUSTOMER_MERGE_DUPLICATES_SQL = """
WITH a AS (SELECT id, email, first_value(id) OVER (PARTITION BY lower(trim(email)) ORDER BY created_at, id) AS kept
           FROM customer_account),
o AS (SELECT coalesce(a.kept, s.customerid) AS id, count(DISTINCT s.id) AS orders
      FROM shop_order s LEFT JOIN a ON a.id = s.customerid GROUP BY 1),
m AS (SELECT kept AS id, count(*) - 1 AS merged FROM a GROUP BY 1)
SELECT a.id, a.email, m.merged, coalesce(o.orders, 0) AS orders
FROM a JOIN m ON m.id = a.id LEFT JOIN o ON o.id = a.id
"""
