"""Table mutations expressed as DataFrame transformations.

Parquet tables are immutable, so an insert, update or delete produces the new
version of a table as a DataFrame, which a job then writes to a new folder and
publishes (see :mod:`stockroom.sources.storage`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.sources.storage import ensure_checkpoint_dir


def insert_select(target_schema: T.StructType, rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Shape ``rows`` into the target's columns for an append.

    Columns the rows do not carry take their default (or NULL); a column the rows
    carry keeps its value, an explicit NULL included.
    """
    defaults = defaults or {}
    cols = []
    for f in target_schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def assign_consecutive_ids(df: DataFrame, order: list[str], id_col: str = "seq", start: int = 1,
                           partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order`` (which must be unique).

    A global ``row_number()`` would pull every row into one task.  Instead the rows
    are range-partitioned on the order and sorted within each partition, the result
    is checkpointed to the shared checkpoint folder (the sampled range bounds must not
    change between evaluations), each partition is counted, and every row gets its
    partition's offset plus its position inside the partition.  Only the per-partition
    counts, one number per partition, reach the driver.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    local = ranged.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    counts = dict(local.groupBy("_pid").count().collect())
    offsets, running = [], start
    for pid in range(n):
        offsets.append((pid, running))
        running += counts.get(pid, 0)
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset bigint")
    numbered = local.join(F.broadcast(offset_df), "_pid")
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return numbered.withColumn(id_col, F.col("_offset") + position).drop("_pid", "_mid", "_offset")


def insert_ignore(target: DataFrame | None, rows: DataFrame, keys: dict[str, Column],
                  order: list[str]) -> DataFrame:
    """Rows of ``rows`` that an ``INSERT ... ON CONFLICT DO NOTHING`` would insert.

    Rows are applied in ``order`` (unique).  A row is skipped when any of its ``keys``
    (name -> key expression) equals that of a row already in ``target`` or of a row
    inserted before it; a skipped row blocks nothing.  NULL keys never clash.

    Rows that clash with the target are removed with anti joins.  The rest is
    resolved in rounds: a row that comes first on every key among the remaining
    candidates is certainly inserted, and every candidate sharing a key with it is
    certainly skipped.  Firsts are found with a partial aggregate (minimum sequence
    number per key) and a join, so a very common key is never sorted in one task.
    With a single key one round suffices.
    """
    names = list(keys)
    cand = rows.select("*", *[keys[k].alias(f"_key_{k}") for k in names])
    if target is not None:
        tgt = target.select(*[keys[k].alias(f"_key_{k}") for k in names])
        for k in names:
            col = f"_key_{k}"
            cand = cand.join(tgt.select(col).where(F.col(col).isNotNull()).distinct(), col, "left_anti")
    cand = assign_consecutive_ids(cand, order, id_col="_seq")
    accepted: DataFrame | None = None
    while True:
        firsts = cand
        for k in names:
            col = f"_key_{k}"
            mins = cand.where(F.col(col).isNotNull()).groupBy(col).agg(F.min("_seq").alias(f"_min_{k}"))
            firsts = firsts.join(mins, col, "left")
        is_first = F.lit(True)
        for k in names:
            is_first = is_first & (F.col(f"_min_{k}").isNull() | (F.col(f"_min_{k}") == F.col("_seq")))
        new = firsts.where(is_first).select(cand.columns).checkpoint(eager=True)
        accepted = new if accepted is None else accepted.unionByName(new)
        rest = cand.join(new.select("_seq"), "_seq", "left_anti")
        for k in names:
            col = f"_key_{k}"
            rest = rest.join(new.select(col).where(F.col(col).isNotNull()), col, "left_anti")
        rest = rest.checkpoint(eager=True)
        if rest.isEmpty():
            break
        cand = rest
    return accepted.drop("_seq", *[f"_key_{k}" for k in names])


def update_by_key(target: DataFrame, changes: DataFrame, key: list[str],
                  assignments: dict[str, Column]) -> DataFrame:
    """Target rows with ``assignments`` applied where ``changes`` has the key.

    Every assignment sees the old row (and the change row's columns, prefixed
    ``new_``), as in SQL UPDATE; rows without a change keep their values.
    """
    renamed = changes.select(
        *key, *[F.col(c).alias(f"new_{c}") for c in changes.columns if c not in key],
        F.lit(True).alias("_matched"),
    )
    joined = target.join(renamed, key, "left")
    cols = []
    for c in target.columns:
        if c in assignments:
            cols.append(F.when(F.col("_matched"), assignments[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def delete_by_keys(target: DataFrame, doomed: DataFrame, key: list[str]) -> DataFrame:
    """Target rows whose key is not among ``doomed``'s keys."""
    return target.join(doomed.select(*key).distinct(), key, "left_anti")
