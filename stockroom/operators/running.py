"""Running totals and values carried along a long order of rows, spread over many tasks.

A window over a group sorts all of it in one task, which a best-seller's lines or a whole
table would overfill.  Here the rows are dealt into runs of neighbours, as many as there are
shuffle partitions.  Each run is worked through on its own.  Runs are neighbours, so only a
run's first and last group can go on in another one.  What a run takes over from the others
therefore fits in two small rows for each run, however many groups there are.

Rows with a NULL among their group columns are left out, and the order tells all rows of a group apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.sources.storage import run_folder, write_table


def _in_runs(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """The rows, stored once, with ``_run``, the number of their run; stored, since sampled bounds may differ in a rerun."""
    spark = rows.sparkSession
    for c in group:
        rows = rows.where(F.col(c).isNotNull())
    runs = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *group, *order)
    return write_table(runs.withColumn("_run", F.spark_partition_id()), f"{run_folder(spark, 'runs')}/rows")


def _of_shared_groups(runs: DataFrame, group: list[str]) -> DataFrame:
    """The rows of each run's first and last group."""
    if not group:
        return runs
    key = F.struct(*group)
    edges = runs.groupBy("_run").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    return runs.join(F.broadcast(edges), "_run").where((key == F.col("_first")) | (key == F.col("_last")))


def running_total(rows: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including each one."""
    runs = _in_runs(rows, group, order)
    before = Window.partitionBy(*group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = _of_shared_groups(runs, group).groupBy(*group, "_run").agg(F.sum(value).alias("_sum")) \
        .select(*group, "_run", F.sum("_sum").over(before).alias("_before"))
    inside = Window.partitionBy(*group, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(value).over(inside)
    kind = runs.select(F.sum(value).alias(name)).schema[0].dataType
    return runs.join(F.broadcast(starts), [*group, "_run"], "left") \
        .withColumn(name, F.coalesce(F.col("_before") + total, total).cast(kind)).drop("_run", "_before")


def carry(rows: DataFrame, group: list[str], order: list[str], columns: list[str], ahead: bool = False) -> DataFrame:
    """Replace NULLs in ``columns`` by the group's last value before the row, or with ``ahead`` by the next one after it."""
    runs = _in_runs(rows, group, order)
    farthest = F.min_by if ahead else F.max_by

    def last_before(c: str, keys: list[str], by: list[str], until: int) -> Column:
        # To look ahead the rows are gone through backwards: a frame up to the group's end is read anew for each of its rows.
        along = Window.partitionBy(*keys).orderBy(*[F.desc(o) if ahead else F.asc(o) for o in by])
        return F.last(c, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, until))

    ends = _of_shared_groups(runs, group).groupBy(*group, "_run").agg(*[
        farthest(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_{c}") for c in columns])
    taken_over = ends.select(*group, "_run", *[last_before(f"_{c}", group, ["_run"], -1).alias(f"_{c}") for c in columns])
    return runs.join(F.broadcast(taken_over), [*group, "_run"], "left").withColumns({
        c: F.coalesce(last_before(c, [*group, "_run"], order, Window.currentRow), F.col(f"_{c}")) for c in columns
    }).drop("_run", *[f"_{c}" for c in columns])
