"""Serving queues of needed units from queues of available ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.running import carry, running_total

#: More units than any need; the supply that stands for what nobody has.
ENDLESS = 1 << 62


def _queued(totals: DataFrame, group: list[str], order: list[str], side: str) -> DataFrame:
    """Each row as the range of units that it covers in its group's queue."""
    return totals.select(*group, F.struct(*order, (F.col("_end") - F.col("units")).alias("start"), F.col("_end").alias("end")).alias(side))


def match_queues(needs: DataFrame, supplies: DataFrame, group: list[str], need_order: list[str],
                 supply_order: list[str]) -> DataFrame:
    """Give the k-th needed unit of each group the k-th available one.

    Both sides have ``group``, their order columns, which tell a group's rows apart, and
    ``units`` above 0.  Returns one row for each need and supply that meet, with the order
    columns of both and ``units``; units beyond the supply have NULLs for the supply's columns.

    Both queues lie on one line of units.  Walking along it, every start of a row meets the
    latest row of the other side, so there are no more rows than on both sides together, and a
    group of any size is walked by many tasks.
    """
    # The rows with their totals are read from storage, so the steps below don't compute the caller's rows again.
    needs, supplies = running_total(needs, group, need_order, "units", "_end"), running_total(supplies, group, supply_order, "units", "_end")
    wanted = _queued(needs, group, need_order, "need")
    held = _queued(supplies, group, supply_order, "supply")
    kind = held.schema["supply"].dataType
    beyond = (
        needs.select(*group).distinct().join(supplies.groupBy(*group).agg(F.sum("units").alias("held")), group, "left")
        .select(*group, F.struct(*[F.lit(None).cast(kind[c].dataType).alias(c) for c in supply_order],
                                 F.coalesce("held", F.lit(0).cast("long")).alias("start"), F.lit(ENDLESS).alias("end")).alias("supply"))
    )
    starts = wanted.withColumns({"supply": F.lit(None).cast(kind), "_at": F.col("need.start"), "_side": F.lit(0)}).unionByName(
        held.unionByName(beyond).withColumns({
            "need": F.lit(None).cast(wanted.schema["need"].dataType), "_at": F.col("supply.start"), "_side": F.lit(1)}))
    met = carry(starts, group, ["_at", "_side"], ["need", "supply"])
    units = F.least("need.end", "supply.end") - F.greatest("need.start", "supply.start")
    # Of two rows that start together, the first meets nobody new.
    return met.where("need is not null and supply is not null").withColumn("units", units).where("units > 0").select(
        *group, *[F.col(f"need.{c}") for c in need_order], *[F.col(f"supply.{c}") for c in supply_order], "units")
