"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.sources.storage import run_folder, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node in ``links`` (``a``, ``b``).

    Two steps alternate until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours.  That halves long chains instead of walking
    them, and a node with very many neighbours costs one partial minimum and a join that
    Spark can split.  Each round is written to the shared work folder.
    """
    folder = run_folder(links.sparkSession, "components")
    edges = write_table(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    before, step = None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")).distinct()
        before, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        larger = both.join(least, F.col("a") == F.col("of")).where("b > a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        smaller = larger.join(least, F.col("a") == F.col("of"))
        smaller = smaller.select("a", F.col("least").alias("b")).union(
            smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = write_table(smaller.distinct(), f"{folder}/{step}")
