"""Forward lookup: the first key at or above each probe's value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.running import carry


def ceiling_lookup(probes: DataFrame, probe_col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """``probes`` plus ``ceiling``, the row of ``keys`` with the smallest ``key_col`` >= the probe's value.

    ``ceiling`` is a struct of all columns of ``keys``, NULL where there is no such key or the
    probe's value is NULL; among equal keys it is the row that sorts first.  Probes and keys are
    merged in one order and each probe takes the next key after it, however far that is, so no
    probe-key pairs are formed and no task sees all rows.
    """
    none = F.lit(None)
    probe, key = F.struct(*probes.columns), F.struct(*keys.columns)
    # Probes come before keys of equal value.  Their numbers tell equal probes apart and spread them.
    merged = probes.select(
        F.col(probe_col).alias("_at"), none.cast(keys.select(key.alias("k")).schema["k"].dataType).alias("_tie"),
        F.monotonically_increasing_id().alias("_number"), probe.alias("_probe"), F.lit(True).alias("_asks"),
    ).unionByName(keys.where(F.col(key_col).isNotNull()).select(
        F.col(key_col).alias("_at"), key.alias("_tie"), F.monotonically_increasing_id().alias("_number"),
        none.cast(probes.select(probe.alias("p")).schema["p"].dataType).alias("_probe"), F.lit(False).alias("_asks")))
    merged = merged.withColumn("ceiling", F.col("_tie"))
    found = carry(merged, [], ["_at", "_tie", "_number"], ["ceiling"], ahead=True).where("_asks")
    return found.select("_probe.*", F.when(F.col("_at").isNotNull(), F.col("ceiling")).alias("ceiling"))
