"""Seeded, layout-independent random draws for the data generators.

A draw is a hash of (seed, tag, key), so it depends only on the entity it is for and
never on partitioning, task order or retries: a lost executor recomputes exactly the
same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_int(seed: int, tag: str, key: Column, lo: int | Column, hi: int | Column) -> Column:
    """Whole number drawn uniformly from lo..hi (inclusive) for each key."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(tag), key)
    span = (hi_c - lo_c + F.lit(1)).cast("bigint")
    return (lo_c.cast("bigint") + F.pmod(h, span)).cast("bigint")
