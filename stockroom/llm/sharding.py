"""Splitting a corpus into shards of nearly equal bytes that keep equal texts together.

The documents fall into cells by a hash of their text, so equal texts share a cell and a
cell is never cut.  The cells, in order, are the atomic groups of a minimax contiguous
partition: a binary search finds the smallest capacity for which packing them greedily
needs no more than the wanted number of shards.  There are as many cells whatever the
size of the corpus, so the driver plans the cuts from a table of fixed size, and a shard
exceeds an even share by less than one cell.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import rank_in_groups, read_documents
from stockroom.sources.storage import run_folder, write_table

#: Cells that a corpus is divided into; the driver holds one number for each.
CELLS = 1 << 16


def _fits(sums: list[int], shards: int, capacity: int) -> bool:
    """Whether greedy packing fills at most ``shards`` shards; sums[i] is the size of the first i groups."""
    at, end = 0, len(sums) - 1
    for _ in range(shards):
        if at == end:
            break
        at = bisect_right(sums, sums[at] + capacity) - 1
    return at == end


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which ``shards`` contiguous runs hold all ``sizes``, none of them cut."""
    sums = [0, *accumulate(sizes)]
    low, high = max([*sizes, -(-sums[-1] // shards)]), sums[-1]
    while low < high:
        middle = (low + high) // 2
        if _fits(sums, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def cut_groups(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group, groups taken in order, with the smallest possible largest shard.

    A group larger than an even share takes a shard for itself, so that it doesn't set the
    capacity of the others.  Within the capacity found, every cut is placed as near to an
    even share of what is left as the later shards allow; otherwise the last would be short.
    """
    own: list[int] = []
    while len(own) < shards - 1:
        rest = sum(sizes) - sum(sizes[i] for i in own)
        large = [i for i, size in enumerate(sizes) if i not in own and size * (shards - len(own)) > rest]
        if not large:
            break
        own.append(max(large, key=lambda i: sizes[i]))
    out = [0] * len(sizes)
    for shard, i in enumerate(own):
        out[i] = shards - 1 - shard
    alone = set(own)
    order = [i for i in range(len(sizes)) if i not in alone]
    left = shards - len(own)
    sums = [0, *accumulate(sizes[i] for i in order)]
    capacity = smallest_capacity([sizes[i] for i in order], left)
    earliest = [len(order)]  # earliest[k]: the first group from which k shards can hold the rest
    for _ in range(left):
        earliest.append(bisect_left(sums, sums[earliest[-1]] - capacity))
    start = 0
    for shard in range(left):
        behind = left - shard - 1
        last = bisect_right(sums, sums[start] + capacity) - 1
        even = sums[start] + (sums[-1] - sums[start]) / (behind + 1)
        cut = bisect_left(sums, even)
        if cut > start + 1 and even - sums[cut - 1] < sums[min(cut, len(order))] - even:
            cut -= 1
        cut = min(max(cut, earliest[behind], start), last)
        for i in order[start:cut]:
            out[i] = shard
        start = cut
    return out


def assign_shards(rows: DataFrame, size: str, together: Column, shards: int, order: Column) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place in the shard, from 0) to every row.

    Rows whose ``together`` is equal stay in one shard.  ``size`` names the column to balance
    (null counts as 0), ``order`` is a hash that settles the slots; rows equal in it are
    copies and take neighbouring slots.  The rows are written once to the shared work folder,
    so pass only the columns that are needed; an empty table gives an empty result.
    """
    folder = run_folder(rows.sparkSession, "shards")
    celled = rows.withColumns({"_cell": F.pmod(F.xxhash64(together), F.lit(CELLS)).cast("int"), "_slot_order": order})
    celled = write_table(celled, f"{folder}/cells")
    held = celled.groupBy("_cell").agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("held")).orderBy("_cell").collect()
    spread = cut_groups([r.held for r in held], shards)
    # Runs of neighbouring cells with one shard: few, however many cells there are.
    runs = [(r._cell, shard) for k, (r, shard) in enumerate(zip(held, spread)) if k == 0 or spread[k - 1] != shard]
    shard = F.lit(runs[0][1] if runs else 0)
    for first, value in runs[1:]:
        shard = F.when(F.col("_cell") >= first, value).otherwise(shard)
    placed = celled.withColumn("shard", shard.cast("int"))
    return rank_in_groups(placed, ["shard"], F.col("_slot_order"), "slot", 1024).drop("_cell", "_slot_order")


def document_shards(spark, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard by bytes (text plus 16 bytes of framing), with a checksum of its text.

    A null text has no bytes.  ``grown_shard`` is null: it belongs to sharding by key.
    """
    docs = read_documents(spark, folder)
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    )
    placed = assign_shards(sized, "size", F.col("text_hash"), shards, F.xxhash64("doc_id", "text_hash"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
