"""Helpers that several corpus operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters between the words of a plain text: space, tab, line ends, vertical tab and form feed.
BLANKS = "[\\x20\\x09-\\x0D]+"
#: Random numbers that stand for the bytes of a word.  A-Z count as small letters, white space as nothing.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
BYTE_VALUES[[0x20, *range(0x09, 0x0E)]] = 0
#: Bytes of text whose words are hashed at a time; a longer text is taken whole.
HASHED_BYTES = 1 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def small_letters(text: Column) -> Column:
    """The text with A-Z as small letters and all other characters as they are; '' for a null."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def blank_words(text: Column) -> Column:
    """The text's words, split at white space, as an array; empty for a null, empty or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, one after the other, and the edges between the texts among them.

    Words are what ``blank_words`` finds once A-Z are small letters.  Text ``i`` has the words from
    ``edges[i]`` to ``edges[i + 1]``; a null or blank text has none.  No word's hash is expected to be 0.
    """
    edges, found = np.zeros(len(texts) + 1, np.int64), [np.empty(0, np.uint64)]
    if len(texts):
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, int(ends[first]) + HASHED_BYTES, "right")) - 1)
            hashes, within = _hash_piece(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
            edges[first + 1:last + 1] = edges[first] + within[1:]
            found.append(hashes)
            first = last
    return np.concatenate(found), edges


def _hash_piece(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = BYTE_VALUES[data]
    begins = values != 0
    heads = ends[:-1][ends[:-1] < len(data)]
    at_head = begins[heads]
    begins[1:] &= values[:-1] == 0
    begins[heads] = at_head
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    # A word's hash is a polynomial over its bytes; the white space behind it adds nothing.
    lengths = np.diff(np.append(starts, len(data)))
    starts_at = starts - starts[0]
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    place = np.arange(len(data) - starts[0]) - np.repeat(starts_at, lengths)
    hashes = np.add.reduceat(values[starts[0]:] * powers[place], starts_at)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32), np.searchsorted(starts, ends)


def rank_in_groups(rows: DataFrame, group: list[str], order: Column, rank: str, buckets: int = 256) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in the order of a 64-bit hash, without gaps.

    A window over the whole group would sort it in one task.  The hash's top bits cut
    every group into ``buckets`` even runs instead: the runs are counted, each run starts
    where the ones before it end, and only a run is ever sorted in one place.  ``order``
    must spread over all 64 bits, as ``xxhash64`` does.
    """
    shift = 64 - (buckets - 1).bit_length()
    keyed = rows.withColumns({"_order": order}).withColumns({
        "_run": F.shiftright(F.col("_order"), shift),
        **{f"_g{i}": F.struct(F.col(name)) for i, name in enumerate(group)},
    })
    keys = [f"_g{i}" for i in range(len(group))]
    before = Window.partitionBy(*keys).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(*keys, "_run").agg(F.count(F.lit(1)).alias("_rows"))
        .select(*keys, "_run", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*keys, "_run").orderBy("_order")
    return (
        keyed.join(starts, [*keys, "_run"])
        .withColumn(rank, F.col("_start") + F.row_number().over(inside) - 1)
        .drop(*keys, "_run", "_start", "_order")
    )
