"""Drawing the documents that resemble a target, by the importance of their words and word pairs.

A feature is a word or two neighbouring words.  Features fall into buckets by the CRC-32 of
their bytes.  A bucket gains by how much more frequent it is in the target's texts than in the
documents; a document weighs the mean gain of its features.  Seeded Gumbel noise on top of
the weights turns taking the highest scores into drawing without replacement.

Most words of a text are frequent ones.  Their CRC states, and the buckets of frequent pairs,
are looked up in a vocabulary of bounded size that every task receives (the head).  The CRC of
whatever it lacks is taken from the bytes (the tail), so the totals are exact either way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import read_documents
from stockroom.operators.writes import assign_consecutive_ids
from stockroom.sources.storage import run_folder, write_table

BUCKETS = 10_000
#: Most words, and most pairs, that the vocabulary of frequent features holds.
HEAD_SIZE = 1 << 16
#: Bytes of text whose words are looked up at a time; a longer text is taken whole.
PIECE_BYTES = 1 << 20
#: Longer words are left to zlib, one by one.
LONG_WORD = 64

U32, U64 = np.uint32, np.uint64
#: Bytes with A-Z as small letters, and which of them belong to words: letters, digits and all beyond ASCII.
SMALL = np.arange(256, dtype=np.uint8)
SMALL[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: The CRC-32 step of each byte value: eight shifts by the reflected polynomial.
CRC_STEPS = np.arange(256, dtype=U32)
for _ in range(8):
    CRC_STEPS = np.where(CRC_STEPS & 1, CRC_STEPS >> 1 ^ U32(0xEDB88320), CRC_STEPS >> 1)
FRESH = U32(0xFFFFFFFF)
#: Random numbers that stand for byte values in the hashes by which words are looked up.
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=U64)
FACTOR = U64(0x9E3779B97F4A7C15)


class Head(NamedTuple):
    """Sorted hashes of frequent words and pairs, with the words' CRC states and the pairs' buckets."""

    words: np.ndarray
    states: np.ndarray
    pairs: np.ndarray
    buckets: np.ndarray


NO_HEAD = Head(np.empty(0, U64), np.empty(0, U32), np.empty(0, U64), np.empty(0, np.int64))


class Words(NamedTuple):
    """The words of some texts: small-lettered bytes, where each word starts, its length and hash, and the texts' edges."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    edges: np.ndarray

    def pair_starts(self) -> np.ndarray:
        """Words that are followed by another one of the same text."""
        last = np.zeros(len(self.starts) + 1, bool)
        last[self.edges[1:] - 1] = True  # an edge at 0 marks the spare place at the end
        return np.flatnonzero(~last[:-1])


def find_words(texts: pa.Array) -> Iterator[Words]:
    """The words of all texts, some texts at a time; a null text has none."""
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE_BYTES, "right")) - 1)
        yield _words_of(SMALL[data[ends[first]:ends[last]]], ends[first:last + 1] - ends[first])
        first = last


def _words_of(data: np.ndarray, ends: np.ndarray) -> Words:
    inside = np.concatenate((IN_WORD[data], [False]))
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = ends[:-1][ends[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    # A word ends at the next byte outside words or at the next word, which may follow directly in the next text.
    outside = np.flatnonzero(~inside)
    stops = np.minimum(outside[np.searchsorted(outside, starts)], np.append(starts[1:], len(data)))
    lengths = stops - starts
    edges = np.searchsorted(starts, ends)
    if not len(starts):
        return Words(data, starts, lengths, np.empty(0, U64), edges)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(), FACTOR), dtype=U64)
    values = BYTE_VALUES[data[np.repeat(starts, lengths) + place]] * powers[place]
    hashes = np.add.reduceat(values, np.cumsum(lengths) - lengths)
    return Words(data, starts, lengths, _mixed(hashes), edges)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> U64(32)) * U64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> U64(32)


def direct_crc(states: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC states after each word's bytes, which are taken one place at a time for all words."""
    order = np.argsort(-lengths, kind="stable")
    states, starts, lengths = states[order], starts[order], lengths[order]
    long = int(np.searchsorted(-lengths, -LONG_WORD, "left"))
    for i in range(long):
        word = data[starts[i]:starts[i] + lengths[i]].tobytes()
        states[i] = zlib.crc32(word, int(states[i] ^ FRESH)) ^ int(FRESH)
    for place in range(int(lengths[long]) if long < len(lengths) else 0):
        live = slice(long, int(np.searchsorted(-lengths, -place, "left")))
        states[live] = CRC_STEPS[(states[live] ^ data[starts[live] + place]) & 255] ^ states[live] >> 8
    out = np.empty_like(states)
    out[order] = states
    return out


def _look_up(keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's value, and which keys were found."""
    if not len(sorted_keys):
        return np.zeros(len(keys), values.dtype), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return values[at], sorted_keys[at] == keys


def feature_buckets(words: Words, head: Head) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and of every pair, in the order of ``pair_starts``."""
    states, known = _look_up(words.hashes, head.words, head.states)
    tail = np.flatnonzero(~known)
    states[tail] = direct_crc(np.full(len(tail), FRESH), words.data, words.starts[tail], words.lengths[tail])
    first = words.pair_starts()
    buckets, known = _look_up(_pair_keys(words.hashes, first), head.pairs, head.buckets)
    tail = np.flatnonzero(~known)
    buckets[tail] = _pair_buckets(words, first[tail], states[first[tail]])
    return _bucket(states), buckets


def _bucket(states: np.ndarray) -> np.ndarray:
    return ((states ^ FRESH) % BUCKETS).astype(np.int64)


def _pair_buckets(words: Words, first: np.ndarray, states: np.ndarray) -> np.ndarray:
    """The buckets of the pairs that start at ``first``: each CRC goes on from its first word's state over a space."""
    after_space = CRC_STEPS[(states ^ U32(0x20)) & 255] ^ states >> 8
    return _bucket(direct_crc(after_space, words.data, words.starts[first + 1], words.lengths[first + 1]))


def _pair_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    return _mixed(hashes[first] * FACTOR + hashes[first + 1])


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features that make up a notable share of a piece of text, with their counts there."""
    for batch in batches:
        for words in find_words(batch.column("text")):
            if not len(words.starts):
                continue
            first = words.pair_starts()
            for is_pair, keys in ((False, words.hashes), (True, _pair_keys(words.hashes, first))):
                keys, at, n = np.unique(keys, return_index=True, return_counts=True)
                often = n > len(words.starts) / HEAD_SIZE + 1
                word = first[at[often]] if is_pair else at[often]
                values = direct_crc(np.full(len(word), FRESH), words.data, words.starts[word], words.lengths[word])
                if is_pair:
                    values = _pair_buckets(words, word, values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(word), is_pair)), pa.array(keys[often].view(np.int64)),
                     pa.array(values.astype(np.int64)), pa.array(n[often])], ["is_pair", "key", "value", "n"])


def frequent_features(docs: DataFrame) -> Head:
    """The words and pairs found most often over all documents, at most ``HEAD_SIZE`` of each."""
    counted = docs.select("text").mapInArrow(_frequent, "is_pair boolean, key long, value long, n long") \
        .groupBy("is_pair", "key").agg(F.min("value").alias("value"), F.sum("n").alias("n"))
    parts = []
    for is_pair, kind in ((False, U32), (True, np.int64)):
        top = counted.where(F.col("is_pair") == is_pair).orderBy(F.col("n").desc(), "key").limit(HEAD_SIZE).select("key", "value").toArrow()
        keys = top.column("key").to_numpy().view(U64)
        order = np.argsort(keys)
        parts += [keys[order], top.column("value").to_numpy()[order].astype(kind)]
    return Head(*parts)


def bucket_totals(texts: DataFrame, head: Head = NO_HEAD) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in find_words(batch.column("text")):
                for buckets in feature_buckets(words, head):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(BUCKETS, np.int64)
    totals[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return totals


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, one added to every count."""
    odds = (target + 1.0) * (docs.sum() + BUCKETS) / ((docs + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, head: Head = NO_HEAD) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a text's features (0 without any), and drop the text."""
    rest = docs.drop("text", "n_words", "n_features", "weight").schema
    names = rest.names

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for words in find_words(batch.column("text")):
                singles, pairs = feature_buckets(words, head)
                of_words = gains[singles]
                of_words[words.pair_starts()] += gains[pairs]
                before = np.concatenate(([0], np.cumsum(of_words)))
                counts.append(np.diff(words.edges))
                sums.append(np.diff(before[words.edges]))
            n = np.concatenate(counts)
            features = np.maximum(2 * n - 1, 0)
            weight = np.concatenate(sums) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(n), pa.array(features), pa.array(weight)],
                [*names, "n_words", "n_features", "weight"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest)
    return docs.select(*names, "text").mapInArrow(weigh, f"{kinds}n_words long, n_features long, weight long")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Weigh every document against the target's texts and draw ``percent`` of those with ``least_words`` words or more.

    Adds ``n_words``, ``n_features``, ``weight``, ``score`` (weight and noise) and ``rank``, which runs 1, 2,
    3... over the drawn documents from the highest score on, ties to the smaller ``doc_id``, and is null
    for the others.  The noise depends on the seed and ``doc_id`` alone, so reruns draw the same.  The text is
    dropped, as are columns of ``docs`` with one of these names.  A null text has no words and weighs 0.
    With an empty target all buckets have a gain by chance alone; without documents the result is empty.
    """
    folder = run_folder(docs.sparkSession, "importance")
    head = frequent_features(docs)
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = write_table(
        weigh_documents(docs.drop("score", "rank"), gains, head)
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), f"{folder}/weighed")
    fit = weighed.where(F.col("n_words") >= least_words)
    drawn = fit.count() * percent // 100
    ranked = assign_consecutive_ids(fit.withColumn("_behind", -F.col("score")), ["_behind", "doc_id"], "rank").drop("_behind")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and score against the benchmark's texts, and the rank of the quarter drawn."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return draw_documents(read_documents(spark, folder).select("doc_id", "text"), items) \
        .select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
