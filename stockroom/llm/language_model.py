"""Scoring texts with a model of words and word pairs, the frequent ones kept in an Elias-Fano trie.

A word's probability after another one mixes what followed that one in training with the word's
overall share: (pairs + PRIOR * share) / (first words + PRIOR).  Its logarithm has three parts,
which can be added up apart: the word's share, what every word spares for followers at large,
and what a pair that was seen gains.

The trie's first level holds frequent words by hash.  Monotone pointers lead from each of them
to its frequent followers in the second level, which are searched within that range.  Both
levels have a bounded size, whatever the corpus, and every executor maps them into memory.

The trie only saves work.  Counts of all other words come from a table by a join.  Of all other
pairs, every occurrence is shuffled once by the pair, packed into arrays: there the occurrences
in training texts are counted, and each one's gain is sent back to its text.  So nothing is left
out, and no table of all pairs is ever stored.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm import elias_fano
from stockroom.llm.common import hash_words, read_documents
from stockroom.sources.storage import run_folder, write_table

#: Most words and most pairs in the trie.
HEAD_WORDS = 1 << 20
HEAD_PAIRS = 1 << 18
#: How many observed followers the overall shares weigh as much as.
PRIOR = 1000.0
#: Steps of a stored logarithm in one power of ten.
STEPS = 4096
#: A task counts the pairs of one bucket at a time: at least so many buckets, and one for so many training tokens.
LEAST_BUCKETS = 32
BUCKET_TOKENS = 1 << 22
#: Marks that tell most pairs outside the trie at a glance.
MARKS = 22
#: The token that ends every text, in place of a word's hash.
END = 0
#: Bytes of text that a task takes at a time, which bounds its memory; a longer text is taken whole.
PART_BYTES = 1 << 22


class Trie:
    """The model's levels, mapped from files that Spark has copied to this executor; without ``pairs`` the words alone."""

    def __init__(self, words: str, pairs: str | None):
        arrays = elias_fano.map_arrays(words)
        self.words, self.counts = elias_fano.Sequence(arrays), arrays["counts"]
        total, distinct = arrays["sizes"]
        # The last places stand for the words that aren't in the trie, whose parts are added later.
        self.word_logs = np.append(np.log10(word_share(self.counts, total, distinct)), 0.0)
        self.spare_logs = np.append(np.log10(PRIOR / (self.counts + PRIOR)), 0.0)
        self.end = self.codes(np.array([END], np.uint64))[0]
        if pairs:
            arrays = elias_fano.map_arrays(pairs)
            level = lambda k: elias_fano.Sequence({n[2:]: a for n, a in arrays.items() if n.startswith(f"{k}.")})
            self.pointers, self.followers, self.gains = level(1), level(2), arrays["gains"]
            self.marks = np.zeros(1 << MARKS, bool)
            self.marks[_mark(self.followers.value_at(np.arange(self.followers.n)))] = True

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's number among the words, -1 for the rare ones."""
        distinct, back = np.unique(tokens, return_inverse=True)
        return self.words.find(distinct)[back]

    def find_pairs(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where each token's pair with the one before it stands among all followers, -1 for those that the trie lacks."""
        keys, out = self.pair_codes(codes, starts), np.full(len(codes), -1)
        likely = np.flatnonzero(keys >= 0)
        likely = likely[self.marks[_mark(keys[likely])]]
        if self.followers.n and len(likely):
            keys, back = np.unique(keys[likely], return_inverse=True)
            context = keys // self.words.n
            start, end = (self.pointers.value_at(context + k).astype(np.int64) for k in (0, 1))
            out[likely] = self.followers.find_between(keys, start, end)[back]
        return out

    def pair_codes(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of the word before each token times the count of words, plus the token's; -1 if either is rare."""
        first = _before(codes, starts, self.end)
        return np.where((first >= 0) & (codes >= 0), first * self.words.n + codes, -1)


def _mark(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - MARKS)


def word_share(count, total, distinct):
    """A word's share of all tokens, with half a token added to every word and to one that was never seen."""
    return (count + 0.5) / (total + 0.5 * (distinct + 1))


@lru_cache(maxsize=2)
def shared_trie(words: str, pairs: str | None = None) -> Trie:
    return Trie(SparkFiles.get(words), pairs and SparkFiles.get(pairs))


def _share(spark, arrays: dict[str, np.ndarray]) -> str:
    """Send arrays to every executor once, as a file; the name to open it by."""
    name = f"trie-{uuid.uuid4().hex}"
    elias_fano.save_arrays(os.path.join(folder := tempfile.mkdtemp(prefix="trie-"), name), arrays)
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


def _follower_levels(counts: np.ndarray, total: int, distinct: int, pairs: np.ndarray, pair_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Pointers, followers and gains of sorted pairs, each a first word's number times the count of words plus its second's."""
    first, second = np.divmod(pairs, max(len(counts), 1))
    gains = np.log10(1 + pair_counts / (PRIOR * word_share(counts[second], total, distinct)))
    levels = (np.searchsorted(first, np.arange(len(counts) + 1)), pairs)
    arrays = {f"{k}.{n}": a for k, level in enumerate(levels, 1) for n, a in elias_fano.encode(level).items()}
    return arrays | {"gains": np.minimum(np.round(gains * STEPS), 65535).astype(np.uint16)}


def _texts(batches):
    """Batches cut where they hold more than ``PART_BYTES`` of text, with all tokens and where each text starts among them.

    A text's tokens are its words and an end.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // PART_BYTES)) + 1
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(first, last - first)
            if part.num_rows:
                words, edges = hash_words(part.column("text"))
                yield part, np.insert(words, edges[1:], END), edges[:-1] + np.arange(part.num_rows)


def _before(values: np.ndarray, starts: np.ndarray, end) -> np.ndarray:
    """The value before each token; a text starts after an end."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[starts] = end
    return out


def _counted(keys: np.ndarray, least: float = 0) -> pa.RecordBatch:
    keys, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys[n > least].view(np.int64)), pa.array(n[n > least])], ["key", "n"])


def _count_words(batches):
    for _, tokens, _ in _texts(batches):
        yield _counted(tokens)


def _frequent_pairs(words: str):
    """Pairs that make up a notable share of some part, and so may belong to the trie."""
    def find(batches):
        trie = shared_trie(words)
        for _, tokens, starts in _texts(batches):
            keys = trie.pair_codes(trie.codes(tokens), starts)
            yield _counted(keys[keys >= 0], 1 + len(tokens) / HEAD_PAIRS)
    return find


def _count_pairs(words: str, wanted: np.ndarray):
    """How often the wanted pairs, sorted, occur."""
    marks = np.zeros(1 << MARKS, bool)
    marks[_mark(wanted)] = True

    def count(batches):
        trie, totals = shared_trie(words), np.zeros(len(wanted), np.int64)
        for _, tokens, starts in _texts(batches):
            keys = trie.pair_codes(trie.codes(tokens), starts)
            keys = keys[keys >= 0]
            keys = keys[marks[_mark(keys)]]
            places = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
            totals += np.bincount(places[wanted[places] == keys], minlength=len(wanted))
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[found]), pa.array(totals[found])], ["key", "n"])
    return count


def _pair_keys(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    keys = _before(tokens, starts, END) * np.uint64(0x9E3779B97F4A7C15) + tokens
    return ((keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _known_parts(words: str, pairs: str):
    """Each text's sums over what is in the trie, and its rare words with the keys of the pairs that they end."""
    def score(batches):
        trie = shared_trie(words, pairs)
        for part, tokens, starts in _texts(batches):
            codes = trie.codes(tokens)
            places = trie.find_pairs(codes, starts)
            base, found = trie.word_logs[codes], places >= 0
            # Every token comes before another one once, the end before the text's first word.
            logs = base + trie.spare_logs[codes]
            logs[found] += trie.gains[places[found]] / STEPS
            rare = codes < 0
            offsets = pa.array(np.concatenate(([0], np.cumsum(np.add.reduceat(rare.astype(np.int64), starts)))), pa.int32())
            rest = [n for n in part.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([
                *[part.column(n) for n in rest], pa.array(np.diff(np.append(starts, len(tokens)))),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(logs, starts)),
                pa.ListArray.from_arrays(offsets, pa.array(tokens[rare].view(np.int64))),
                pa.ListArray.from_arrays(offsets, pa.array(_pair_keys(tokens, starts)[rare]))],
                [*rest, "n_tokens", "base_part", "score_part", "words", "pairs"])
    return score


def _packed(buckets: int, pairs: np.ndarray, rows: np.ndarray, logs: np.ndarray) -> pa.RecordBatch:
    """Occurrences of pairs, dealt into buckets by pair: each pair, the logarithm of its second word's share, its text.

    ``rows`` tells the texts; in each bucket a text is named once for all its neighbouring occurrences.
    """
    bucket = ((pairs.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, pairs, rows, steps = bucket[order], pairs[order], rows[order], np.round(-logs[order] * STEPS).astype(np.uint16)
    out = []
    for part in np.split(np.arange(len(bucket)), np.flatnonzero(np.diff(bucket)) + 1) if len(bucket) else ():
        own = rows[part]
        firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        lengths = np.diff(np.append(firsts, len(own))).astype(np.uint32)
        out.append((int(bucket[part[0]]), *(a.tobytes() for a in (own[firsts], lengths, pairs[part], steps[part]))))
    columns = list(zip(*out)) or [()] * 5
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "texts", "lengths", "pairs", "steps"])


PACKED = "bucket int, texts binary, lengths binary, pairs binary, steps binary"


def _open_pairs(words: str, pairs: str, buckets: int):
    """Every occurrence of a pair that the trie lacks but whose second word it has."""
    def find(batches):
        trie = shared_trie(words, pairs)
        for part, tokens, starts in _texts(batches):
            codes = trie.codes(tokens)
            lacked = np.flatnonzero((codes >= 0) & (trie.find_pairs(codes, starts) < 0))
            rows = np.repeat(part.column("_row").to_numpy(), np.diff(np.append(starts, len(tokens))))
            yield _packed(buckets, _pair_keys(tokens, starts)[lacked], rows[lacked], trie.word_logs[codes[lacked]])
    return find


def _pack_rare(buckets: int):
    def pack(batches):
        for batch in batches:
            yield _packed(buckets, *(batch.column(n).to_numpy() for n in ("pair", "_row", "log")))
    return pack


def _pair_gains(table: pa.Table) -> pa.Table:
    """What the pairs of a bucket gain their texts; odd numbers of texts stand for training texts."""
    whole = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    rows = np.repeat(whole("texts", np.int64), whole("lengths", np.uint32))
    pairs = whole("pairs", np.int64)
    order = np.argsort(pairs)
    pairs, rows = pairs[order], rows[order]
    firsts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    seen = np.repeat(np.add.reduceat(rows & 1, firsts), np.diff(np.append(firsts, len(pairs))))
    gains = np.log10(1 + seen / PRIOR * 10 ** (whole("steps", np.uint16)[order] / STEPS))
    texts, back = np.unique(rows, return_inverse=True)
    return pa.table({"_row": texts, "_gain": np.bincount(back, gains)})


def _write_once(df: DataFrame, path: str) -> DataFrame:
    """Write a table and free the shuffle files it was made from, which nothing reads again."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return write_table(df, path)
    finally:
        conf.set(name, before)


def _most_frequent(counted: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys, sorted, and counts of all rows above the lowest count that at most ``most`` rows reach."""
    reached, least = 0, 1
    for n, rows in sorted(counted.groupBy("n").count().collect(), reverse=True):
        reached += rows
        if reached > most:
            least = n + 1
            break
    top = counted.where(F.col("n") >= least).select("key", "n").toArrow()
    keys = top.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], top.column("n").to_numpy()[order]


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every document with a model of those for which ``learn`` is true.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed single words) and ``score`` (by words and pairs);
    columns of ``docs`` with one of these names are dropped.  ``docs`` needs ``text``, which is dropped
    too; a null or empty text has an end alone.  With nothing to learn from, every token counts as
    unseen.  Words and pairs are known by 64-bit hash.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    learned = docs.where(learn).select("text")
    words = _write_once(learned.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), f"{folder}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    hashes, counts = _most_frequent(words, HEAD_WORDS)
    level = _share(spark, elias_fano.encode(hashes) | {"counts": counts, "sizes": np.array([total, distinct])})
    pair_counts = lambda count: learned.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    likely = _most_frequent(pair_counts(_frequent_pairs(level)), HEAD_PAIRS)[0].view(np.int64)
    found = pair_counts(_count_pairs(level, likely)).toArrow().sort_by("key") if len(likely) else pa.table({"key": likely, "n": likely})
    followers = _share(spark, _follower_levels(counts, total, distinct, *(found.column(n).to_numpy() for n in ("key", "n"))))

    rest = docs.drop("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    # A row is known by the hash of all it holds, which a lost task computes anew; repeated rows share what
    # they gain.  The number is odd for training texts.
    number = F.xxhash64(*[F.struct(c) for c in docs.columns]).bitwiseAND(F.lit(-2)) + F.coalesce(learn, F.lit(False)).cast("long")
    told = docs.select(*rest.columns, number.alias("_row"), "text")
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest.schema.fields)
    parts = _write_once(told.mapInArrow(
        _known_parts(level, followers),
        f"{kinds}_row long, n_tokens long, base_part double, score_part double, words array<long>, pairs array<long>"), f"{folder}/parts")
    rare = _write_once(
        parts.select("_row", F.explode(F.arrays_zip("words", "pairs")).alias("at"))
        .select("_row", F.col("at.words").alias("key"), F.col("at.pairs").alias("pair"))
        .join(words, "key", "left").select("_row", "pair", F.coalesce("n", F.lit(0)).alias("n"))
        .withColumn("log", F.log10(word_share(F.col("n"), total, distinct))), f"{folder}/rare")
    of_words = rare.groupBy("_row").agg(
        F.sum("log").alias("_log"), F.sum(F.log10(PRIOR / (F.col("n") + PRIOR))).alias("_gain"), F.count_if(F.col("n") == 0).alias("_unknown"))
    buckets = max(LEAST_BUCKETS, total // BUCKET_TOKENS)
    occurrences = told.select("_row", "text").mapInArrow(_open_pairs(level, followers, buckets), PACKED).unionByName(
        rare.where("n > 0").select("pair", "_row", "log").mapInArrow(_pack_rare(buckets), PACKED))
    of_pairs = _write_once(
        occurrences.groupBy("bucket").applyInArrow(_pair_gains, "_row long, _gain double").groupBy("_row").agg(F.sum("_gain").alias("_gain")),
        f"{folder}/gains")
    added = of_words.unionByName(of_pairs, allowMissingColumns=True).groupBy("_row").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_log", "_gain", "_unknown")])
    own = lambda c: F.coalesce(F.col(c) / F.count(F.lit(1)).over(Window.partitionBy("_row")), F.lit(0))
    return parts.join(added, "_row", "left").withColumns({c: own(c) for c in ("_log", "_gain", "_unknown")}).select(
        *rest.columns, "n_tokens", (F.col("n_tokens") - F.col("_unknown")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_part") + F.col("_log")).alias("base_score"),
        (F.col("score_part") + F.col("_log") + F.col("_gain")).alias("score"),
    )


def document_scores(spark, folder: str) -> DataFrame:
    """Scores of every document by a model of four fifths of them; ``held_out`` marks the others."""
    part = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5))
    docs = read_documents(spark, folder).select("doc_id", "text", (part == 1).alias("held_out"))
    return score_texts(docs, ~F.col("held_out"))
