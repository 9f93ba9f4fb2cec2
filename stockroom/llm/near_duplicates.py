"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles.  Each shingle's hash names one of 128 buckets;
a bucket keeps its smallest hash as a leading-zero count and ten further bits.  Documents
that agree in all four registers of a band become candidates, the registers estimate their
similarity, and links are confirmed on the full sets.

Documents with equal sets form one class, and only classes are compared.  Within a band's
bucket every class is first compared with one leader; only classes that are still in
different components after that are compared with one another.  So a large group of near
copies costs a few comparisons a member, and no link between components is lost.

A crowded bucket may hold thousands of classes that are alike, yet not alike enough to be
linked.  There, two classes become candidates only if they share one of their rarest
shingles: sets that overlap by ``m`` share one before either has fewer than ``m`` left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import hash_words, read_documents
from stockroom.llm.components import connected_components
from stockroom.sources.storage import run_folder, write_table

REGISTERS, BAND, ROUNDS = 128, 4, 8
BUCKETS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57)
SALTS = np.append(np.uint64(0), np.random.default_rng(57).integers(1, 1 << 63, ROUNDS + REGISTERS - 1, dtype=np.uint64))
#: Estimates within this much of the threshold are confirmed; four standard errors of 128 registers.
MARGIN = 0.15
#: Chance that two different smallest hashes share a register: a third share the zero count,
#: and ten bits tell those apart.
COLLISION = 1 / 3 / 1024
#: Buckets of more classes than this are searched by rare shingles, the others pair by pair.
CROWD = 16
#: Sets are filed by size; each size class reaches this much further than the one before.
SIZE_STEP = 1.05


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words, given as hashes; a shorter text is one run."""
    if not len(words):
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ words[i:len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs * np.uint64(0xD6E8FEB86659FD93))


def _register(least: np.ndarray) -> np.ndarray:
    """Smallest hashes of 57 bits as a leading-zero count and the ten bits after the first one."""
    mantissa, exponent = np.frexp(least.astype(np.float64) + 1)
    return (59 - exponent) * 1024 + np.minimum((mantissa - 0.5) * 2048, 1023).astype(np.int64)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 128 registers of a set of sorted hashes.

    A small set leaves buckets empty.  Those are filled from the same set hashed anew, a few
    times over, and at last from a hash of the bucket's own, so every register agrees between
    two sets with a chance equal to their similarity.
    """
    out = np.zeros(REGISTERS, np.uint16)
    for salt in SALTS[:ROUNDS]:
        dealt = np.sort((hashes ^ salt) * np.uint64(0x9E3779B97F4A7C15)) if salt else hashes
        starts = np.searchsorted(dealt, BUCKETS)
        fill = (starts < np.append(starts[1:], len(dealt))) & (out == 0)
        out[fill] = _register(dealt[starts[fill]] & np.uint64((1 << 57) - 1))
        if out.all():
            return out
    empty = np.flatnonzero(out == 0)
    own = (hashes[:, None] ^ SALTS[ROUNDS + empty]) * np.uint64(0x9E3779B97F4A7C15)
    out[empty] = _register((own ^ own >> np.uint64(32)).min(axis=0, initial=np.uint64((1 << 64) - 1)) >> np.uint64(7))
    return out


def _sketch(size: int):
    def sketch(batches):
        for batch in batches:
            words, edges = hash_words(batch.column("text"))
            sets = [shingle_hashes(words[a:b], size) for a, b in zip(edges, edges[1:])]
            rest = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([
                *[batch.column(n) for n in rest],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([registers(s).tobytes() for s in sets], pa.binary()),
            ], [*rest, "n_shingles", "class", "registers"])
    return sketch


def _bands(batches):
    """The class once for each band; four registers are one number."""
    for batch in batches:
        keys = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.int64).reshape(batch.num_rows, -1)
        rows, bands = np.nonzero(keys)
        yield pa.RecordBatch.from_arrays(
            [pa.array(bands, pa.int32()), pa.array(keys[rows, bands]), batch.column("class").take(pa.array(rows))],
            ["band", "key", "class"])


def _likely(least: float):
    """Keep pairs whose registers make a similarity of ``least`` possible."""
    def likely(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(n).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for n in ("registers_a", "registers_b"))
                estimate = ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION)
                kept = batch.filter(pa.array(estimate >= least - MARGIN))
                yield pa.RecordBatch.from_arrays([kept.column("a"), kept.column("b")], ["a", "b"])
    return likely


def _linked(threshold: float):
    """Keep pairs whose full sets are similar enough."""
    def linked(batches):
        for batch in batches:
            near = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * shared >= round(100 * threshold) * (len(a) + len(b) - shared))
            kept = batch.filter(pa.array(near, pa.bool_()))
            yield pa.RecordBatch.from_arrays([kept.column("a"), kept.column("b")], ["a", "b"])
    return linked


def _one_by_one(batches):
    """One row for each shingle of each class."""
    for batch in batches:
        for name, packed in zip(batch.column("class"), batch.column("shingles")):
            shingles = np.frombuffer(packed.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array([name.as_py()] * len(shingles), pa.binary()), pa.array(shingles)], ["class", "shingle"])


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / F.log(F.lit(SIZE_STEP)) + 1e-9)


class _Classes:
    """The classes of a corpus and what confirming links between them needs."""

    def __init__(self, docs: DataFrame, shingle: int, threshold: float, folder: str):
        self.docs, self.shingle, self.threshold, self.folder = docs, shingle, threshold, folder
        sketched = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        self.sketches = write_table(sketched.mapInArrow(
            _sketch(shingle), "doc_id long, text_hash long, n_shingles long, class binary, registers binary"),
            f"{folder}/sketches")
        self.classes = write_table(
            self.sketches.where("n_shingles > 0").dropDuplicates(["class"]), f"{folder}/classes")

    def links(self, pairs: DataFrame, step: str) -> DataFrame:
        """Those of the pairs ``a``, ``b`` that the registers and then the full sets confirm."""
        about = lambda side: self.classes.select(
            F.col("class").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("registers").alias(f"registers_{side}"))
        sized = pairs.distinct().join(about("a"), "a").join(about("b"), "b").where(
            F.least("n_a", "n_b") >= (self.threshold - 1e-9) * F.greatest("n_a", "n_b"))
        likely = write_table(sized.select("a", "b", "registers_a", "registers_b").mapInArrow(
            _likely(self.threshold), "a binary, b binary"), f"{self.folder}/{step}-likely")
        sets = self.full_sets(likely.select(F.col("a").alias("class")).union(likely.select("b")).distinct(), step)
        side = lambda name: sets.select(F.col("class").alias(name), F.col("shingles").alias(f"set_{name}"))
        return write_table(likely.join(side("a"), "a").join(side("b"), "b").mapInArrow(
            _linked(self.threshold), "a binary, b binary"), f"{self.folder}/{step}-links")

    def full_sets(self, wanted: DataFrame, step: str) -> DataFrame:
        """``class`` and ``shingles``, the packed set, of each class in ``wanted``."""
        texts = wanted.join(self.classes, "class").select("class", F.col("doc_id").alias("_id"), "text_hash")
        return write_table(
            self.docs.withColumn("_hash", F.xxhash64("text"))
            .join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("text_hash")))
            .select("class", "text")
            .mapInArrow(self._sets, "class binary, shingles binary").dropDuplicates(["class"]),
            f"{self.folder}/{step}-sets")

    def sharing_rare_shingles(self, crowded: DataFrame) -> DataFrame:
        """Pairs ``a``, ``b`` of the classes in ``crowded`` that may be similar enough, from different components.

        All sets are put in one order, rarest shingle first.  Two sets of ``m`` and ``n`` shingles
        are similar enough if they share ``part * (m + n)``, so the first one that they share must
        have that many left, itself included, in both.  Rows meet by shingle and both sizes, and
        those with too few left for partners of a size aren't made.
        """
        part = self.threshold / (1 + self.threshold)
        shingles = write_table(self.full_sets(crowded.select("class"), "crowded").mapInArrow(
            _one_by_one, "class binary, shingle long"), f"{self.folder}/crowded-shingles")
        shared = write_table(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"),
                             f"{self.folder}/crowded-counts")
        ordered = shingles.join(shared, "shingle").groupBy("class").agg(
            F.sort_array(F.collect_list(F.struct("n", "shingle")), asc=False).alias("common_first"))
        rows = (
            ordered.join(crowded, "class").join(self.classes.select("class", F.col("n_shingles").alias("size")), "class")
            .select("class", "component", "size", F.posexplode("common_first").alias("after", "at"))
            .select("class", "component", "size", F.col("at.shingle").alias("shingle"), (F.col("after") + 1).alias("left"))
            .where(F.col("left") >= (self.threshold - 1e-9) * F.col("size"))
        )
        own, partner = _size_class(F.col("size")), F.col("partner")
        filed = write_table(
            rows.withColumn("partner", F.explode(F.sequence(
                _size_class(F.greatest(F.lit(1), F.col("size") * self.threshold)), _size_class(F.col("size") / self.threshold))))
            .where(F.col("left") >= part * (F.col("size") + F.pow(F.lit(SIZE_STEP), partner)) - 1e-6)
            .select("class", "component", "size", "left", "shingle",
                    F.least(own, partner).alias("low"), F.greatest(own, partner).alias("high")),
            f"{self.folder}/crowded-rows")
        # Most rows of a place often belong to one component; the others alone look for partners.
        place = ["shingle", "low", "high"]
        homes = filed.groupBy(*place, "component").agg(F.count(F.lit(1)).alias("n")).groupBy(*place).agg(
            F.max_by("component", F.struct("n", "component")).alias("home"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
        placed = write_table(filed.join(homes.drop("parts"), place), f"{self.folder}/crowded-places")
        other = placed.where("component <> home").select(
            *place, F.col("class").alias("b"), F.col("component").alias("of_b"), F.col("size").alias("size_b"), F.col("left").alias("left_b"))
        return placed.join(other, place).where(
            (F.col("component") < F.col("of_b")) | (F.col("component") == F.col("home"))).where(
            (F.col("component") != F.col("of_b"))
            & (F.least("left", "left_b") >= part * (F.col("size") + F.col("size_b")) - 1e-6)
        ).select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b"))

    @property
    def _sets(self):
        size = self.shingle

        def sets(batches):
            for batch in batches:
                words, edges = hash_words(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(
                    [shingle_hashes(words[a:b], size).tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                    ["class", "shingles"])
        return sets


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of ``shingle``-word runs have a Jaccard similarity of
    ``threshold`` or more; ``component_id`` is the smallest id reachable over links.  A text of
    fewer words is one run.  Texts that are null or blank are linked with nothing.  Rows may
    share an id, or have none; ``text_hash`` (``xxhash64``) tells texts apart.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    found = _Classes(docs.select("doc_id", "text"), shingle, threshold, folder)
    banded = write_table(found.classes.select("class", "registers").mapInArrow(
        _bands, "band int, key long, class binary"), f"{folder}/bands")
    sizes = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = write_table(banded.join(sizes, ["band", "key"]), f"{folder}/met")
    # The leader is the class that meets most others over all bands: the text that a group's copies were made from, or close to it.
    company = met.groupBy("class").agg(F.sum("n").alias("company"))
    leaders = met.join(company, "class").groupBy("band", "key").agg(F.max_by("class", F.struct("company", "class")).alias("leader"))
    shared = write_table(met.drop("n").join(leaders, ["band", "key"]), f"{folder}/shared")
    first = found.links(shared.where("class <> leader").select(F.col("class").alias("a"), F.col("leader").alias("b")), "first")
    labels = connected_components(first)

    # Classes that share a bucket but no component yet.
    label = lambda rows: rows.join(labels, F.col("class") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "class")).drop("node")
    labelled = write_table(label(shared), f"{folder}/labelled")
    split = labelled.groupBy("band", "key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")).where("low <> high")
    open_rows = write_table(labelled.join(split.select("band", "key", "n"), ["band", "key"]), f"{folder}/open")
    few = open_rows.where(F.col("n") <= CROWD)
    other = few.select("band", "key", F.col("class").alias("b"), F.col("component").alias("of_b"))
    pairs = few.join(other, ["band", "key"]).where(
        "component < of_b and class <> leader and b <> leader").select(F.col("class").alias("a"), "b")
    crowded = write_table(open_rows.where(F.col("n") > CROWD).select("class", "component").distinct(), f"{folder}/crowded")
    pairs = pairs.union(found.sharing_rare_shingles(crowded))
    links = write_table(first.union(found.links(pairs, "second")), f"{folder}/links")
    components = connected_components(links)

    in_component = write_table(
        found.sketches.join(components, F.col("class") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "class")).drop("node", "class", "registers"), f"{folder}/members")
    # Written first: Spark splits a large component's rows only in a join that doesn't aggregate in the same stage.
    smallest = write_table(in_component.where("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("component_id")), f"{folder}/smallest")
    return in_component.join(smallest, "component", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))).drop("component")


def keep_first(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays, in one row."""
    groups = near_duplicates(docs, shingle, threshold).where(
        F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.xxhash64("text").eqNullSafe(F.col("_hash"))
    return docs.join(groups.distinct(), same, "left_semi")


def document_groups(spark, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by runs of four words."""
    groups = near_duplicates(read_documents(spark, folder), 4)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
