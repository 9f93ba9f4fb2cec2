"""Removing passages that repeat earlier text, to the byte.

Every run of ``SIZE`` bytes that also starts earlier is removed: in a document with a smaller
id, or further up in the same one.  Comparing all runs would move each byte a hundred times,
so they are dealt out by content first.  The smallest hash of 32 bytes within a run is its
anchor; neighbouring runs mostly share theirs and travel together, as one segment.  Equal
runs have equal anchors, so whatever repeats meets at one anchor:

* Segments that are equal as a whole repeat the first of them.  That needs their hash alone.
* Where different segments share an anchor, at the edges of a repeated passage, the first of
  each kind is fetched from its text, and a suffix array over them finds the equal runs.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import read_documents
from stockroom.llm.suffixes import equal_starts, suffix_array
from stockroom.operators.writes import assign_consecutive_ids
from stockroom.sources.storage import run_folder, write_table

SIZE = 100
GRAM = 32
#: Runs that are hashed at a time; a longer text is taken in pieces.
PIECE = 1 << 18
#: Bytes that go into one suffix array, and segments of one anchor beyond which runs are compared by hash instead.
BLOCK = 1 << 18
CROWD = 10_000

U = np.uint64
_random = np.random.default_rng(32)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=U)
STEP = U(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.concatenate(([U(1)], np.full(PIECE + SIZE, STEP))), dtype=U)
BACK = np.cumprod(np.concatenate(([U(1)], np.full(PIECE + SIZE, U(pow(int(STEP), -1, 1 << 64))))), dtype=U)


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash, start and length of the segments of at least ``SIZE`` bytes of text."""
    values = BYTE_VALUES[data]
    grams = values
    for width, factor in zip((1, 2, 4, 8, 16), POWERS[3:8]):
        grams = grams[:-width] * factor ^ (grams[width:] >> U(7)) + grams[width:]
    grams = (grams ^ (grams >> U(31))) * STEP
    place = U(PIECE * 2 - 1)
    least, width, span = (grams & ~place) | np.arange(len(grams), dtype=U), 1, SIZE - GRAM + 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    ends = np.append(starts[1:], len(least)) + SIZE - 1
    sums = np.concatenate(([U(0)], np.cumsum(values * POWERS[:len(values)], dtype=U)))
    hashes = (sums[ends] - sums[starts]) * BACK[starts]
    return grams[(least[starts] & place).astype(np.int64)].view(np.int64), hashes.view(np.int64), starts, ends - starts


def _segments(batches):
    for batch in batches:
        rows = [[np.empty(0, np.int64)] * 5]
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and text.as_buffer().size else []
            for begin in range(0, len(data) - SIZE + 1, PIECE):
                anchor, content, start, length = segments(data[begin:begin + PIECE + SIZE - 1])
                rows.append([anchor, content, np.full(len(start), doc), start + begin, length])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                         ["anchor", "content", "doc", "start", "length"])


def _edge_repeats(batches):
    """Runs that repeat earlier ones, among segments that come sorted by anchor."""
    def cuts(rows):
        # Text never holds byte 255, so adding 1 to each byte frees 0 for the ends.
        pieces = [bytes(np.frombuffer(r["data"], np.uint8) + 1) + b"\0" for r in rows]
        text, begins = b"".join(pieces), np.cumsum([0, *map(len, pieces)])
        out = []
        for places in equal_starts(text, suffix_array(text, max(map(len, pieces))), SIZE):
            owners = np.searchsorted(begins, places, "right") - 1
            runs = sorted((rows[k]["doc"], rows[k]["start"] + place - int(begins[k])) for k, place in zip(owners, places))
            out += [(doc, start, start + SIZE) for doc, start in runs if (doc, start) != runs[0]]
        doc, start, end = (pa.array(c, pa.int64()) for c in (zip(*out) if out else ([], [], [])))
        return pa.RecordBatch.from_arrays([doc, start, end], ["doc", "start", "end"])

    held, size = [], 0
    for _, rows in groupby((r for batch in batches for r in batch.to_pylist()), key=lambda r: r["anchor"]):
        for row in rows:
            held.append(row)
            size += len(row["data"])
        if size >= BLOCK:
            yield cuts(held)
            held, size = [], 0
    if held:
        yield cuts(held)


def _remove(batches):
    """Cut the spans, joined where they touch, out of each text's bytes."""
    for batch in batches:
        kept, spans = [], []
        for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist()):
            joined: list[list[int]] = []
            for cut in sorted((c["start"], c["end"]) for c in cuts or ()):
                if joined and cut[0] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], cut[1])
                else:
                    joined.append(list(cut))
            data, edges = (text or "").encode(), [0, *(x for span in joined for x in span), None]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in joined])
        rest = [n for n in batch.schema.names if n not in ("text", "cuts")]
        yield pa.RecordBatch.from_arrays([
            *[batch.column(n) for n in rest], batch.column("text"), pa.array(kept, pa.binary()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            [*rest, "text", "kept_bytes", "spans"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """Spans ``doc``, ``start``, ``end`` (bytes) that cover all runs that start earlier too; they may overlap.

    ``docs`` needs unique whole numbers ``doc`` in the order of the documents, and ``text``.
    """
    folder = run_folder(docs.sparkSession, "repeats")
    runs = docs.select("doc", "text").mapInArrow(_segments, "anchor long, content long, doc long, start long, length long")
    together = Window.partitionBy("anchor")
    ordered = together.orderBy("content", "doc", "start")
    met = write_table(
        runs.withColumns({
            "again": F.coalesce(F.lag("content").over(ordered) == F.col("content"), F.lit(False)),
            "mixed": F.min("content").over(together) != F.max("content").over(together),
        }).where("again or mixed"), f"{folder}/met")
    whole = met.where("again").select("doc", "start", (F.col("start") + F.col("length")).alias("end"))
    edges = met.where("not again").groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "length")).alias("parts"))
    fetched = write_table(
        docs.select("doc", F.col("text").cast("binary").alias("bytes")).join(edges, "doc")
        .select("doc", "bytes", F.explode("parts").alias("part"))
        .select("doc", "part.anchor", "part.start", F.expr("substring(bytes, int(part.start) + 1, int(part.length))").alias("data")),
        f"{folder}/edges")
    crowded = fetched.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor")
    sorted_edges = fetched.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    few = sorted_edges.mapInArrow(_edge_repeats, "doc long, start long, end long")
    # An anchor with very many kinds of segments: each run becomes a row under its own hash.
    single = fetched.join(crowded, "anchor").select("doc", "start", "data", F.explode(
        F.sequence(F.lit(0), F.octet_length("data") - SIZE)).alias("i")).select(
        "doc", (F.col("start") + F.col("i")).alias("start"), F.md5(F.substring("data", F.col("i") + 1, F.lit(SIZE))).alias("run"))
    first = single.groupBy("run").agg(F.min(F.struct("doc", "start")).alias("first"))
    many = single.join(first, "run").where(F.struct("doc", "start") != F.col("first")).select(
        "doc", "start", (F.col("start") + SIZE).alias("end"))
    return whole.union(few).union(many)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept_bytes``, the text without what repeats earlier text, and ``spans``, what was removed.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay, save those with the added names.
    Documents count as earlier by ``doc_id``.  If ids are missing or occur more than once, the
    rows are first numbered by id and text.  A null text has no bytes.  Cuts may fall inside a
    character, so what is kept is binary.
    """
    rows = docs.drop("doc", "cuts", "kept_bytes", "spans")
    doubtful = rows.groupBy("doc_id").count().where("doc_id is null or count > 1").limit(1).count()
    numbered = assign_consecutive_ids(rows, ["doc_id", "text"], "doc") if doubtful else rows.withColumn(
        "doc", F.col("doc_id").cast("long"))
    cuts = find_repeats(numbered).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "text")
    order = [n for n in rows.columns if n != "text"]
    return numbered.join(cuts, "doc", "left").select(*order, "text", "cuts").mapInArrow(
        _remove, f"{kinds}, text string, kept_bytes binary, spans array<struct<start: long, end: long>>")


def document_repeats(spark, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    removed = remove_repeats(read_documents(spark, folder).select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return removed.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
