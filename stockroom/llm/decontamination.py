"""Finding and removing passages of test items in training texts.

The items' words go into a generalised suffix automaton, a graph with one state for each
set of passages that end at the same places of the items.  Streaming a document's words
through it gives, at every word, the longest passage of any item that ends there, in time
proportional to the document.  Passages of ``window`` words or more, and whole items that
are shorter, are matches.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.common import read_documents
from stockroom.sources.storage import run_folder, write_table

#: Runs of ASCII letters and digits and of any other characters, once A-Z are small letters; over UTF-8 bytes.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words of test items that one automaton takes; more items are matched in several passes.
PASS_WORDS = 1_000_000

MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField(name, T.IntegerType()) for name in ("first_word", "end_word", "first_byte", "end_byte")]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class ItemAutomaton:
    """Suffix automaton over the words of many items; state 0 is the empty passage."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        texts = []
        for item, text in items:
            if words := WORD.findall(text.encode().lower()):
                texts.append((item, [self.words.setdefault(w, len(self.words)) for w in words]))
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(words) for _, words in texts)])
        #: Items by the state of each of their windows, and short items by the state of the whole item.
        self.owners: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for item, words in texts:
            state = 0
            for place, word in enumerate(words, 1):
                state = self.next[state][word]
                if place >= window:
                    self.owners.setdefault(self._window_state(state), set()).add(item)
            if len(words) < window:
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(item)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._state(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            fits = self.longest[target] == self.longest[last] + 1
            self.link[state] = target if fits else self._split(last, word, target)
        return state

    def _state(self, longest: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, target: int) -> int:
        """Give the shorter passages of ``target`` a state of their own."""
        state = self._state(self.longest[last] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = state
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a passage that long or longer."""
        while self.longest[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def match(self, text: str | None) -> tuple[int, list[list[int]], set[str]]:
        """The text's number of words, its matched spans as [first word, end word), and the items matched."""
        words = WORD.findall((text or "").encode().lower())
        ids = np.fromiter(map(self.words.get, words, [-1] * len(words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False]))))
        spans: list[list[int]] = []
        items: set[str] = set()
        for begin, end in edges.reshape(-1, 2):
            if end - begin >= self.shortest:
                self._match_run(ids[begin:end].tolist(), int(begin), spans, items)
        return len(words), spans, items

    def _match_run(self, ids: list[int], begin: int, spans: list[list[int]], items: set[str]) -> None:
        state = length = 0
        for place, word in enumerate(ids, begin + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            found = 0
            if length >= self.window:
                found = length
                items |= self.owners[self._window_state(state)]
            if self.short:
                at = state
                while at > 0:
                    for size, names in self.short.get(at, {}).items():
                        if size <= length:
                            found = max(found, size)
                            items |= names
                    at = self.link[at]
            if found:
                first = place - found
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, place])


def _scan(automaton, merge: bool):
    """A function for mapInArrow that adds the match columns, joined to those of an earlier pass if ``merge``."""
    def scan(batches):
        items = automaton.value
        for batch in batches:
            found = []
            before = batch.column("_match").to_pylist() if merge else [None] * batch.num_rows
            for text, old in zip(batch.column("text").to_pylist(), before):
                n_words, spans, names = items.match(text)
                if old:
                    spans = _join_spans(spans + [[s["first_word"], s["end_word"]] for s in old["spans"]])
                    names = names | set(old["items"])
                found.append({"n_words": n_words, "spans": _with_bytes(text, spans), "items": sorted(names)})
            rest = [name for name in batch.schema.names if name != "_match"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in rest] + [pa.array(found, ARROW_MATCHES)], names=[*rest, "_match"])
    return scan


ARROW_MATCHES = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(n, pa.int32()) for n in ("first_word", "end_word", "first_byte", "end_byte")]))),
    ("items", pa.list_(pa.string())),
])


def _join_spans(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([first, end])
    return out


def _with_bytes(text: str | None, spans: list[list[int]]) -> list[dict[str, int]]:
    if not spans:
        return []
    places = [m.span() for m in WORD.finditer((text or "").encode().lower())]
    return [{"first_word": first, "end_word": end, "first_byte": places[first][0], "end_byte": places[end - 1][1]}
            for first, end in spans]


def match_items(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to every document: what it shares with the test items.

    ``docs`` needs ``text``; ``items`` needs ``item_id`` and ``text``.  Spans are maximal runs of
    matched words, with their places in words and in UTF-8 bytes.  Null and empty texts match
    nothing; items without an id share the id ''.  Columns of ``docs`` with the added names are replaced.  The items go to the
    tasks in parts of bounded size, one pass over the documents for each, so no pass depends
    on how many items there are.
    """
    spark = docs.sparkSession
    words = F.regexp_count(F.lower("text"), F.lit("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"))
    total = items.agg(F.sum(words)).first()[0] or 0
    passes = -(-total // PASS_WORDS) or 1
    rest = docs.drop("n_words", "spans", "items", "_match")
    schema = T.StructType([*rest.schema.fields, T.StructField("_match", MATCHES)])
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k) if passes > 1 else items
        rows = part.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").collect()
        automaton = spark.sparkContext.broadcast(ItemAutomaton([(r[0], r[1]) for r in rows], window))
        rest = rest.mapInArrow(_scan(automaton, k > 0), schema)
        if k + 1 < passes:
            rest = write_table(rest, f"{run_folder(spark, 'matches')}/pass")
    return rest.select("*", "_match.*").drop("_match")


def with_coverage(matched: DataFrame, share: float = 0.05) -> DataFrame:
    """Add ``n_hit``, the matched words, and ``contaminated``: they make up ``share`` of the text or more."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end_word - s.first_word)
    return matched.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words")))


def remove_spans(matched: DataFrame, least_words: int = 1, chosen: Column | None = None) -> DataFrame:
    """Cut matched spans of ``least_words`` or more out of the chosen texts; other texts stay as they are.

    Without ``chosen``, those are the texts of contaminated documents.
    """
    data = F.col("text").cast("binary")
    spans = F.filter("spans", lambda s: s.end_word - s.first_word >= least_words)
    chosen = (F.col("contaminated") if chosen is None else chosen) & (F.size(spans) > 0)
    kept = F.transform(
        F.concat(F.array(F.lit(0)), spans["end_byte"]),
        lambda start, i: F.substring(data, start + 1, F.coalesce(F.get(spans["first_byte"], i), F.octet_length("text")) - start))
    cut = F.aggregate(kept, F.lit(b""), lambda a, b: F.concat(a, b))
    return matched.withColumn("text", F.when(chosen, F.decode(cut, "UTF-8")).otherwise(F.col("text")))


def benchmark_matches(spark, folder: str) -> DataFrame:
    """How much of every document repeats test items, and which."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    matched = with_coverage(match_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))
    return matched.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
