"""Importance weights and draws against plain Python on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockroom.llm import importance
from tests.llm.brute import WORD, small

BUCKETS = 10_000


def _buckets(text: str | None) -> list[int]:
    words = WORD.findall(small(text))
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(f.encode()) % BUCKETS for f in features]


def weighed(docs: list[tuple], items: list[str | None], percent: int = 25, least_words: int = 20) -> dict:
    """n_features, weight, score and rank by document id."""
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(_buckets(text))
    for text in items:
        t.update(_buckets(text))
    n_s, n_t = sum(s.values()), sum(t.values())
    out = {}
    for doc, text in docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n_s + BUCKETS) / ((s[b] + 1) * (n_t + BUCKETS)))) for b in _buckets(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((doc for doc in out if out[doc][0] >= 2 * least_words - 1), key=lambda doc: (-out[doc][2], doc))
    for rank, doc in enumerate(fit[:len(fit) * percent // 100], 1):
        out[doc][3] = rank
    return {doc: tuple(row) for doc, row in out.items()}


def _documents() -> list[tuple]:
    rng = random.Random(9)
    words = ["the", "The", "é", "straße", "x1", "9", "w" * 70, "日本", *(f"v{i}" for i in range(300))]
    texts = [" ".join(rng.choices(words, [50] * 8 + [1] * 300, k=n)) for n in (1, 2, 19, 20, 21, 50, 200, 200, 3000, 40000)]
    return list(enumerate([*texts, texts[7], texts[7], None, "", " -- ", "a-b_c@D", *(f"{x} same words " * 9 for x in words)]))


DOCS = _documents()
ITEMS = ["the é straße", None, "", "v1 v2 v3 same words", "v1 v2 v3 same words"]


@pytest.fixture(scope="module")
def docs(spark):
    # ``rank`` clashes with a column that the draw adds.
    return spark.createDataFrame([(i, t, "old") for i, t in DOCS], "doc_id long, text string, rank string").repartition(3)


def test_weights_and_draw_equal_plain_python(spark, docs):
    target = spark.createDataFrame([(t,) for t in ITEMS], "text string")
    rows = importance.draw_documents(docs, target).collect()
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in rows} == weighed(DOCS, ITEMS)


def test_the_vocabulary_changes_no_bucket(docs):
    head = importance.frequent_features(docs)
    assert len(head.words) and len(head.pairs)
    for words in importance.find_words(pa.array([t for _, t in DOCS])):
        for plain, looked_up in zip(importance.feature_buckets(words, importance.NO_HEAD), importance.feature_buckets(words, head)):
            assert np.array_equal(plain, looked_up)


def test_empty_tables_and_empty_targets(spark, docs):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_documents(none, docs).collect() == []
    some = importance.draw_documents(docs, none).collect()
    assert {r["doc_id"]: r["weight"] for r in some} == {doc: row[1] for doc, row in weighed(DOCS, []).items()}
