"""The byte network: its gradients, held-out accuracy and odd texts, on words made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import language_id

SYLLABLES = {"aa": ["the", "ing", "and", "wh"], "bb": ["sch", "ein", "ß", "ung"], "cc": ["que", "éa", "le", "ou"]}


def _text(rng: random.Random, language: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, lang, rng.choice([5, 30, 400])), lang) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(900, None, "aa"), (901, "", "aa"), (902, "12 -- 34", "bb"), (903, _text(rng, "cc", 60_000), None), (904, "the", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old")).repartition(3)


def test_held_out_texts_are_recognised(docs, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_TEXTS", 40)
    found = language_id.identify_languages(docs, F.col("doc_id") % 4 != 2)
    rows = {r["doc_id"]: r for r in found.join(docs.select("doc_id", "lang"), "doc_id").collect()}
    held_out = [r for i, r in rows.items() if i % 4 == 2 and i < 900]
    assert sum(r["lang_pred"] == r["lang"] for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert [rows[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and rows[903]["lang_pred"] == "cc"


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(2)
    weights = {"there_table": rng.normal(size=(6, 256)), "there_mix": rng.normal(size=(6, 3))}
    codes, pull = rng.integers(0, 4, (7, 5)), rng.normal(size=(7, 3, 5))
    loss = lambda: float((language_id.read_pieces(weights, "there_", codes).astype(float) * pull).sum())
    notes = []
    states = language_id.read_pieces(weights, "there_", codes, notes)
    slopes = language_id._learn_way(weights, "there_", codes, states, notes, pull)
    for name, at in (("there_table", (0, 1)), ("there_table", (4, 2)), ("there_mix", (1, 2)), ("there_mix", (5, 0))):
        old, step = weights[name][at], 0.01
        weights[name][at] = old + step
        above = loss()
        weights[name][at] = old - step
        assert slopes[name][at] == pytest.approx((above - loss()) / (2 * step), rel=0.02, abs=0.01)
        weights[name][at] = old


def test_nothing_learned_and_nothing_to_read(spark, docs):
    unknown = language_id.identify_languages(docs, F.lit(False)).collect()
    assert {(r["lang_pred"], r["score"]) for r in unknown} == {("und", 0.0)} and len(unknown) == 305
    assert language_id.identify_languages(docs.limit(0), F.lit(True)).collect() == []
