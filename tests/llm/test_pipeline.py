"""The whole preparation of a corpus on odd documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockroom.llm import quality

EXTRA = ("words", "lines", "n_words", "spans", "items", "size", "copy", "copies", "kept")


def _documents() -> list[tuple]:
    rng = random.Random(8)
    words = [a + b for a in ("the", "of", "ka", "é") for b in ("", "n", "ra", "le")]
    texts = [" ".join(f"{rng.choice(words)}{rng.randint(0, 99)}" for _ in range(n)) for n in (60, 80, 100, 400, 5000)]
    texts += [texts[0], texts[3] + " end", None, "", "one two", " ".join(["same"] * 90), f"{texts[1]} x"]
    rows = [(i, text, "en" if i % 4 else None, f"s{i % 3}" if i % 5 else None) for i, text in enumerate(texts)]
    return rows + rows[2:4]


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, "a passage that no document holds"), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("extra", [(), EXTRA, ("n_chars",)])
def test_stages_keep_the_columns_of_documents(spark, folder, extra):
    docs = spark.createDataFrame(_documents(), "doc_id long, text string, lang string, source string") \
        .withColumns({c: F.length("text") if c == "n_chars" else F.concat(F.lit(c), "doc_id") for c in extra})
    stages = corpus_pipeline.STAGES if "TOKENIZER_DIR" in os.environ else corpus_pipeline.STAGES[:-1]
    for name, stage in stages:
        out = stage(spark, docs, folder)
        if name == "token output":
            assert out.count() == 1
            break
        assert out.columns == docs.columns, name
        rows, before = out.collect(), {r["doc_id"]: r for r in docs.collect()}
        assert rows and all(r == before[r["doc_id"]] for r in rows), name
        docs = spark.createDataFrame(rows, docs.schema)


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).collect() == []


def test_documents_are_not_dealt_by_language(spark, folder):
    docs = spark.createDataFrame(_documents(), "doc_id long, text string, lang string, source string")
    plan = quality.judge_documents(quality.text_measures(docs))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
