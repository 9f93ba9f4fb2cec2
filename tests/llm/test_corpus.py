"""The corpus operators against plain Python on small tables made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockroom.llm import common, decontamination, elias_fano, language_model, licenses, mixing, near_duplicates, quality
from stockroom.llm import repeats, sharding, suffixes, token_counts, token_output
from tests.llm import brute

WORDS = [a + b for a in ("ka", "to", "the", "in", "É", "x1") for b in ("", "n", "ra", "le", "st")]


def _text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", ", ", "\n"]) for _ in range(n))


ITEMS = [(1, " ".join(WORDS[:20])), (2, "all rights reserved"), (3, ""), (4, None), (5, " ".join(WORDS[5:18]))]


def _documents() -> list[tuple]:
    rng = random.Random(4)
    texts = [_text(rng, n) for n in (1, 3, 60, 200, 200, 400, 3000)]
    texts += [texts[3], texts[3].replace("ka", "KA", 1), texts[5][:900] + " new end", texts[6][2000:5000]]
    texts += [None, "", "   \n", "Licensed under CC BY-NC 4.0. All rights reserved.", "general  PUBLIC license cc by"]
    texts += [f"start {ITEMS[0][1]} end", "ab " * 400, texts[4] + ITEMS[4][1]]
    return [(i, text, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", 7) for i, text in enumerate(texts)]


DOCS = _documents()
PAIRS = [row[:2] for row in DOCS]


@pytest.fixture(scope="module")
def docs(spark):
    # ``size`` clashes with a name that some operators add.
    return spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string, size int").repartition(3)


def _by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_shards_keep_equal_texts_together_and_number_slots(docs):
    rows = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)))
    out = sharding.assign_shards(rows, "size", F.col("text"), 4, F.xxhash64("doc_id")).collect()
    assert len(out) == len(DOCS) and len({r["shard"] for r in out if r["text"] == DOCS[3][1]}) == 1
    for shard in {r["shard"] for r in out}:
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_smallest_capacity_is_the_best_of_all_cuts():
    from itertools import combinations

    rng = random.Random(1)
    for _ in range(100):
        sizes = [rng.randint(0, 9) for _ in range(rng.randint(1, 8))]
        k = rng.randint(1, 4)
        cuts = (c for n in range(k) for c in combinations(range(1, len(sizes)), n))
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)
        assert sharding.smallest_capacity(sizes, k) == best
        assert set(sharding.cut_groups(sizes, k)) <= set(range(k))


def test_matches_of_test_items(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.with_coverage(decontamination.match_items(docs, items))
    got = _by_id(found.withColumn("n", F.size("items")).withColumn("h", F.sha2(F.array_join("items", ","), 256)),
                 "n_words", "n_hit", "n", "h", "contaminated")
    assert got == brute.matches(PAIRS, ITEMS)
    cleaned = decontamination.remove_spans(found.where("doc_id = 16")).first()
    assert cleaned["text"] == "start  end"


def test_matches_in_several_passes(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_WORDS", 10)
    found = decontamination.match_items(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    expected = {d: x[0:1] + x[2:3] for d, x in brute.matches(PAIRS, ITEMS).items()}
    assert _by_id(found.withColumn("n", F.size("items")), "n_words", "n") == expected


def test_long_passages_are_cut_from_documents_that_stay(spark, scratch):
    item, other = " ".join(f"é{i}" for i in range(60)), " ".join(f"o{i}" for i in range(3000))
    short = " ".join(item.split()[:20])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [f"{other} {item} {other}", f"{other} {short}", f"start {item}", other, None]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    expected = {0: f"{other}  {other}", 1: texts[1], 3: other, 4: None}
    assert _by_id(corpus_pipeline.keep_untested(spark, docs, scratch), "text", "n_chars") == {
        i: (t, len(t or "")) for i, t in expected.items()}


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_documents(docs).collect()
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]] = (r["target"], r["source_size"])
    assert math.isclose(sum(t for t, _ in targets.values()), sum(r["size"] for r in rows))
    assert all(t <= 3 * n + 1e-6 and taken[s] <= t + 1 for s, (t, n) in targets.items())


def test_knapsack_fills_a_budget_exactly():
    rng = random.Random(2)
    for _ in range(50):
        lengths = rng.sample(range(1, 60), 8)
        counts = [rng.randint(1, 4) for _ in lengths]
        chosen = [rng.randint(0, n) for n in counts]
        budget = sum(a * b for a, b in zip(lengths, chosen))
        picks = mixing.pick_counts(lengths, counts, budget)
        assert all(0 <= p <= n for p, n in zip(picks, counts))
        assert sum(a * b for a, b in zip(lengths, picks)) <= budget
        assert budget - sum(a * b for a, b in zip(lengths, picks)) <= max(lengths)


def test_quality_counts(docs):
    judged = quality.judge_documents(quality.text_measures(docs))
    got = _by_id(judged, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == {d: brute.quality(text) for d, text in PAIRS}
    assert not any(r["kept"] for r in judged.where("base_failed").collect())


def test_windows_with_nearly_equal_hashes_are_no_repeats(spark):
    # The hashes of the first two windows that end in a number share their upper 46 bits.
    text = "left right w2202718 left right w27925659 " + " ".join(f"x{i}" for i in range(140_000))
    row = quality.text_measures(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_words"], row["n_repeat_words"]) == (140_006, 0)


def test_licenses(docs):
    found = licenses.scan_licenses(docs.union(docs.limit(3)))
    got = _by_id(found, "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == {d: brute.licenses(text) for d, text in PAIRS}
    assert _by_id(found, "labels")[14] == ("cc-by,cc-by-nc,reserved",)


def test_notices_need_their_name_and_version(spark):
    mit = next(text for text in licenses.NOTICES if text.startswith("permission"))
    # Notices made up for the test.
    texts = {
        "Licensed under the GNU General Public License version 2": "gpl,gpl-2",
        "Licensed under the GNU General Public License version 2, not version 3": "gpl,gpl-2",
        "Licensed under the MIT license.": "mit",
        "This is distributed under the terms of the MIT License": "mit",
        "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
        "License as published by\n# the Free Software Foundation, either version 3 of the License, or any later version.": "gpl,gpl-3",
        "// SPDX-License-Identifier: MIT": "mit",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "Under the license of the school": "",
        "Licensed under the GNU General Public License, version 3": "gpl,gpl-3",
        "Licensed under the GNU General Public License (GPL) version 3.": "gpl,gpl-3",
        "Licensed under the GNU Lesser General Public License version 3": "gpl",
        "Licensed under CC BY-NC-SA 4.0": "cc-by",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "Licensed under the Apache License, Version 2": "apache-2.0",
        mit.replace("any person", "any legal person"): "mit",
        mit.replace("without restriction", "for study alone"): "",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert {r["text"]: r["labels"] for r in found.collect()} == texts


def test_near_duplicates(docs):
    got = _by_id(near_duplicates.near_duplicates(docs, 4), "n_shingles", "component_id")
    assert got == brute.near_groups(PAIRS, 4)
    kept = [r["doc_id"] for r in near_duplicates.keep_first(docs, 4).select("doc_id").collect()]
    assert sorted(kept) == sorted(d for d, (_, c) in got.items() if c == d)


def test_near_copies_on_both_sides_of_the_threshold(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    copies = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(150), rng.randrange(9)):
            words[at] = f"new{rng.randrange(40)}"
        copies.append((i, " ".join(words[:rng.randrange(120, 151)])))
    got = _by_id(near_duplicates.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"), 4),
                 "n_shingles", "component_id")
    assert got == brute.near_groups(copies, 4)
    assert 1 < len({component for _, component in got.values()}) < len(copies)


def test_repeats_are_removed_to_the_byte(docs):
    removed = repeats.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("b"), F.octet_length("kept_bytes").alias("k"),
        F.size("spans").alias("n"), F.sha2("kept_bytes", 256).alias("h"))
    got = {d: (b, b - k, n, h) for d, (b, k, n, h) in _by_id(removed, "b", "k", "n", "h").items()}
    assert got == brute.repeats(PAIRS)


def test_repeats_at_a_crowded_anchor(docs, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 1)
    removed = repeats.remove_repeats(docs)
    assert {d: h for d, (h,) in _by_id(removed.select("doc_id", F.sha2("kept_bytes", 256).alias("h")), "h").items()} == {
        d: x[3] for d, x in brute.repeats(PAIRS).items()}


def test_suffixes_are_sorted():
    rng = random.Random(3)
    for _ in range(300):
        text = b"".join(bytes(rng.choices(range(1, 4), k=rng.randint(0, 9))) + b"\0" for _ in range(4))
        order = suffixes.suffix_array(text, 12)
        ends = [text[i:text.index(0, i)] for i in order]
        assert sorted(order) == list(range(len(text))) and ends == sorted(ends)


def test_equal_words_alone_share_a_hash(monkeypatch):
    texts = [None, "", " \n", *(text for _, text in PAIRS), "ab", "ba AB", "a b\x0bÉ é", "x" * 70_000 + " y"]
    words = [brute.BLANK_WORD.findall(brute.small(text)) for text in texts]
    for piece in (1, 5000, 1 << 20):
        monkeypatch.setattr(common, "HASHED_BYTES", piece)
        hashes, edges = common.hash_words(pa.array(["cut off", *texts])[1:])
        assert np.diff(edges).tolist() == list(map(len, words))
        pairs = set(zip((w for ws in words for w in ws), hashes.tolist()))
        assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_sorted_numbers_are_found():
    rng = np.random.default_rng(0)
    for n, top in ((0, 1), (1, 10), (900, 1 << 62), (3000, 5000)):
        values = np.unique(np.append(rng.integers(0, top, n, dtype=np.uint64), np.arange(top, top + n // 2, dtype=np.uint64)))
        sequence = elias_fano.Sequence(elias_fano.encode(values))
        asked = np.concatenate([values, values + np.uint64(1)])
        places = {int(v): i for i, v in enumerate(values)}
        assert sequence.find(asked).tolist() == [places.get(int(v), -1) for v in asked]


def test_repeated_rows_score_alike(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b d"), (3, "c d e f")]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 3).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 1, 1, 2, 3]
    assert len({round(r["score"], 9) for r in found if r["doc_id"] == 1}) == 1
    assert [r["n_known"] for r in found if r["doc_id"] == 3] == [3]


@pytest.mark.parametrize("part_bytes", [100, 1 << 22])
def test_scores_of_single_words_and_held_out_texts(docs, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    rows = language_model.score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    tokens = {d: [*brute.BLANK_WORD.findall(brute.small(text)), None] for d, text in PAIRS}
    counts = Counter(t for d, ts in tokens.items() if d % 5 != 1 for t in ts)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    # Pairs that were seen together make a seen text likelier than its words alone.
    assert sum(r["score"] - r["base_score"] for r in rows if r["doc_id"] % 5 != 1) > 0


@pytest.mark.parametrize("head", [1 << 18, 9, 0])
def test_every_pair_counts_however_rare(docs, monkeypatch, head):
    monkeypatch.setattr(language_model, "HEAD_WORDS", head)
    monkeypatch.setattr(language_model, "HEAD_PAIRS", max(head, 1))
    tokens = {d: [None, *brute.BLANK_WORD.findall(brute.small(text)), None] for d, text in PAIRS}
    learned = [ts for d, ts in tokens.items() if d % 5 != 1]
    counts, pairs = Counter(t for ts in learned for t in ts[1:]), Counter(p for ts in learned for p in zip(ts, ts[1:]))
    total, prior = sum(counts.values()), language_model.PRIOR

    def log(first, second):
        share = (counts[second] + 0.5) / (total + 0.5 * (len(counts) + 1))
        return math.log10((pairs[first, second] + prior * share) / (counts[first] + prior))

    for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 1).collect():
        own = tokens[r["doc_id"]]
        # What a pair gains is rounded to a step.
        assert math.isclose(r["score"], sum(map(log, own, own[1:])), abs_tol=len(own) / language_model.STEPS / 2 + 1e-6)


def test_token_counts_are_those_of_the_library_and_cached(docs, tmp_path):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    name = "word_bpe_49k.json"
    whole = Tokenizer.from_file(token_counts.tokenizer_path(name))
    expected = {d: (len(whole.encode(text or "", add_special_tokens=False)),) for d, text in PAIRS}
    for _ in range(2):
        assert _by_id(token_counts.count_tokens(docs, name, str(tmp_path)), "n_tokens") == expected
    cached = docs.sparkSession.read.parquet(str(tmp_path))
    assert cached.count() == cached.select("digest").distinct().count()


def test_training_shards_hold_every_token_once(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    name, length = "byte_bpe_50k.tiktoken", 64
    rows = token_output.training_shards(docs, name, length).orderBy("shard").collect()
    assert [r["first_slot"] for r in rows] == [i * token_output.SHARD_SEQUENCES for i in range(len(rows))]
    assert all(len(r["data"]) == r["n_sequences"] * r["stride"] for r in rows)
    ids = np.frombuffer(b"".join(r["data"] for r in rows), np.uint16)
    encode = token_output.encoding(name)
    expected = Counter(t for _, text in PAIRS if text for t in encode.encode_ordinary(text))
    assert Counter(ids[ids != encode.n_vocab].tolist()) == expected
    for n in (1, 2, 17, 1000):
        assert sorted(token_output.permute(np.arange(n), n, 5)) == list(range(n))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for out in (
        sharding.assign_shards(none.withColumn("size", F.lit(1)), "size", F.col("text"), 4, F.xxhash64("doc_id")),
        decontamination.match_items(none, items), mixing.mix_documents(none), licenses.scan_licenses(none),
        quality.judge_documents(quality.text_measures(none)), near_duplicates.near_duplicates(none),
        repeats.remove_repeats(none), language_model.score_texts(none, F.lit(True)),
    ):
        assert out.count() == 0


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join(WORDS) * 3
    rows = spark.createDataFrame([(None, text, "en", "a"), (None, text, "en", "a"), (1, text, "en", None), (1, "other", None, None)],
                                 "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for out in (decontamination.match_items(rows, items), mixing.mix_documents(rows), licenses.scan_licenses(rows),
                quality.judge_documents(quality.text_measures(rows)), near_duplicates.near_duplicates(rows),
                repeats.remove_repeats(rows)):
        assert out.count() == 4
