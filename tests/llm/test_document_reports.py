"""The reports over a folder of documents, every column against plain Python, on rows made up for the test."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pytest

from stockroom.llm import decontamination, language_model, licenses, mixing, near_duplicates, quality, repeats, sharding
from stockroom.llm import token_counts, token_output
from tests.llm import brute
from tests.llm.test_corpus import DOCS, ITEMS, PAIRS

WEIGHTS = (5, 2, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string, size int") \
        .repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _rows(df, *columns):
    rows = df.collect()
    assert len(rows) == len(DOCS)
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}


def test_shards_balance_bytes(spark, folder):
    rows = sharding.document_shards(spark, folder).collect()
    texts = dict(PAIRS)
    assert {r["doc_id"] for r in rows} == set(texts) and {(r["law"], r["grown_shard"]) for r in rows} == {("bytes", None)}
    slots, held = {}, Counter()
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data)) and 0 <= r["shard"] < 40
        slots.setdefault(r["shard"], []).append(r["slot"])
        held[texts[r["doc_id"]] or ""] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Equal texts can't be parted, so the largest group bounds the fullest shard together with an even share.
    fullest = max(sum(r["size"] for r in rows if r["shard"] == s) for s in slots)
    assert fullest <= max(held.values()) + sum(held.values()) / 40


def test_benchmark_matches(spark, folder):
    got = _rows(decontamination.benchmark_matches(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == brute.matches(PAIRS, ITEMS)


def _targets(sizes: dict) -> dict:
    """Shares by weight; what exceeds three times a source's size is dealt to the others, until nothing does."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = sum(weights[s] for s in order if s not in full)
        targets = {s: 3 * sizes[s] if s in full else left * weights[s] / share for s in order}
        over = {s for s in order if s not in full and targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        full |= over


def test_source_mix(spark, folder):
    words = {d: len(brute.BLANK_WORD.findall(text or "")) for d, text in PAIRS}
    source = {row[0]: row[3] for row in DOCS}
    sizes = Counter()
    for d, n in words.items():
        sizes[source[d]] += n
    targets = _targets(sizes)
    first, again = (_rows(mixing.source_mix(spark, folder), "size", "source_size", "target", "taken") for _ in range(2))
    assert first == again
    for d, (size, source_size, target, taken) in first.items():
        assert (size, source_size) == (words[d], sizes[source[d]]) and target == pytest.approx(targets[source[d]])
        assert 0 <= taken <= 3 * size
    for s, target in targets.items():
        longest = max(words[d] for d in words if source[d] == s)
        assert abs(sum(taken for d, (*_, taken) in first.items() if source[d] == s) - target) <= longest


def test_quality(spark, folder):
    got = _rows(quality.document_quality(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept")
    assert {d: row[:-1] for d, row in got.items()} == {d: brute.quality(text) for d, text in PAIRS}
    assert not any(kept and failed for *_, failed, kept in got.values())


def test_licenses(spark, folder):
    got = _rows(licenses.document_licenses(spark, folder), "n_words", "n_base", "first_word", "last_word", "base_labels",
                "labels", "score")
    assert {d: row[:5] for d, row in got.items()} == {d: brute.licenses(text) for d, text in PAIRS}
    for *_, base, labels, score in got.values():
        assert set(filter(None, base.split(","))) <= set(labels.split(",")) and 0 <= score <= 1
        assert labels == ",".join(sorted(set(labels.split(","))))


def test_repeats(spark, folder):
    got = _rows(repeats.document_repeats(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == brute.repeats(PAIRS)


def test_scores_hold_a_fifth_out(spark, folder):
    got = _rows(language_model.document_scores(spark, folder), "held_out", "n_tokens", "n_known", "train_tokens")
    held_out = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d, _ in PAIRS}
    tokens = {d: [*brute.BLANK_WORD.findall(brute.small(text)), None] for d, text in PAIRS}
    learned = [t for d, ts in tokens.items() if not held_out[d] for t in ts]
    known = set(learned)
    assert got == {d: (held_out[d], len(ts), sum(t in known for t in ts), len(learned)) for d, ts in tokens.items()}


def test_near_duplicate_groups(spark, folder):
    got = _rows(near_duplicates.document_groups(spark, folder), "n_shingles", "component_id", "kept")
    assert got == {d: (n, c, c == d) for d, (n, c) in brute.near_groups(PAIRS, 4).items()}


def test_token_counts(spark, folder):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    whole = Tokenizer.from_file(token_counts.tokenizer_path("word_bpe_49k.json"))
    counts = {d: len(whole.encode(text or "", add_special_tokens=False)) for d, text in PAIRS}
    got = _rows(token_counts.document_tokens(spark, folder), "n_bytes", "n_tokens", "over_limit")
    assert got == {d: (len((text or "").encode()), counts[d], counts[d] > 2048) for d, text in PAIRS}


def test_reading_goes_on_from_any_slot(spark, folder, scratch, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(token_output, "SHARD_SEQUENCES", 8)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    token_output.training_shards(docs, length=64).write.parquet(f"{scratch}/shards")
    shards = spark.read.parquet(f"{scratch}/shards")
    whole = [tuple(r) for r in token_output.read_sequences(shards).orderBy("slot").collect()]
    assert len(whole) > 24 and [slot for slot, _ in whole] == list(range(len(whole))) and {len(t) for _, t in whole} == {64}
    encode = token_output.encoding("byte_bpe_50k.tiktoken")
    expected = Counter(t for _, text in PAIRS for t in encode.encode_ordinary(text or ""))
    assert Counter(t for _, ids in whole for t in ids if t != encode.n_vocab) == expected
    for slot in (1, 7, 8, 19, len(whole) - 1, len(whole), len(whole) + 100):
        assert [tuple(r) for r in token_output.read_sequences(shards, slot).orderBy("slot").collect()] == whole[slot:]


def test_empty_documents_have_no_tokens_and_no_shards(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert token_counts.document_tokens(spark, scratch).collect() == []
    assert token_output.document_shards(spark, scratch).collect() == []
