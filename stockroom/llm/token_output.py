"""Training sequences as token ids, in their final shuffled order.

Documents are encoded and packed into sequences of equal length.  A keyed Feistel network
permutes the sequences' numbers: every sequence gets its own slot in the training order
without a sort by random keys, and anyone with the key can tell the slot of a number.
Shards hold consecutive slots at a fixed stride, so a reader finds slot s in shard
``s // SHARD_SEQUENCES`` at byte ``s % SHARD_SEQUENCES * stride``, reads on from there, and
resumes after a stop from the slot alone.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import read_documents
from stockroom.llm.token_counts import tokenizer_path
from stockroom.sources.storage import run_folder, write_table

#: How the byte-level BPE's rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHARD_SEQUENCES = 1024
ROUNDS = 6


@lru_cache(maxsize=1)
def encoding(name: str):
    """The tokenizer of a rank file; one for each Python worker process."""
    import tiktoken

    with open(tokenizer_path(name), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` in a keyed permutation of 0 to ``count`` - 1.

    The network permutes the next power of four; a result outside the range goes through it
    again until it falls inside, which keeps the mapping one to one.
    """
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    slots = numbers.astype(np.uint64)
    todo = np.arange(len(slots))
    while len(todo):
        left, right = slots[todo] >> half, slots[todo] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        slots[todo] = left << half | right
        todo = todo[slots[todo] >= count]
    return slots.astype(np.int64)


def _pack(tokenizer: str, length: int):
    """Encode a task's documents, end each with the first id after the vocabulary, and cut them into sequences."""
    def pack(batches):
        from pyspark import TaskContext

        encode = encoding(tokenizer)
        end = np.array([encode.n_vocab], np.uint16)
        part, number, rest = TaskContext.get().partitionId(), 0, np.empty(0, np.uint16)

        def rows(tokens, number):
            cut = tokens.reshape(-1, length)
            return pa.RecordBatch.from_arrays([
                pa.array([part] * len(cut), pa.int32()), pa.array(range(number, number + len(cut)), pa.int64()),
                pa.array([row.tobytes() for row in cut], pa.binary())], ["part", "number", "tokens"])

        for batch in batches:
            pieces = [rest]
            for text in batch.column("text"):
                if text := text.as_py():
                    pieces += [encode.encode_to_numpy(text, disallowed_special=()).astype(np.uint16), end]
            tokens = np.concatenate(pieces)
            whole = len(tokens) // length * length
            yield rows(tokens[:whole], number)
            number, rest = number + whole // length, tokens[whole:]
        if len(rest):
            yield rows(np.concatenate([rest, np.repeat(end, length - len(rest))]), number)
    return pack


def _slots(count: int, key: int):
    @F.pandas_udf("long")
    def slots(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, key))
    return slots


def _join(batches):
    """Sequences in order of their slots, as one row for each shard."""
    shard, first, held = None, 0, []

    def row():
        return pa.RecordBatch.from_arrays([
            pa.array([shard], pa.int64()), pa.array([first], pa.int64()), pa.array([len(held)], pa.int32()),
            pa.array([len(held[0])], pa.int32()), pa.array([b"".join(held)], pa.binary())],
            ["shard", "first_slot", "n_sequences", "stride", "data"])

    for batch in batches:
        for number, slot, tokens in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if number != shard:
                if held:
                    yield row()
                shard, first, held = number, slot, []
            held.append(tokens)
    if held:
        yield row()


def training_shards(docs: DataFrame, tokenizer: str = "byte_bpe_50k.tiktoken", length: int = 2048, key: int = 1) -> DataFrame:
    """One row for each shard: ``shard``, ``first_slot``, ``n_sequences``, ``stride`` in bytes and ``data``.

    ``data`` holds the shard's sequences one after the other, each as ``length`` little-endian
    16-bit ids.  ``docs`` needs ``text``; null and empty texts add nothing, and every document
    ends with the id after the vocabulary, which also fills the last sequence of each task.
    Sequences are written to the shared work folder before they are numbered, so a task that
    runs again can't change them.  An empty table gives no shards.
    """
    spark = docs.sparkSession
    packed = write_table(docs.select("text").mapInArrow(
        _pack(tokenizer, length), "part int, number long, tokens binary"), f"{run_folder(spark, 'sequences')}/packed")
    counts = packed.groupBy("part").count().orderBy("part").collect()  # one number for each task
    starts, total = [], 0
    for part, n in counts:
        starts.append((part, total))
        total += n
    offsets = F.broadcast(spark.createDataFrame(starts, "part int, start long"))
    # Only the numbers pass through Python; the tokens move once, to their shard.
    numbered = packed.join(offsets, "part").select(_slots(total, key)(F.col("number") + F.col("start")).alias("slot"), "tokens")
    placed = numbered.select(F.floor(F.col("slot") / SHARD_SEQUENCES).alias("shard"), "slot", "tokens")
    return (
        placed.repartitionByRange("shard").sortWithinPartitions("slot")
        .mapInArrow(_join, "shard long, first_slot long, n_sequences int, stride int, data binary")
    )


def read_sequences(shards: DataFrame, slot: int = 0) -> DataFrame:
    """The sequences from ``slot`` on: ``slot`` and ``tokens``, an array of ids.

    ``shards`` is a stored result of ``training_shards``.  A training run that stopped goes on
    from the first slot that it hasn't seen: shards before it are skipped by their number, and
    inside its own shard reading starts at the slot's byte.  Rows come shard by shard, each in
    order of its slots; sort by ``slot`` where the order of the shards matters too.
    """
    def cut(batches):
        for batch in batches:
            for first, stride, data in zip(*(batch.column(i).to_pylist() for i in range(3))):
                begin = max(slot - first, 0)
                ids = np.frombuffer(data, "<u2", offset=begin * stride)
                width, n = stride // 2, len(ids) * 2 // stride
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(first + begin, first + begin + n)),
                    pa.ListArray.from_arrays(np.arange(0, (n + 1) * width, width, np.int32), ids.astype(np.int32))],
                    ["slot", "tokens"])

    return shards.where(F.col("shard") >= slot // SHARD_SEQUENCES).select("first_slot", "stride", "data").mapInArrow(
        cut, "slot long, tokens array<int>")


def document_shards(spark, folder: str) -> DataFrame:
    """The training shards of all documents."""
    return training_shards(read_documents(spark, folder))
