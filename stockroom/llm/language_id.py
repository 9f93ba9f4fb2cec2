"""Telling the language of a text with a small recurrent network over its bytes.

The network reads a piece of text from both ends, byte by byte, with gated units: one gate tells
a unit how much to keep of what it remembers and how much to renew.  At every byte both readings together give each language a
probability; a text's probabilities are the means over all its bytes.  A text is cut into
pieces of ``PIECE`` bytes, so long and short ones are read alike and many pieces at a time.

The network is trained here, by backpropagation through time, on a bounded sample of labelled
texts, and then sent to all tasks; it takes some kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import read_documents

#: Bytes that the network reads in one go, and pieces that it reads side by side.
PIECE = 64
SIDE_BY_SIDE = 1024
#: Units in each direction.
UNITS = 8
#: Languages learned, the most frequent ones, and for each the most texts taken and the pieces taken of each text.
LANGUAGES = 200
SAMPLE_TEXTS = 300
SAMPLE_PIECES = 8
STEPS = 300
BATCH = 256
LEARNING_RATE = 0.02
HALF = np.float32(0.5)


class Network(NamedTuple):
    """The languages and the weights: for each direction what every byte adds to the units' two inputs
    (gate and renewal) and what the units add to one another's; then the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def read_pieces(weights: dict[str, np.ndarray], way: str, codes: np.ndarray, notes: list | None = None) -> np.ndarray:
    """The units' states after each byte (place, unit, piece) of ``codes`` (place, piece), taken in order.

    ``notes`` receives what ``_learn_way`` needs of each place.
    """
    table, mix = weights[way + "table"], weights[way + "mix"]
    units = mix.shape[1]
    state = np.zeros((units, codes.shape[1]), np.float32)
    states = np.empty((len(codes), *state.shape), np.float32)
    for place, code in enumerate(codes):
        seen, own = np.take(table, code, axis=1, mode="clip"), mix @ state
        keep, new = seen[:units], seen[units:]
        # Half of tanh, raised by a half, is the logistic function of twice the input.
        keep += own[:units]
        np.tanh(keep, out=keep)
        keep *= HALF
        keep += HALF
        new += keep * own[units:]
        np.tanh(new, out=new)
        state = np.subtract(state, new, out=states[place])
        state *= keep
        state += new
        if notes is not None:
            notes.append((keep, new, own[units:]))
    return states


def _learn_way(weights: dict, way: str, codes: np.ndarray, states: np.ndarray, notes: list, slopes: np.ndarray) -> dict:
    """The gradients of one direction's weights from the slopes of the loss by its states, last place first."""
    mix = weights[way + "mix"]
    of_table, of_mix = np.zeros_like(weights[way + "table"]), np.zeros_like(mix)
    slope = np.zeros_like(states[0])
    every_byte = np.eye(256, dtype=np.float32)
    for place in range(len(codes) - 1, -1, -1):
        keep, new, own = notes[place]
        before = states[place - 1] if place else np.zeros_like(states[0])
        slope = slope + slopes[place]
        of_new = slope * (1 - keep) * (1 - new * new)
        of_keep = (slope * (before - new) + of_new * own) * 2 * keep * (1 - keep)
        inner = np.concatenate([of_keep, of_new * keep])
        of_table += np.concatenate([of_keep, of_new]) @ every_byte[codes[place]]
        of_mix += inner @ before.T
        slope = slope * keep + mix.T @ inner
    return {way + "table": of_table, way + "mix": of_mix}


def _chances(weights: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    """Each language's probability at every place (place, language, piece)."""
    sums = weights["output"] @ states + weights["output_constant"]
    np.exp(sums - sums.max(1, keepdims=True), out=sums)
    return sums / sums.sum(1, keepdims=True)


def _both_ways(weights: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    there, back = read_pieces(weights, "there_", codes), read_pieces(weights, "back_", codes[::-1])
    return _chances(weights, np.concatenate([there, back[::-1]], 1))


def train_network(pieces: list[bytes], labels: list[str], units: int = UNITS, steps: int = STEPS, seed: int = 1) -> Network:
    """Learn the labels of pieces of text by Adam steps on small batches in which all languages are equally frequent."""
    languages = sorted(set(labels))
    if not languages:
        return Network([], {})
    rng = np.random.default_rng(seed)
    codes = np.zeros((len(pieces), PIECE), np.intp)
    for row, piece in zip(codes, pieces):
        row[:len(piece[:PIECE])] = np.frombuffer(piece[:PIECE], np.uint8)
    numbers = np.searchsorted(languages, labels)
    groups = [np.flatnonzero(numbers == k) for k in range(len(languages))]
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    weights = {"output": normal(len(languages), 2 * units), "output_constant": np.zeros((len(languages), 1), np.float32)}
    for way in ("there_", "back_"):
        weights |= {way + "table": normal(2 * units, 256), way + "mix": normal(2 * units, units)}
    means, squares = ({n: np.zeros_like(w) for n, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(groups[k % len(groups)]) for k in range(BATCH)])
        batch, wanted = codes[chosen].T, np.eye(len(languages), dtype=np.float32)[numbers[chosen]].T
        there_notes, back_notes = [], []
        there = read_pieces(weights, "there_", batch, there_notes)
        back = read_pieces(weights, "back_", batch[::-1], back_notes)
        states = np.concatenate([there, back[::-1]], 1)
        errors = (_chances(weights, states) - wanted) * (batch > 0)[:, None] / np.float32(max((batch > 0).sum(), 1))
        slopes = weights["output"].T @ errors
        gradients = {"output": np.einsum("plb,pub->lu", errors, states), "output_constant": errors.sum((0, 2))[:, None],
                     **_learn_way(weights, "there_", batch, there, there_notes, slopes[:, :units]),
                     **_learn_way(weights, "back_", batch[::-1], back, back_notes, slopes[::-1, units:])}
        rate = LEARNING_RATE * (1 - (step - 1) / steps)
        for name, gradient in gradients.items():
            means[name] += 0.1 * (gradient - means[name])
            squares[name] += 0.01 * (gradient * gradient - squares[name])
            move = means[name] / (1 - 0.9 ** step) / (np.sqrt(squares[name] / (1 - 0.99 ** step)) + 1e-8)
            weights[name] = (weights[name] - rate * move).astype(np.float32)
    return Network(languages, weights)


def text_chances(network: Network, texts: pa.Array) -> np.ndarray:
    """Each language's probability for every text (text, language): the mean over all bytes but 0; 0 for a text without any."""
    sums = np.zeros((len(texts), len(network.languages)))
    if not len(texts):
        return sums
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data, lengths = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], np.diff(ends)
    counts = -(-lengths // PIECE)
    # Every text is moved to the start of a piece; its last piece is filled up with 0.
    filled = np.zeros((counts.sum(), PIECE), np.uint8)
    moves = PIECE * (np.cumsum(counts) - counts) - (ends[:-1] - ends[0])
    filled.reshape(-1)[np.repeat(moves, lengths) + np.arange(len(data))] = data
    owners = np.repeat(np.arange(len(texts)), counts)
    for first in range(0, len(filled), SIDE_BY_SIDE):
        codes = filled[first:first + SIDE_BY_SIDE].T.astype(np.intp, order="C")
        chances = np.einsum("plb,pb->bl", _both_ways(network.weights, codes), (codes > 0).astype(np.float32))
        np.add.at(sums, owners[first:first + SIDE_BY_SIDE], chances)
    return sums / np.maximum(sums.sum(1, keepdims=True), 1)


def sample_pieces(docs: DataFrame) -> tuple[list[bytes], list[str]]:
    """Pieces of labelled texts with their languages, from places all over each text.

    Takes up to ``SAMPLE_TEXTS`` texts, chosen by hash, of each of the ``LANGUAGES`` most
    frequent languages, so what reaches the driver is bounded.  Copies of a text count once.
    """
    labelled = docs.where(F.col("lang").isNotNull() & _has_letter())
    frequent = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).orderBy(F.col("texts").desc(), "lang").limit(LANGUAGES)
    rank = F.xxhash64("text", F.lit("sample"))
    place = lambda i: F.pmod(F.xxhash64("text", i), F.greatest(F.length("text") - PIECE, F.lit(0)) + 1).cast("int") + 1
    # A few times the wanted texts are enough to find as many different ones.
    near = F.pmod(rank, F.lit(1_000_000)) * F.col("texts") < F.lit(1_000_000 * 8 * SAMPLE_TEXTS)
    pieces = F.transform(F.sequence(F.lit(1), F.lit(SAMPLE_PIECES)), lambda i: F.substr("text", place(i), F.lit(PIECE)))
    texts = labelled.select("lang", "text").join(F.broadcast(frequent), "lang").where(near) \
        .select("lang", rank.alias("rank"), pieces.alias("pieces")).dropDuplicates(["lang", "rank"])
    first = F.row_number().over(Window.partitionBy("lang").orderBy("rank"))
    rows = texts.withColumn("nth", first).where(F.col("nth") <= SAMPLE_TEXTS).orderBy("lang", "rank").collect()
    found = [(piece.encode(), row["lang"]) for row in rows for piece in row["pieces"]]
    return [piece for piece, _ in found], [language for _, language in found]


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, network: Network) -> DataFrame:
    """Replace ``text`` by ``lang_pred``, the likeliest language, and ``score``, its probability.

    A null text, one without a letter, and every text if the network knows no language, is 'und'
    with a score of 0.  Other columns stay, but for those with one of these two names.
    """
    kept = docs.drop("text", "lang_pred", "score").schema
    names = kept.names

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = text_chances(network, batch.column("text"))
            best = chances.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(np.array(network.languages, object)[best], pa.string()),
                 pa.array(np.minimum(chances.max(1), 1.0))], [*names, "lang_pred", "score"])

    readable = _has_letter() if network.languages else F.lit(False)
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    rows = docs.select(*names, F.when(readable, F.col("text")).alias("text"))
    if not network.languages:
        return rows.drop("text").withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    found = rows.mapInArrow(predict, f"{kinds}lang_pred string, score double")
    return found.withColumn("lang_pred", F.when(F.col("score") > 0, F.col("lang_pred")).otherwise("und"))


def identify_languages(docs: DataFrame, learn: Column) -> DataFrame:
    """Predict every document's language by a network trained on those for which ``learn`` is true."""
    return predict_languages(docs.drop("lang"), train_network(*sample_pieces(docs.where(learn))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    part = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4))
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", (part == 2).alias("held_out"))
    return identify_languages(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")
