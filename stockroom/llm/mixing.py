"""Mixing sources to target weights, exact to the word wherever the lengths allow it.

Every source has a budget in words.  Whole repeats of the source use up most of it when it
is larger than the source; the remainder is a subset-sum problem.  Documents are counted by
exact length, most of the remainder is shared out evenly over the lengths, and a bounded
knapsack over the counts that are left fills the last words.  Which documents of a length
are taken is settled by a seeded hash.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import rank_in_groups, read_documents
from stockroom.sources.storage import run_folder, write_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Words that are left to the knapsack; the even sharing and a greedy pass settle the rest.
KNAPSACK_WORDS = 1 << 16


def pick_counts(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come as near to ``budget`` as possible from below.

    ``lengths`` are distinct and positive.
    """
    total = sum(length * n for length, n in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    picks = [n * budget // total for n in counts]
    rest = budget - sum(length * n for length, n in zip(lengths, picks))
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        if rest <= KNAPSACK_WORDS:
            break
        more = min(counts[i] - picks[i], (rest - KNAPSACK_WORDS // 2) // lengths[i])
        if more > 0:
            picks[i] += more
            rest -= more * lengths[i]
    # Bit w of a whole number says whether w words can be made; one number for each bundle of documents added.
    wanted, sums, bundles = 1 << rest, [1], []
    for i in reversed(order):
        left, size = counts[i] - picks[i], 1
        while left > 0 and lengths[i] <= rest and not sums[-1] & wanted:
            size = min(size, left)
            sums.append((sums[-1] | sums[-1] << size * lengths[i]) & (2 * wanted - 1))
            bundles.append((i, size))
            left, size = left - size, 2 * size
    made = sums[-1].bit_length() - 1
    for (i, size), before in zip(reversed(bundles), reversed(sums[:-1])):
        if not before >> made & 1:
            picks[i] += size
            made -= size * lengths[i]
    return picks


def source_targets(sizes: DataFrame, budget_share: float = 1.0) -> DataFrame:
    """Add ``target``, in words, to a table of ``source`` and ``source_size``.

    The budget is shared by weight; what a source can't use, at ``MOST_COPIES`` times its
    size, is shared by weight among the others.  With sources in the order in which they fill
    up, the share of one unit of weight follows from two running sums.
    """
    everything = Window.partitionBy()
    weight = F.array(*map(F.lit, WEIGHTS))[F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
                                                  F.lit(len(WEIGHTS)))]
    weighed = sizes.withColumns({"_weight": weight, "_most": MOST_COPIES * F.col("source_size")})
    filling = weighed.withColumn("_full", F.col("_most") / F.col("_weight"))
    order = Window.orderBy("_full", F.asc_nulls_last("source"))
    used = F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    budget = budget_share * F.sum("source_size").over(everything)
    level = (budget - used) / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = filling.withColumn("_level", level)
    unit = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything)
    target = F.least(F.col("_most").cast("double"), F.col("_weight") * F.coalesce(unit, F.col("_full")))
    return levelled.withColumn("target", target).select("source", "source_size", "target")


def _fit(key: tuple, lengths: pd.DataFrame) -> pd.DataFrame:
    """Picks for one source, from its documents counted by length."""
    lengths = lengths.sort_values("size")
    lengths["picks"] = pick_counts(lengths["size"].tolist(), lengths["n"].tolist(), int(lengths["budget"].iloc[0]))
    return lengths[["source", "size", "picks"]]


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes it) to every document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns stay, save those with the
    added names.  A null text has no words; documents without a source form one of their own.
    Reruns agree.  Rows that are equal in document, source and text are taken together.  Only
    ids and lengths are sorted; the texts never leave their partition unless the table of
    lengths is too large to send to every task.
    """
    sized = docs.drop("source_size", "target", "copies").withColumns({
        "size": F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long"),
        "_draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
    })
    folder = run_folder(docs.sparkSession, "mix")
    lengths = write_table(sized.select("source", "size", "_draw"), f"{folder}/lengths")
    counts = lengths.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = write_table(
        source_targets(sizes)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("budget", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")),
        f"{folder}/targets")
    budgets = targets.where("budget > 0").select(F.col("source").alias("_of"), "budget")
    fitted = (
        counts.where("size > 0").join(budgets, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
        .groupBy("source").applyInPandas(_fit, "source string, size long, picks long").where("picks > 0")
    )
    picked = write_table(fitted, f"{folder}/picks").select(F.col("source").alias("_of"), F.col("size").alias("_size"), "picks")
    same = F.col("source").eqNullSafe(F.col("_of")) & (F.col("size") == F.col("_size"))
    ranked = rank_in_groups(lengths, ["source", "size"], F.col("_draw"), "rank", 16)
    last = write_table(
        ranked.join(picked, same).where("rank = picks - 1").select("_of", "_size", F.col("_draw").alias("_last")),
        f"{folder}/last")
    return (
        sized.join(last, same, "left").drop("_of", "_size")
        .join(F.broadcast(targets.withColumnRenamed("source", "_of")), F.col("source").eqNullSafe(F.col("_of")), "left")
        .withColumn("copies", (F.col("whole") + F.coalesce((F.col("_draw") <= F.col("_last")).cast("int"), F.lit(0))).cast("int"))
        .drop("_of", "_draw", "_last", "whole", "budget")
    )


def source_mix(spark, folder: str) -> DataFrame:
    """The words that the mix takes of every document."""
    mixed = mix_documents(read_documents(spark, folder).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
