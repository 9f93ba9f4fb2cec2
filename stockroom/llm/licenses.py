"""License notices in texts, found by diagonal voting.

Every pair of neighbouring words in a text votes for the places of the notices at which the
same pair stands.  The difference of the two places is the diagonal: the pairs of one
occurrence share it.  A short phrase must have the votes of all its pairs on one diagonal.
A longer notice may differ by a few words; what it gains or loses shifts the diagonal, so
neighbouring diagonals are merged before its votes are counted.  Notices of different licenses
may differ by a few words too, so the words that the votes point to are read again: those that
make it this license must be among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import read_documents, small_letters
from stockroom.operators.joins import broadcast_if_small
from stockroom.sources.storage import run_folder, write_table

#: How files under the GNU General Public License begin.
GPL_HEADER = (
    "free software you can redistribute it and or modify it under the terms of the gnu general public license "
    "as published by the free software foundation either version {} of the license"
)
#: Labels of phrases that must stand word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that may differ in some words, at most 60 words each, with their label and what they must say all
#: the same, in this order: names in one piece, versions, and terms.  A version is the first number after what precedes it.
NOTICES = {
    "licensed under the apache license version 2 0": ("apache-2.0", "apache license", "2"),
    "licensed under cc by nc 4 0": ("cc-by-nc", "cc by nc 4"),
    "licensed under cc by sa 4 0": ("cc-by-sa", "cc by sa 4"),
    "creative commons attribution 4 0 international": ("cc-by", "creative commons attribution 4"),
    "creative commons attribution noncommercial 4 0 international": ("cc-by-nc", "creative commons attribution noncommercial 4"),
    "creative commons attribution sharealike 4 0 international": ("cc-by-sa", "creative commons attribution sharealike 4"),
    "under the mit license": ("mit", "under the mit license"),
    "under the terms of the mit license": ("mit", "mit license"),
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": ("mit", "granted", "software", "without restriction"),
    "under the bsd license": ("bsd", "under the bsd license"),
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": ("bsd", "source", "binary", "permitted", "conditions"),
    "licensed under the gnu general public license version 2": ("gpl-2", "gnu general public license", "2"),
    "licensed under the gnu general public license version 3": ("gpl-3", "gnu general public license", "3"),
    GPL_HEADER.format(2): ("gpl-2", "gnu general public license", "2"),
    GPL_HEADER.format(3): ("gpl-3", "gnu general public license", "3"),
    "subject to the terms of the mozilla public license v 2 0": ("mpl-2.0", "mozilla public license", "2"),
    # The lines by which source files name their license.
    "spdx license identifier mit": ("mit", "spdx license identifier mit"),
    "spdx license identifier apache 2 0": ("apache-2.0", "spdx license identifier apache 2 0"),
    "spdx license identifier bsd 2 clause": ("bsd", "spdx license identifier bsd 2 clause"),
    "spdx license identifier bsd 3 clause": ("bsd", "spdx license identifier bsd 3 clause"),
    "spdx license identifier gpl 2 0": ("gpl-2", "spdx license identifier gpl 2 0"),
    "spdx license identifier gpl 3 0": ("gpl-3", "spdx license identifier gpl 3 0"),
    "spdx license identifier mpl 2 0": ("mpl-2.0", "spdx license identifier mpl 2 0"),
}
#: Share of a notice's pairs that must be found, and how far neighbouring diagonals may lie apart.
LEAST_SHARE = 0.8
SHIFT = 3
#: Most notices, at some 50 bytes each, that are sent to every task.
SENT_NOTICES = 500_000

#: What stands between words: ASCII characters that are neither small letters nor digits.
BETWEEN = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _words() -> Column:
    return F.filter(F.split(small_letters(F.col("text")), BETWEEN), lambda w: w != "")


def _template_pairs(spark) -> DataFrame:
    """A row for each pair of neighbouring words in each phrase and notice."""
    rows = []
    labels = PHRASES | {text: label for text, (label, *_) in NOTICES.items()}
    for template, (text, label) in enumerate(labels.items()):
        words = text.split()
        rows += [(template, label, text in PHRASES, len(words) - 1, i, *words[i:i + 2]) for i in range(len(words) - 1)]
    columns = "template int, label string, is_phrase boolean, n_pairs int, at int, first string, second string"
    return spark.createDataFrame(rows, columns).withColumn("pair", F.xxhash64("first", "second"))


def _says_its_terms(words: Column) -> Column:
    """Whether the words from ``diagonal`` to ``last_diagonal`` plus the notice's length hold what the notice must say."""
    length = F.col("last_diagonal") - F.col("diagonal") + F.col("n_pairs") + 1
    first = F.greatest(F.col("diagonal"), F.lit(0))
    span = F.concat(F.lit(" "), F.array_join(F.slice(words, first + 1, length + F.col("diagonal") - first), " "), F.lit(" "))
    said = F.lit(False)
    for template, (_, *terms) in enumerate(NOTICES.values(), len(PHRASES)):
        between = [("( [^0-9 ]+)* " if term.isdigit() else "( .*)? ") + term for term in terms[1:]]
        said = F.when(F.col("template") == template, span.rlike(f" {terms[0]}{''.join(between)} ")).otherwise(said)
    return said


def license_places(docs: DataFrame) -> DataFrame:
    """Every place of a phrase or notice: document, label, first word (from 0) and share of pairs found.

    ``docs`` needs ``doc_id`` and ``text``; ``text_hash`` tells apart texts that share an id.
    Rows that repeat a document add nothing, as votes are kept as sets.
    """
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        _words().alias("words"))
    pairs = split.select("doc_id", "text_hash", F.posexplode(F.transform(
        "words", lambda w, i: F.struct(w.alias("first"), F.get("words", i + 1).alias("second")))).alias("place", "words"))
    templates = F.broadcast(_template_pairs(docs.sparkSession))
    votes = (
        pairs.withColumn("pair", F.xxhash64("words.first", "words.second")).join(templates, "pair")
        .where("words.first = first and words.second = second")
        .groupBy("doc_id", "text_hash", "template", "label", "is_phrase", "n_pairs", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("found"))
    )
    folder = run_folder(docs.sparkSession, "licenses")
    votes = write_table(votes, f"{folder}/votes")
    phrases = votes.where("is_phrase and bit_count(found) = n_pairs").withColumn("share", F.lit(1.0))
    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(True))
    notices = (
        votes.where("not is_phrase").withColumn("apart", apart.cast("int"))
        .withColumn("occurrence", F.sum("apart").over(along))
        .groupBy("doc_id", "text_hash", "template", "label", "is_phrase", "n_pairs", "occurrence")
        .agg(F.min("diagonal").alias("diagonal"), F.max("diagonal").alias("last_diagonal"), F.bit_or("found").alias("found"))
        .withColumn("share", F.bit_count("found") / F.col("n_pairs")).where(F.col("share") >= LEAST_SHARE)
    )
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text")
    # Where notices are few, they go to the texts, which then needn't move.
    notices = broadcast_if_small(write_table(notices, f"{folder}/notices"), SENT_NOTICES)
    notices = (
        notices.join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
        .where(_says_its_terms(_words())).drop("_id", "_hash", "text").distinct()
    )
    columns = ["doc_id", "text_hash", "label", "is_phrase", "diagonal", "share"]
    return phrases.select(*columns).unionByName(notices.select(*columns)).withColumnRenamed("diagonal", "first_word")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add to every document its words and the phrases and notices that it holds.

    ``score`` is the largest share of a phrase or notice found, 0 without any.  A null text has
    no words.  All rows and other columns come back.
    """
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    in_phrase = lambda value: F.when(F.col("is_phrase"), F.col(value))
    found = license_places(docs).groupBy(F.col("doc_id").alias("_id"), "text_hash").agg(
        F.count(in_phrase("first_word")).alias("n_base"),
        F.min(in_phrase("first_word")).cast("long").alias("first_word"),
        F.max(in_phrase("first_word")).cast("long").alias("last_word"),
        joined(F.collect_set(in_phrase("label"))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    added = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return (
        docs.drop("n_words", "first_word", "last_word", *added)
        .withColumns({"n_words": F.size(_words()).cast("long"), "_hash": F.xxhash64("text")})
        .join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("text_hash")), "left")
        .fillna(added).drop("_id", "_hash", "text_hash")
    )


def document_licenses(spark, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = scan_licenses(read_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
